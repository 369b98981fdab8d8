"""Shredding nested documents in the request log into header rows and line rows.

Estimates carry ``services`` and ``parts`` lists and supplier bills an ``items`` list. Each list
element becomes one line row carrying its parent id and zero-based position; numbers are
rounded half away from zero to the column scale and text is kept as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchwork.sources.requests import command_requests, field, iso_date

_LIST_TYPES = {
    "services": "array<struct<description:string,department:string,rate:decimal(38,10)>>",
    "parts": "array<struct<description:string,part_no:string,qty:decimal(38,10),rate:decimal(38,10)>>",
    "items": "array<struct<part_name:string,part_no:string,qty:decimal(38,10),cost_price:decimal(38,10)>>",
}
LINE_KIND = {"services": "service", "parts": "part", "items": "item"}


def _list(name: str) -> Column:
    return F.expr(f"try_variant_get(doc, '$.{name}', '{_LIST_TYPES[name]}')")


def _document_requests(requests: DataFrame) -> DataFrame:
    estimates = command_requests(requests, "create_estimate").withColumn("doc_kind", F.lit("estimate"))
    bills = command_requests(requests, "receive_bill").withColumn("doc_kind", F.lit("bill"))
    return estimates.unionByName(bills).filter(~F.col("bad"))


def document_lines(requests: DataFrame) -> DataFrame:
    """One row per line of every estimate and bill document, with its parent id and position."""
    docs = _document_requests(requests)
    parts = []
    for name, kind in LINE_KIND.items():
        exploded = docs.select(
            F.col("target_id").alias("doc_id"), "doc_kind", F.posexplode(_list(name)).alias("position", "x")
        ).filter(F.col("x").isNotNull())
        is_item = name == "items"
        parts.append(
            exploded.select(
                "doc_id",
                "doc_kind",
                F.lit(kind).alias("line_kind"),
                F.col("position").cast("int").alias("position"),
                F.col("x.part_name" if is_item else "x.description").alias("description"),
                (F.col("x.department") if name == "services" else F.lit(None).cast("string")).alias("department"),
                (F.lit(None).cast("string") if name == "services" else F.col("x.part_no")).alias("part_no"),
                (F.lit(None).cast("decimal(10,3)") if name == "services" else F.round("x.qty", 3).try_cast("decimal(10,3)")).alias("qty"),
                F.round("x.cost_price" if is_item else "x.rate", 2).try_cast("decimal(10,2)").alias("rate"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def document_headers(requests: DataFrame) -> DataFrame:
    """One header row per estimate or bill document, with its common header fields."""
    return _document_requests(requests).select(
        F.col("target_id").alias("doc_id"),
        "doc_kind",
        "seq",
        "ts",
        field("customer_id").alias("customer_id"),
        field("vehicle_id").alias("vehicle_id"),
        F.nullif(field("staff_id"), F.lit("")).alias("staff_id"),
        field("supplier_id").alias("supplier_id"),
        field("bill_no").alias("bill_no"),
        F.coalesce(iso_date("date_issued"), iso_date("bill_date")).alias("doc_date"),
        F.coalesce(iso_date("valid_until"), iso_date("due_date")).alias("due_date"),
        field("notes").alias("notes"),
    )


def _lines_sql(key: str, line_kind: str, description: str, rate: str, department: bool, part: bool) -> str:
    dept = "e ->> '$.department'" if department else "CAST(NULL AS VARCHAR)"
    part_no = "e ->> '$.part_no'" if part else "CAST(NULL AS VARCHAR)"
    qty = "CAST(ROUND(CAST(e ->> '$.qty' AS DECIMAL(38,10)), 3) AS DECIMAL(10,3))" if part else "CAST(NULL AS DECIMAL(10,3))"
    return f"""
SELECT doc_id, doc_kind, '{line_kind}' AS line_kind, CAST(position AS INTEGER) AS position,
       e ->> '$.{description}' AS description, {dept} AS department, {part_no} AS part_no, {qty} AS qty,
       CAST(ROUND(CAST(e ->> '$.{rate}' AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS rate
FROM (SELECT doc_id, doc_kind, position, json_extract(payload, '$.{key}[' || position || ']') AS e
      FROM (SELECT doc_id, doc_kind, payload, unnest(range(CAST(json_array_length(payload, '$.{key}') AS BIGINT))) AS position
            FROM docs WHERE json_type(payload, '$.{key}') = 'ARRAY'))
WHERE json_type(e) = 'OBJECT'"""


# DuckDB statement listing the line rows of every estimate and bill document.
DOCUMENT_LINES_SQL = (
    "WITH docs AS (SELECT target_id AS doc_id, CASE kind WHEN 'create_estimate' THEN 'estimate' ELSE 'bill' END AS doc_kind, payload"
    " FROM (SELECT DISTINCT seq, kind, target_id, payload FROM requests WHERE kind IN ('create_estimate', 'receive_bill'))"
    " WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false))"
    + " UNION ALL ".join(
        [
            _lines_sql("services", "service", "description", "rate", True, False),
            _lines_sql("parts", "part", "description", "rate", False, True),
            _lines_sql("items", "item", "part_name", "cost_price", False, True),
        ]
    )
)
