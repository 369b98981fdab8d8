"""Schema conformance and data checks: legacy defaults, row validation, keys and references.

Every check is a per-table projection or anti-join, unioned into one report, so the whole
data set is checked in one job and no table is collected.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchwork.schemas import (
    BILL_ITEM_LIMITS,
    DOMAINS,
    FOREIGN_KEYS,
    LEGACY_INVOICE_DEFAULTS,
    REQUIRED,
    SCHEMAS,
    STRING_LIMITS,
    UNIQUE_KEYS,
)
from wrenchwork.sources.requests import distinct_requests, field, with_doc

# Defaults of columns added after the first release, by table; other added columns are null.
LATER_COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "invoices": {k: Decimal(v) for k, v in LEGACY_INVOICE_DEFAULTS.items()},
    "customers": {"customer_type": "individual"},
    "fixed_costs": {"paid": False},
}


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Brings rows written by an older release to the current schema.

    Missing columns are added, and nulls in later-added columns with a default take that
    default (a constant, never recomputed from other columns).
    """
    defaults = LATER_COLUMN_DEFAULTS.get(name, {})
    cols = []
    for f in SCHEMAS[name].fields:
        col = F.col(f.name) if f.name in df.columns else F.lit(None)
        if f.name in defaults:
            col = F.coalesce(col, F.lit(defaults[f.name]))
        cols.append(col.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with null tax_rate, tax_amount and grand_total set to 5.00, 0.00 and 0.00."""
    return conform_schema(invoices, "invoices")


def _longer_than(field_name: str, limit: int):
    return lambda x: F.char_length(x[field_name]) > limit


def row_reasons(df: DataFrame, name: str) -> Column:
    """Sorted distinct failure codes of one row: ``missing:C``, ``bad_value:C``, ``too_long:C``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in REQUIRED.get(name, ())]
    for c, allowed in DOMAINS.get(name, {}).items():
        checks.append(F.when(~F.col(c).isin(*allowed), F.lit(f"bad_value:{c}")))
    for c, limit in STRING_LIMITS.get(name, {}).items():
        checks.append(F.when(F.char_length(c) > limit, F.lit(f"too_long:{c}")))
    if name == "purchase_bills":
        for c, limit in BILL_ITEM_LIMITS.items():
            checks.append(F.when(F.exists("items", _longer_than(c, limit)), F.lit(f"too_long:{c}")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def validate_table(df: DataFrame, name: str) -> DataFrame:
    """The table with a ``reasons`` array (empty when the row passes)."""
    return df.withColumn("reasons", row_reasons(df, name))


def validate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per failing row of any table: table_name, row_id and its reasons."""
    parts = [
        validate_table(df, name)
        .filter(F.size("reasons") > 0)
        .select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "reasons")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, for every declared primary and unique key."""
    parts = []
    for name, df in tables.items():
        for key in UNIQUE_KEYS.get(name, ()):
            parts.append(
                df.filter(F.col(key).isNotNull())
                .groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1)
                .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "copies")
            )
    return reduce(DataFrame.unionByName, parts)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null foreign key matches no row of the referenced table."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col("id").alias("_key")).distinct()
        parts.append(
            tables[child]
            .filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_key"), "left_anti")
            .select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("id").alias("row_id"), F.col(column).alias("missing_key"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# The table a request kind targets; delete requests name theirs in the payload.
TARGET_TABLES = {
    "adjust_stock": "inventory",
    "update_job": "jobs",
    "invoice_job": "jobs",
    "pay_invoice": "invoices",
    "void_invoice": "invoices",
    "pay_bill": "purchase_bills",
    "pay_fixed_cost": "fixed_costs",
    "toggle_fixed_cost": "fixed_costs",
    "revise_estimate": "estimates",
    "convert_estimate": "estimates",
}
# Kinds whose target is the id of a new row.
CREATING_KINDS = ("create_estimate", "receive_bill")


def resolve_request_targets(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Per request (except creations): the table it targets and whether its target row exists.

    An estimate exists for a request when a ``create_estimate`` with that id came earlier.
    """
    reqs = with_doc(distinct_requests(requests).filter(~F.col("kind").isin(*CREATING_KINDS)))
    mapping = F.create_map(*[x for k, v in TARGET_TABLES.items() for x in (F.lit(k), F.lit(v))])
    target_table = F.when(F.col("kind") == "delete_record", field("table")).otherwise(mapping[F.col("kind")])
    reqs = reqs.select("seq", "kind", "target_id", target_table.alias("target_table"))
    ids = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("target_table"), F.col("id").alias("target_id")) for name, df in tables.items()],
    ).distinct().withColumn("_found", F.lit(True))
    created = (
        requests.filter(F.col("kind") == "create_estimate")
        .groupBy(F.col("target_id"))
        .agg(F.min("seq").alias("_created"))
        .withColumn("target_table", F.lit("estimates"))
    )
    joined = reqs.join(ids, ["target_table", "target_id"], "left").join(created, ["target_table", "target_id"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False)) | F.coalesce(F.col("_created") < F.col("seq"), F.lit(False))
    return joined.select("seq", "kind", "target_id", "target_table", found.alias("found"))


CONFORM_INVOICES_SQL = """
SELECT id, job_id, customer_id, vehicle_id, inv_num, date_issued, subtotal,
       COALESCE(tax_rate, 5.00)::DECIMAL(5,2) AS tax_rate, COALESCE(tax_amount, 0.00)::DECIMAL(10,2) AS tax_amount,
       COALESCE(grand_total, 0.00)::DECIMAL(10,2) AS grand_total, paid, payment_method, date_paid, created_at
FROM invoices
"""

CHECK_REFERENCES_SQL = """
SELECT 'vehicles' AS table_name, 'customer_id' AS column_name, v.id AS row_id, v.customer_id AS missing_key FROM vehicles v
  WHERE v.customer_id IS NOT NULL AND v.customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
UNION ALL SELECT 'jobs', 'customer_id', id, customer_id FROM jobs WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
UNION ALL SELECT 'jobs', 'vehicle_id', id, vehicle_id FROM jobs WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles WHERE id IS NOT NULL)
UNION ALL SELECT 'jobs', 'staff_id', id, staff_id FROM jobs WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)
UNION ALL SELECT 'job_services', 'job_id', id, job_id FROM job_services WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
UNION ALL SELECT 'job_parts', 'job_id', id, job_id FROM job_parts WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
UNION ALL SELECT 'invoices', 'job_id', id, job_id FROM invoices WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
UNION ALL SELECT 'invoices', 'customer_id', id, customer_id FROM invoices WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
UNION ALL SELECT 'invoices', 'vehicle_id', id, vehicle_id FROM invoices WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles WHERE id IS NOT NULL)
"""

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS copies "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1"
    for t, keys in UNIQUE_KEYS.items()
    for k in keys
)


def _validate_rows_sql() -> str:
    """DuckDB statement listing failing rows, generated from the declared checks."""
    parts = []
    for table in REQUIRED:
        if table == "requests":
            continue
        checks = [f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END" for c in REQUIRED[table]]
        for c, allowed in DOMAINS.get(table, {}).items():
            values = ", ".join(f"'{v}'" for v in allowed)
            checks.append(f"CASE WHEN {c} NOT IN ({values}) THEN 'bad_value:{c}' END")
        for c, limit in STRING_LIMITS.get(table, {}).items():
            checks.append(f"CASE WHEN length({c}) > {limit} THEN 'too_long:{c}' END")
        if table == "purchase_bills":
            for c, limit in BILL_ITEM_LIMITS.items():
                checks.append(f"CASE WHEN len(list_filter(items, lambda x: length(x.{c}) > {limit})) > 0 THEN 'too_long:{c}' END")
        reasons = f"list_sort(list_distinct(list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)))"
        parts.append(
            f"SELECT '{table}' AS table_name, id AS row_id, reasons FROM "
            f"(SELECT id, {reasons} AS reasons FROM {table}) WHERE len(reasons) > 0"
        )
    return " UNION ALL ".join(parts)


VALIDATE_ROWS_SQL = _validate_rows_sql()

RESOLVE_REQUEST_TARGETS_SQL = """
WITH r AS (SELECT DISTINCT seq, kind, target_id, payload FROM requests WHERE kind NOT IN ('create_estimate', 'receive_bill')),
t AS (SELECT seq, kind, target_id, CASE kind
        WHEN 'adjust_stock' THEN 'inventory' WHEN 'update_job' THEN 'jobs' WHEN 'invoice_job' THEN 'jobs'
        WHEN 'pay_invoice' THEN 'invoices' WHEN 'void_invoice' THEN 'invoices' WHEN 'pay_bill' THEN 'purchase_bills'
        WHEN 'pay_fixed_cost' THEN 'fixed_costs' WHEN 'toggle_fixed_cost' THEN 'fixed_costs'
        WHEN 'revise_estimate' THEN 'estimates' WHEN 'convert_estimate' THEN 'estimates'
        WHEN 'delete_record' THEN CASE WHEN json_valid(payload) AND json_type(payload, '$.table') = 'VARCHAR' THEN payload ->> '$.table' END
      END AS target_table FROM r),
ids AS (SELECT DISTINCT 'inventory' AS tbl, id FROM inventory UNION ALL SELECT DISTINCT 'fixed_costs', id FROM fixed_costs
        UNION ALL SELECT DISTINCT 'jobs', id FROM jobs UNION ALL SELECT DISTINCT 'invoices', id FROM invoices
        UNION ALL SELECT DISTINCT 'purchase_bills', id FROM purchase_bills UNION ALL SELECT DISTINCT 'customers', id FROM customers
        UNION ALL SELECT DISTINCT 'vehicles', id FROM vehicles UNION ALL SELECT DISTINCT 'staff', id FROM staff
        UNION ALL SELECT DISTINCT 'expenses', id FROM expenses),
est AS (SELECT target_id, min(seq) AS created FROM requests WHERE kind = 'create_estimate' GROUP BY target_id)
SELECT t.seq, t.kind, t.target_id, t.target_table,
       coalesce(EXISTS (SELECT 1 FROM ids WHERE ids.tbl = t.target_table AND ids.id = t.target_id), false)
       OR coalesce(t.target_table = 'estimates' AND (SELECT created FROM est WHERE est.target_id = t.target_id) < t.seq, false) AS found
FROM t
"""
