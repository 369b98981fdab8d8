"""The request log: de-duplication, classification and typed access to payloads.

Every change to the workshop arrives as a row ``(seq, ts, kind, target_id, payload)``. A
redelivered request repeats its row, ``seq`` included, so ``seq`` identifies a request. A
payload is JSON text; it is parsed once into a ``VARIANT`` and fields are read from it with
``try_variant_get``, so a malformed or mistyped payload becomes a refusal instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request kinds that carry a JSON object payload.
KINDS_WITH_PAYLOAD = (
    "adjust_stock",
    "update_job",
    "invoice_job",
    "pay_invoice",
    "create_estimate",
    "revise_estimate",
    "receive_bill",
    "delete_record",
)
# Request kinds whose payload is ignored.
KINDS_WITHOUT_PAYLOAD = ("void_invoice", "convert_estimate", "pay_bill", "pay_fixed_cost", "toggle_fixed_cost")
KNOWN_KINDS = KINDS_WITH_PAYLOAD + KINDS_WITHOUT_PAYLOAD

OK = "ok"
UNKNOWN_KIND = "unknown_kind"
BAD_PAYLOAD = "bad_payload"
NOT_FOUND = "not_found"

# JSON value types that count as numbers.
_NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def distinct_requests(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per ``seq``; redelivered copies are identical rows, so any copy will do.

    Copies repeat every column, so ``distinct()`` equals de-duplication on ``seq`` and plans as
    a hash aggregate that removes copies map-side before the shuffle. Filtering on ``kind``
    first lets the filter reach the scan and shrinks the shuffle.
    """
    df = requests if kind is None else requests.filter(F.col("kind") == F.lit(kind))
    return df.distinct()


def is_object(payload: Column | str = "payload") -> Column:
    """True when the payload text is a JSON object (false for null, arrays, scalars, bad JSON)."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.json_object_keys(col).isNotNull(), F.lit(False))


def with_doc(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``doc`` (the parsed payload) and ``keys`` (its top-level keys, null unless an object)."""
    return df.withColumn("doc", F.expr(f"try_parse_json({payload})")).withColumn("keys", F.json_object_keys(payload))


def has_key(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("keys"), F.lit(name)), F.lit(False))


def field(name: str, dtype: str = "string") -> Column:
    """A top-level payload field cast to ``dtype``; null when absent, null or not castable."""
    return F.expr(f"try_variant_get(doc, '$.{name}', '{dtype}')")


def field_type(name: str) -> Column:
    """The JSON type of a field as reported by ``schema_of_variant`` (e.g. ``BIGINT``, ``STRING``, ``VOID``)."""
    return F.expr(f"schema_of_variant(variant_get(doc, '$.{name}'))")


def is_number(name: str) -> Column:
    return F.coalesce(field_type(name).rlike(_NUMERIC), F.lit(False))


def is_null_or_absent(name: str) -> Column:
    return ~has_key(name) | F.expr(f"is_variant_null(variant_get(doc, '$.{name}'))")


def number(name: str, precision: int, scale: int) -> Column:
    """A numeric field rounded half away from zero to ``scale`` decimals; null unless a JSON number that fits."""
    raw = field(name, "decimal(38,10)")
    return F.when(is_number(name), F.round(raw, scale).try_cast(f"decimal({precision},{scale})"))


def iso_date(name: str) -> Column:
    """A ``yyyy-MM-dd`` string field as a date; null when absent, not a string or not a valid date."""
    return F.when(field_type(name) == "STRING", F.expr(f"try_to_date(try_variant_get(doc, '$.{name}', 'string'), 'yyyy-MM-dd')"))


def typed_field(name: str, dtype) -> Column:
    """A field read strictly as a column type: text must be a JSON string, numbers JSON numbers,
    dates ``yyyy-MM-dd`` strings and booleans JSON booleans; anything else is null."""
    from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegralType, StringType, TimestampNTZType

    if isinstance(dtype, StringType):
        return F.when(field_type(name) == "STRING", field(name))
    if isinstance(dtype, DateType):
        return iso_date(name)
    if isinstance(dtype, DecimalType):
        return number(name, dtype.precision, dtype.scale)
    if isinstance(dtype, IntegralType):
        return F.when(field_type(name).rlike("^(TINYINT|SMALLINT|INT|BIGINT)"), field(name, dtype.simpleString()))
    if isinstance(dtype, BooleanType):
        return F.when(field_type(name) == "BOOLEAN", field(name, "boolean"))
    if isinstance(dtype, TimestampNTZType):
        return F.when(field_type(name) == "STRING", F.expr(f"try_cast(try_variant_get(doc, '$.{name}', 'string') AS TIMESTAMP_NTZ)"))
    return field(name, dtype.simpleString())


def request_outcome(kind: Column, payload: Column) -> Column:
    """``unknown_kind``, ``bad_payload`` or ``ok`` for one request row (target ids are not checked)."""
    return (
        F.when(~kind.isin(*KNOWN_KINDS), F.lit(UNKNOWN_KIND))
        .when(kind.isin(*KINDS_WITH_PAYLOAD) & ~is_object(payload), F.lit(BAD_PAYLOAD))
        .otherwise(F.lit(OK))
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct seq with its ingestion outcome."""
    return distinct_requests(requests).select(
        "seq", "ts", "kind", "target_id", request_outcome(F.col("kind"), F.col("payload")).alias("outcome")
    )


def command_requests(requests: DataFrame, kind: str, need_object: bool = True) -> DataFrame:
    """Distinct requests of one kind, with ``doc``/``keys`` parsed and ``bad`` set for non-object payloads."""
    df = with_doc(distinct_requests(requests, kind))
    bad = ~is_object("payload") if need_object else F.lit(False)
    return df.withColumn("bad", bad).withColumn("day", F.to_date("ts"))


def refusals(df: DataFrame, reason: Column) -> DataFrame:
    """The refused requests of a command frame as ``seq, kind, target_id, reason``."""
    return df.select("seq", "kind", "target_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


INGEST_REQUESTS_SQL = """
SELECT seq, any_value(ts) AS ts, any_value(kind) AS kind, any_value(target_id) AS target_id,
  CASE WHEN any_value(kind) NOT IN ('adjust_stock', 'update_job', 'invoice_job', 'pay_invoice', 'create_estimate', 'revise_estimate',
                                    'receive_bill', 'delete_record', 'void_invoice', 'convert_estimate', 'pay_bill', 'pay_fixed_cost',
                                    'toggle_fixed_cost') THEN 'unknown_kind'
       WHEN any_value(kind) IN ('adjust_stock', 'update_job', 'invoice_job', 'pay_invoice', 'create_estimate', 'revise_estimate',
                                'receive_bill', 'delete_record')
            AND NOT coalesce(CASE WHEN json_valid(any_value(payload)) THEN json_type(any_value(payload)) = 'OBJECT' ELSE false END, false) THEN 'bad_payload'
       ELSE 'ok' END AS outcome
FROM requests GROUP BY seq
"""

REQUEST_VOLUME_BY_DAY_SQL = """
WITH per_seq AS (
  SELECT seq, CAST(any_value(ts) AS DATE) AS day, any_value(kind) AS kind, COUNT(*) AS copies,
    CASE WHEN any_value(kind) NOT IN ('adjust_stock', 'update_job', 'invoice_job', 'pay_invoice', 'create_estimate', 'revise_estimate',
                                      'receive_bill', 'delete_record', 'void_invoice', 'convert_estimate', 'pay_bill', 'pay_fixed_cost',
                                      'toggle_fixed_cost') THEN false
         WHEN any_value(kind) IN ('adjust_stock', 'update_job', 'invoice_job', 'pay_invoice', 'create_estimate', 'revise_estimate',
                                  'receive_bill', 'delete_record')
              AND NOT coalesce(CASE WHEN json_valid(any_value(payload)) THEN json_type(any_value(payload)) = 'OBJECT' ELSE false END, false) THEN false
         ELSE true END AS ok
  FROM requests GROUP BY seq)
SELECT day, kind, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS requests, COUNT(*) FILTER (WHERE NOT ok) AS bad
FROM per_seq GROUP BY day, kind
"""


def request_volume_by_day(requests: DataFrame) -> DataFrame:
    """Rows, distinct requests and bad requests per day of ``ts`` and kind.

    Copies of a request share every column, so each row is classified on its own and grouping
    by ``(day, kind, seq, ok)`` counts copies with keys only (a hash aggregate); the second
    grouping is over distinct requests.
    """
    per_request = requests.groupBy(
        F.to_date("ts").alias("day"), "kind", "seq", (request_outcome(F.col("kind"), F.col("payload")) == OK).alias("ok")
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_request.groupBy("day", "kind").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("bad"),
    )
