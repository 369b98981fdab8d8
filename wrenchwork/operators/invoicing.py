"""Invoicing commands from the request log: generate, pay and void invoices.

A command table is applied as a whole, with the same outcome as applying its requests one by
one in ``seq`` order. "First request wins" and "last request wins" are per-key ``min``/``max_by``
aggregates with partial aggregation, so a key with many requests is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchwork.functions.frames import with_values
from wrenchwork.functions.ids import derived_id, document_number, number_suffix
from wrenchwork.functions.money import DEFAULT_TAX_RATE
from wrenchwork.operators.numbering import number_rows
from wrenchwork.operators.pricing import JOB_TOTALS_SQL, job_totals
from wrenchwork.sources.requests import (
    BAD_PAYLOAD,
    NOT_FOUND,
    command_requests,
    field,
    has_key,
    is_null_or_absent,
    iso_date,
    refusals,
)

ALREADY_INVOICED = "already_invoiced"


@dataclass
class InvoiceRun:
    decided: DataFrame
    accepted: DataFrame
    new_invoices: DataFrame
    invoices: DataFrame
    jobs: DataFrame
    rejects: DataFrame


def _ids(df: DataFrame, alias: str, flag: str) -> DataFrame:
    return df.select(F.col("id").alias(alias)).distinct().withColumn(flag, F.lit(True))


def generate_invoices(
    jobs: DataFrame, job_services: DataFrame, job_parts: DataFrame, invoices: DataFrame, requests: DataFrame
) -> InvoiceRun:
    """One numbered, priced, unpaid invoice per accepted ``invoice_job`` request.

    Refused: unknown job, bad payload, a job that already has an invoice, or a later request
    for a job an earlier request invoices. Numbers continue from the larger of the invoice
    count and the highest existing number.
    """
    reqs = command_requests(requests, "invoice_job").withColumn("date_arg", iso_date("date_issued"))
    bad_date = has_key("date_issued") & ~is_null_or_absent("date_issued") & F.col("date_arg").isNull()
    has_invoice = invoices.select(F.col("job_id").alias("target_id")).distinct().withColumn("_inv", F.lit(True))
    checked = (
        reqs.join(_ids(jobs, "target_id", "_job"), "target_id", "left")
        .join(has_invoice, "target_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_job").isNull(), F.lit(NOT_FOUND))
            .when(F.col("bad") | bad_date, F.lit(BAD_PAYLOAD))
            .when(F.col("_inv").isNotNull(), F.lit(ALREADY_INVOICED)),
        )
    )
    first = checked.filter(F.col("reason").isNull()).groupBy("target_id").agg(F.min("seq").alias("_first"))
    decided = checked.join(first, "target_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("seq") != F.col("_first")), F.lit(ALREADY_INVOICED)).otherwise(F.col("reason"))
    )
    accepted = decided.filter(F.col("reason").isNull()).select(
        "seq", "ts", F.col("target_id").alias("job_id"), F.coalesce("date_arg", "day").alias("date_issued"), "day"
    )
    start = invoices.agg(
        F.greatest(F.count(F.lit(1)), F.coalesce(F.max(number_suffix("inv_num", "INV")), F.lit(0))).alias("_start")
    )
    numbered = number_rows(accepted.crossJoin(start), "seq", F.col("_start"))
    touched = accepted.select(F.col("job_id").alias("id"))
    totals = job_totals(
        jobs.join(touched, "id", "left_semi"),
        job_services.join(touched.withColumnRenamed("id", "job_id"), "job_id", "left_semi"),
        job_parts.join(touched.withColumnRenamed("id", "job_id"), "job_id", "left_semi"),
    )
    job_cols = jobs.select(F.col("id").alias("job_id"), "customer_id", "vehicle_id")
    new_invoices = (
        numbered.join(job_cols, "job_id")
        .join(totals.withColumnRenamed("id", "job_id"), "job_id", "left")
        .select(
            derived_id("invoices", F.col("seq")).alias("id"),
            "job_id",
            "customer_id",
            "vehicle_id",
            document_number("INV", F.col("number")).alias("inv_num"),
            "date_issued",
            "subtotal",
            F.lit(DEFAULT_TAX_RATE).cast("decimal(5,2)").alias("tax_rate"),
            "tax_amount",
            "grand_total",
            F.lit(False).alias("paid"),
            F.lit(None).cast("string").alias("payment_method"),
            F.lit(None).cast("date").alias("date_paid"),
            F.col("ts").alias("created_at"),
        )
    )
    marks = accepted.select(F.col("job_id").alias("id"), F.col("day").alias("_day"))
    new_jobs = with_values(
        jobs.join(marks, "id", "left"),
        jobs.columns,
        {
            "status": F.when(F.col("_day").isNotNull(), F.lit("invoiced")).otherwise(F.col("status")),
            "completed_at": F.coalesce(F.col("completed_at"), F.col("_day")),
        },
    )
    return InvoiceRun(
        decided=decided,
        accepted=accepted.select("seq", "job_id", "day"),
        new_invoices=new_invoices,
        invoices=invoices.unionByName(new_invoices),
        jobs=new_jobs,
        rejects=refusals(decided, F.col("reason")),
    )


@dataclass
class PaymentRun:
    table: DataFrame
    rejects: DataFrame


def pay_invoices(invoices: DataFrame, requests: DataFrame) -> PaymentRun:
    """Marks invoices paid; per invoice the latest accepted request sets method and payment date."""
    reqs = command_requests(requests, "pay_invoice")
    checked = reqs.join(_ids(invoices, "target_id", "_known"), "target_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit(NOT_FOUND)).when(F.col("bad"), F.lit(BAD_PAYLOAD))
    )
    winners = (
        checked.filter(F.col("reason").isNull())
        .groupBy(F.col("target_id").alias("id"))
        .agg(F.max_by(F.struct(field("payment_method").alias("method"), F.col("day")), F.col("seq")).alias("_w"))
    )
    paid = F.col("_w").isNotNull()
    table = with_values(
        invoices.join(winners, "id", "left"),
        invoices.columns,
        {
            "paid": F.when(paid, F.lit(True)).otherwise(F.col("paid")),
            "payment_method": F.when(paid, F.col("_w.method")).otherwise(F.col("payment_method")),
            "date_paid": F.when(paid, F.col("_w.day")).otherwise(F.col("date_paid")),
        },
    )
    return PaymentRun(table=table, rejects=refusals(checked, F.col("reason")))


@dataclass
class VoidRun:
    outcomes: DataFrame
    invoices: DataFrame
    jobs: DataFrame


def void_invoices(invoices: DataFrame, jobs: DataFrame, requests: DataFrame) -> VoidRun:
    """Deletes voided invoices, paid or not, and sets their jobs back to completed.

    The first request naming a stored invoice voids it; a later one, or one naming no invoice,
    is ``not_found``.
    """
    reqs = command_requests(requests, "void_invoice", need_object=False)
    stored = invoices.groupBy(F.col("id").alias("target_id")).agg(F.min("job_id").alias("_job"))
    joined = reqs.join(stored, "target_id", "left")
    first = joined.filter(F.col("_job").isNotNull()).groupBy("target_id").agg(F.min("seq").alias("_first"))
    decided = joined.join(first, "target_id", "left")
    voided = F.col("seq") == F.col("_first")
    outcomes = decided.select(
        "seq",
        F.col("target_id").alias("invoice_id"),
        F.when(voided, F.col("_job")).alias("job_id"),
        F.when(voided, F.lit("voided")).otherwise(F.lit(NOT_FOUND)).alias("outcome"),
    )
    gone = outcomes.filter(F.col("outcome") == "voided")
    remaining = invoices.join(gone.select(F.col("invoice_id").alias("id")), "id", "left_anti")
    reopened = gone.select(F.col("job_id").alias("id")).distinct().withColumn("_void", F.lit(True))
    new_jobs = with_values(
        jobs.join(reopened, "id", "left"),
        jobs.columns,
        {"status": F.when(F.col("_void").isNotNull(), F.lit("completed")).otherwise(F.col("status"))},
    )
    return VoidRun(outcomes=outcomes, invoices=remaining, jobs=new_jobs)



# DuckDB statements for the commands above, over views named like the tables; used by tests.
_IS_OBJECT = "coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false)"

PAY_INVOICES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM requests WHERE kind = 'pay_invoice'),
ok AS (SELECT * FROM r WHERE {_IS_OBJECT} AND target_id IN (SELECT id FROM invoices WHERE id IS NOT NULL)),
w AS (SELECT target_id, arg_max({{'m': payload ->> '$.payment_method', 'd': CAST(ts AS DATE)}}, seq) AS w FROM ok GROUP BY target_id)
SELECT i.id, CASE WHEN w.target_id IS NOT NULL THEN true ELSE i.paid END AS paid,
       CASE WHEN w.target_id IS NOT NULL THEN w.w.m ELSE i.payment_method END AS payment_method,
       CASE WHEN w.target_id IS NOT NULL THEN w.w.d ELSE i.date_paid END AS date_paid
FROM invoices i LEFT JOIN w ON w.target_id = i.id
"""

VOID_INVOICES_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id FROM requests WHERE kind = 'void_invoice'),
s AS (SELECT id, min(job_id) AS job_id FROM invoices GROUP BY id),
j AS (SELECT r.seq, r.target_id, s.job_id, s.id IS NOT NULL AS stored FROM r LEFT JOIN s ON s.id = r.target_id),
f AS (SELECT target_id, min(seq) AS first_seq FROM j WHERE stored GROUP BY target_id)
SELECT j.seq, j.target_id AS invoice_id, CASE WHEN j.seq = f.first_seq THEN j.job_id END AS job_id,
       CASE WHEN j.seq = f.first_seq THEN 'voided' ELSE 'not_found' END AS outcome
FROM j LEFT JOIN f ON f.target_id = j.target_id
"""

GENERATE_INVOICES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM requests WHERE kind = 'invoice_job'),
p AS (SELECT r.*, {_IS_OBJECT} AS is_obj FROM r),
d AS (SELECT p.*,
        CASE WHEN is_obj AND json_type(payload, '$.date_issued') = 'VARCHAR'
             THEN TRY_CAST(TRY_STRPTIME(payload ->> '$.date_issued', '%Y-%m-%d') AS DATE) END AS date_arg,
        is_obj AND json_exists(payload, '$.date_issued') AND json_type(payload, '$.date_issued') <> 'NULL' AS date_sent
      FROM p),
c AS (SELECT d.*, CASE
        WHEN target_id IS NULL OR target_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL) THEN 'not_found'
        WHEN NOT is_obj OR (date_sent AND date_arg IS NULL) THEN 'bad_payload'
        WHEN target_id IN (SELECT job_id FROM invoices WHERE job_id IS NOT NULL) THEN 'already_invoiced' END AS reason
      FROM d),
a AS (SELECT * FROM c WHERE reason IS NULL AND seq = (SELECT min(seq) FROM c c2 WHERE c2.reason IS NULL AND c2.target_id = c.target_id)),
n AS (SELECT greatest(COUNT(*), COALESCE(max(TRY_CAST(regexp_extract(inv_num, '^INV-([0-9]{{1,18}})$', 1) AS BIGINT)), 0)) AS start FROM invoices),
t AS ({JOB_TOTALS_SQL})
SELECT a.target_id AS job_id, j.customer_id, j.vehicle_id,
       'INV-' || lpad(CAST(n.start + row_number() OVER (ORDER BY a.seq) AS VARCHAR), 5, '0') AS inv_num,
       COALESCE(a.date_arg, CAST(a.ts AS DATE)) AS date_issued, t.subtotal, CAST(5.00 AS DECIMAL(5,2)) AS tax_rate,
       t.tax_amount, t.grand_total, false AS paid
FROM a JOIN jobs j ON j.id = a.target_id JOIN t ON t.id = a.target_id CROSS JOIN n
"""
