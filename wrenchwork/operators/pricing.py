"""Pricing of jobs and estimates from their labour lines, part lines and discount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchwork.functions.money import priced
from wrenchwork.schemas import TERMINAL_STATUSES


def line_sums(services: DataFrame, parts: DataFrame, parent: str) -> tuple[DataFrame, DataFrame]:
    """Per parent: Σ service rate and Σ part qty × rate, summed before any join."""
    svc = services.groupBy(parent).agg(F.sum("rate").alias("service_sum"))
    prt = parts.groupBy(parent).agg(F.sum(F.col("qty") * F.col("rate")).alias("part_sum"))
    return svc, prt


def document_totals(
    headers: DataFrame,
    services: DataFrame,
    parts: DataFrame,
    parent: str = "job_id",
    key: str = "id",
) -> DataFrame:
    """Subtotal, tax and grand total per header row.

    ``raw = Σ rate + Σ qty × rate − discount``, exactly; a negative ``raw`` becomes 0. Lines
    that name no header are ignored; a header without lines has sums of 0. Every line counts,
    including lines that repeat another's content.
    """
    svc, prt = line_sums(services, parts, parent)
    zero = F.lit(Decimal("0"))
    raw = (
        F.coalesce(F.col("service_sum"), zero)
        + F.coalesce(F.col("part_sum"), zero)
        - F.coalesce(F.col("discount"), zero)
    )
    subtotal, tax, grand = priced(raw)
    return (
        headers.select(F.col(key).alias("id"), "discount")
        .join(svc.withColumnRenamed(parent, "id"), "id", "left")
        .join(prt.withColumnRenamed(parent, "id"), "id", "left")
        .select("id", subtotal.alias("subtotal"), tax.alias("tax_amount"), grand.alias("grand_total"))
    )


def job_totals(jobs: DataFrame, job_services: DataFrame, job_parts: DataFrame) -> DataFrame:
    """Subtotal, 5% tax and grand total of every job from its current lines and discount."""
    return document_totals(jobs, job_services, job_parts, parent="job_id")


JOB_TOTALS_SQL = """
WITH s AS (SELECT job_id, SUM(rate) AS service_sum FROM job_services GROUP BY job_id),
     p AS (SELECT job_id, SUM(qty * rate) AS part_sum FROM job_parts GROUP BY job_id),
     r AS (SELECT j.id, greatest(CAST(COALESCE(s.service_sum, 0) + COALESCE(p.part_sum, 0) - j.discount AS DECIMAL(20,5)), 0) AS raw
           FROM jobs j LEFT JOIN s ON s.job_id = j.id LEFT JOIN p ON p.job_id = j.id)
SELECT id, CAST(raw AS DECIMAL(10,2)) AS subtotal,
       CAST(round_even(raw * 0.05, 2) AS DECIMAL(10,2)) AS tax_amount,
       CAST(CAST(raw AS DECIMAL(10,2)) + round_even(raw * 0.05, 2) AS DECIMAL(10,2)) AS grand_total
FROM r
"""


def unbilled_jobs(jobs: DataFrame, job_services: DataFrame, job_parts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Finished jobs worth something that no invoice names, with their current totals."""
    billed = invoices.select(F.col("job_id").alias("id"))
    open_ = jobs.where(F.col("status").isin(*TERMINAL_STATUSES)).join(billed, "id", "left_anti")
    return (
        open_.select("id", "customer_id", "status", "completed_at")
        .join(job_totals(open_, job_services, job_parts).where("subtotal > 0"), "id")
        .withColumnRenamed("id", "job_id")
    )


UNBILLED_JOBS_SQL = f"""
SELECT j.id AS job_id, j.customer_id, j.status, j.completed_at, t.subtotal, t.tax_amount, t.grand_total
FROM jobs j JOIN ({JOB_TOTALS_SQL}) t ON t.id = j.id
WHERE j.status IN ('completed', 'invoiced', 'delivered') AND t.subtotal > 0
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.job_id = j.id)
"""
