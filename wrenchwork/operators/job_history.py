"""What happened to each job card over time, told from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchwork.operators.job_updates import checked_job_updates
from wrenchwork.sources.requests import command_requests, is_null_or_absent, iso_date


def _voided(invoices: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored invoices with the request that removes each, null while none does."""
    first = command_requests(requests, "void_invoice", need_object=False).groupBy(F.col("target_id").alias("id")).agg(
        F.min(F.struct("seq", "ts")).alias("void")
    )
    return invoices.select("id", "job_id").join(first, "id", "left")


def _invoiced(voided: DataFrame, requests: DataFrame) -> DataFrame:
    """The request that invoices each job: the first valid one while the job has no invoice.

    Requests can only void stored invoices, so a job is invoiced once at most, after the last of its
    stored invoices is gone.
    """
    free = voided.groupBy("job_id").agg(F.bool_and(F.col("void").isNotNull()).alias("free"), F.max("void.seq").alias("since"))
    sent = command_requests(requests, "invoice_job").where(
        ~F.col("bad") & (is_null_or_absent("date_issued") | iso_date("date_issued").isNotNull())
    )
    return (
        sent.withColumnRenamed("target_id", "job_id")
        .join(free, "job_id", "left")
        .where("free is null or (free and seq > since)")
        .groupBy("job_id")
        .agg(F.min(F.struct("seq", "ts")).alias("invoice"))
    )


def job_status_timeline(jobs: DataFrame, staff: DataFrame, invoices: DataFrame, requests: DataFrame) -> DataFrame:
    """Every period that a job spent in one status, and the request that began it.

    Job updates, invoicing and voided invoices take effect together in ``seq`` order. Which of them are
    accepted is found by aggregates over invoices and jobs, so only the accepted changes of a job are
    sorted. The stored status is period 1; a request that repeats the current status begins none.
    """
    voided = _voided(invoices, requests)
    change = lambda df, request, status: df.select("job_id", f"{request}.seq", f"{request}.ts", status.alias("status"))
    updates = checked_job_updates(jobs, staff, requests).where("reason is null and has_status")
    changes = (
        updates.select(F.col("target_id").alias("job_id"), "seq", "ts", F.col("v_status").alias("status"))
        .unionByName(change(voided.where("void is not null"), "void", F.lit("completed")))
        .unionByName(change(_invoiced(voided, requests), "invoice", F.lit("invoiced")))
    )
    stored = jobs.select(F.col("id").alias("job_id"), "status").distinct()
    start = stored.select("job_id", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ts"), "status")
    in_order = Window.partitionBy("job_id").orderBy(F.col("seq").asc_nulls_first())
    repeats = F.col("seq").isNotNull() & F.col("status").eqNullSafe(F.lag("status").over(in_order))
    periods = start.unionByName(changes.join(stored, "job_id", "left_semi")).withColumn("repeats", repeats).where("not repeats")
    return periods.select(
        "job_id", F.row_number().over(in_order).alias("period"), "status",
        F.col("seq").alias("from_seq"), F.col("ts").alias("since"), F.lead("seq").over(in_order).alias("to_seq"),
    )
