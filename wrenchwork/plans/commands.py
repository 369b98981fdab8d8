"""Runnable jobs that apply the request log to the stored tables.

Each job reads the tables and the log from ``tables_dir``, applies one kind of command, writes
the changed tables and the refused requests into a new run folder beneath ``out_dir`` (by
default the job's folder under the cluster's shared checkpoint folder; a rerun writes a new run
folder and never removes an earlier one), and returns the result
read back from what it wrote, so the returned frame does not recompute the job and its
lineage is cut at a durable copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.operators import estimates as est
from wrenchwork.operators import invoicing as inv
from wrenchwork.operators import job_updates as upd
from wrenchwork.operators import stock as stk
from wrenchwork.plans.params import BUSIEST_K
from wrenchwork.session import output_dir
from wrenchwork.sources import requests as req
from wrenchwork.sources.tables import Tables, write_table


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return output_dir(spark, name, out_dir)


def _write_read(spark: SparkSession, df: DataFrame, out: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    path = write_table(df, out, name, partition_by)
    return spark.read.parquet(path)


def run_ingest_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drops redelivered copies, writes ok requests per kind and quarantines bad ones."""
    out = _out(spark, "ingest_requests", out_dir)
    requests = Tables(spark, tables_dir)["requests"]
    classified = req.distinct_requests(requests).withColumn("outcome", req.request_outcome(F.col("kind"), F.col("payload")))
    written = _write_read(spark, classified, out, "classified")
    write_table(written.filter(F.col("outcome") == req.OK).drop("outcome"), out, "accepted", ["kind"])
    write_table(written.filter(F.col("outcome") != req.OK).withColumnRenamed("outcome", "reason"), out, "quarantine")
    return written.select("seq", "ts", "kind", "target_id", "outcome")


def run_request_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.request_volume_by_day(Tables(spark, tables_dir)["requests"])


def run_apply_job_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "apply_job_updates", out_dir)
    result = upd.apply_job_updates(t["jobs"], t["staff"], t["requests"])
    jobs = _write_read(spark, result.jobs, out, "jobs")
    write_table(result.rejects, out, "rejects")
    return jobs.select(
        "id", "status", "priority", "department", "staff_id", "date_out", "notes", "diagnosis", "discount",
        "completed_at", "updated_at",
    )


def run_replace_job_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "replace_job_lines", out_dir)
    result = upd.replace_job_lines(t["jobs"], t["job_services"], t["job_parts"], t["staff"], t["requests"])
    services = _write_read(spark, result.job_services, out, "job_services")
    parts = _write_read(spark, result.job_parts, out, "job_parts")
    return services.select(
        "job_id", F.lit("service").alias("line_kind"), "description", "department",
        F.lit(None).cast("string").alias("part_no"), F.lit(None).cast("decimal(10,3)").alias("qty"), "rate",
    ).unionByName(
        parts.select(
            "job_id", F.lit("part").alias("line_kind"), "description", F.lit(None).cast("string").alias("department"),
            "part_no", "qty", "rate",
        )
    )


def run_generate_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "generate_invoices", out_dir)
    result = inv.generate_invoices(t["jobs"], t["job_services"], t["job_parts"], t["invoices"], t["requests"])
    decided = result.decided.persist()  # feeds the new invoices, the job updates and the refusals
    new = _write_read(spark, result.new_invoices, out, "new_invoices")
    write_table(t["invoices"].unionByName(new).withColumn("month", F.date_format("date_issued", "yyyy-MM")), out, "invoices", ["month"])
    write_table(result.jobs, out, "jobs")
    write_table(result.rejects, out, "rejects")
    decided.unpersist()
    return new.select(
        "job_id", "customer_id", "vehicle_id", "inv_num", "date_issued", "subtotal", "tax_rate", "tax_amount",
        "grand_total", "paid",
    )


def run_pay_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "pay_invoices", out_dir)
    result = inv.pay_invoices(t["invoices"], t["requests"])
    table = _write_read(spark, result.table, out, "invoices")
    write_table(result.rejects, out, "rejects")
    return table.select("id", "paid", "payment_method", "date_paid")


def run_void_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "void_invoices", out_dir)
    result = inv.void_invoices(t["invoices"], t["jobs"], t["requests"])
    outcomes = _write_read(spark, result.outcomes, out, "outcomes")
    write_table(result.invoices, out, "invoices")
    write_table(result.jobs, out, "jobs")
    return outcomes


def _estimates(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame, Tables]:
    """Estimates as created and as revised, written once and read back for the later steps."""
    t = Tables(spark, tables_dir)
    created = est.create_estimates(t["customers"], t["vehicles"], t["staff"], t["requests"])
    created_df = _write_read(spark, created.estimates, out, "created_estimates")
    write_table(created.rejects, out, "create_rejects")
    revised = est.revise_estimates(created_df, t["requests"])
    revised_df = _write_read(spark, revised.estimates, out, "estimates")
    write_table(revised.rejects, out, "revise_rejects")
    return created_df, revised_df, t


def run_create_estimates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "create_estimates", out_dir)
    created = est.create_estimates(t["customers"], t["vehicles"], t["staff"], t["requests"])
    estimates = _write_read(spark, created.estimates, out, "estimates")
    services, parts = est.estimate_line_tables(estimates)
    write_table(services, out, "estimate_services")
    write_table(parts, out, "estimate_parts")
    write_table(created.rejects, out, "rejects")
    return estimates.select(
        "id", "est_num", "customer_id", "vehicle_id", "staff_id", "date_issued", "valid_until", "status", "discount",
        "subtotal", "tax_amount", "grand_total",
    )


def run_revise_estimates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "revise_estimates", out_dir)
    _, estimates, _ = _estimates(spark, tables_dir, out)
    services, parts = est.estimate_line_tables(estimates)
    write_table(services, out, "estimate_services")
    write_table(parts, out, "estimate_parts")
    return estimates.select("id", "status", "discount", "subtotal", "tax_amount", "grand_total")


def run_convert_estimates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "convert_estimates", out_dir)
    created, revised, t = _estimates(spark, tables_dir, out)
    result = est.convert_estimates(created, revised, t["requests"])
    conversions = _write_read(spark, result.conversions, out, "conversions")
    write_table(result.jobs, out, "new_jobs")
    write_table(result.job_services, out, "new_job_services")
    write_table(result.job_parts, out, "new_job_parts")
    write_table(result.estimates, out, "converted_estimates")
    write_table(result.rejects, out, "rejects")
    return conversions


def run_estimate_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "estimate_documents", out_dir)
    _, estimates, t = _estimates(spark, tables_dir, out)
    return est.estimate_documents(estimates, t["customers"], t["vehicles"])


def run_estimate_status_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "estimate_status_summary", out_dir)
    created, revised, t = _estimates(spark, tables_dir, out)
    conversions = est.convert_estimates(created, revised, t["requests"]).conversions
    return est.estimate_status_summary(revised, conversions)


def run_apply_stock_movements(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "apply_stock_movements", out_dir)
    movements = _write_read(spark, stk.stock_movements(t["inventory"], t["requests"]), out, "movements")
    write_table(stk.balances_after(t["inventory"], movements), out, "inventory")
    write_table(movements.filter(F.col("outcome") != stk.APPLIED), out, "rejects")
    return movements.select("seq", "item_id", "outcome", "qty_after")


def run_stock_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stk.stock_balance_history(stk.stock_movements(t["inventory"], t["requests"]))


def run_receive_bills(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "receive_bills", out_dir)
    result = stk.receive_bills(t["inventory"], t["requests"])
    lines = result.lines.persist()  # matched lines feed receipts, bills, inventory and refusals
    receipts = _write_read(spark, result.receipts, out, "receipts")
    write_table(result.bills, out, "new_bills")
    write_table(result.inventory, out, "inventory")
    write_table(result.rejects, out, "rejects")
    lines.unpersist()
    return receipts


def run_pay_bills(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "pay_bills", out_dir)
    result = stk.pay_bills(t["purchase_bills"], t["requests"])
    table = _write_read(spark, result.table, out, "purchase_bills")
    write_table(result.rejects, out, "rejects")
    return table.select("id", "paid", "date_paid")


def run_pay_fixed_costs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "pay_fixed_costs", out_dir)
    result = stk.pay_fixed_costs(t["fixed_costs"], t["requests"])
    table = _write_read(spark, result.table, out, "fixed_costs")
    write_table(result.rejects, out, "rejects")
    return table.filter(F.col("_touched")).select("id", "paid", "last_paid_date", "active", "next_due_date")


def run_toggle_fixed_costs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = _out(spark, "toggle_fixed_costs", out_dir)
    result = stk.toggle_fixed_costs(t["fixed_costs"], t["requests"])
    table = _write_read(spark, result.table, out, "fixed_costs")
    write_table(result.rejects, out, "rejects")
    return table.filter(F.col("toggles").isNotNull()).select("id", "toggles", "active")


def run_approx_busiest_stock_items(spark: SparkSession, tables_dir: str, k: int = BUSIEST_K) -> DataFrame:
    """The k most-adjusted stock items with their request counts (exact counts, within the allowed error)."""
    requests = Tables(spark, tables_dir)["requests"].filter(
        (F.col("kind") == "adjust_stock") & F.col("target_id").isNotNull()
    )
    per_item = (
        requests.select("target_id", "seq").distinct()
        .groupBy(F.col("target_id").alias("item_id"))
        .agg(F.count(F.lit(1)).alias("count_estimate"))
    )
    return per_item.orderBy(F.col("count_estimate").desc(), "item_id").limit(k)
