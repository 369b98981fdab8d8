"""Replaying the whole request log against the stored tables, and applying delete requests.

The replay applies every command kind set-wise and writes the end state of every table:

* estimates: created, revised, then converted into new jobs with their lines;
* stock: adjustments and bill receipts folded together in seq order (a receipt is an addition
  at its own seq), so a removal sees stock that arrived before it;
* jobs: header updates and line replacements, plus converted jobs; a job's final status is the
  latest status event by seq across updates, invoicing (``invoiced``) and voiding
  (``completed``), and its completion date is stamped by the first terminal event;
* invoices: generated from the updated jobs and lines, then paid, then voided;
* bills, recurring costs: paid and toggled;
* deletes last, against the resulting tables.

Interactions between kinds are resolved in this order except where noted (status and stock
are exact by seq). Every table is written, then read back for the row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.functions.frames import with_values
from wrenchwork.operators import estimates as est
from wrenchwork.operators import invoicing as inv
from wrenchwork.operators import job_updates as upd
from wrenchwork.operators import stock as stk
from wrenchwork.operators.deletes import apply_deletions, delete_records
from wrenchwork.schemas import TABLE_NAMES, TERMINAL_STATUSES
from wrenchwork.session import output_dir
from wrenchwork.sources.requests import command_requests, distinct_requests
from wrenchwork.sources.tables import Tables, write_table

STORED = tuple(n for n in TABLE_NAMES if n != "requests")


def _status_events(checked_updates: DataFrame, invoiced: DataFrame, voided: DataFrame) -> DataFrame:
    """(job id, seq, day, status) for every accepted status change of any kind."""
    updates = checked_updates.filter(F.col("reason").isNull() & F.col("has_status")).select(
        F.col("target_id").alias("id"), "seq", "day", F.col("v_status").alias("status")
    )
    return updates.unionByName(invoiced).unionByName(voided)


def run_delete_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies delete requests to the stored tables and the estimates of the log; writes what remains."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "delete_records", out_dir)
    created = est.create_estimates(t["customers"], t["vehicles"], t["staff"], t["requests"]).estimates
    revised = est.revise_estimates(created, t["requests"]).estimates
    estimates = spark.read.parquet(write_table(revised, f"{out}/_stage", "estimates"))
    tables = t.get_many(STORED) | {"estimates": estimates}
    outcomes = spark.read.parquet(write_table(delete_records(tables, t["requests"]).outcomes, out, "outcomes"))
    for name, df in apply_deletions(tables, outcomes).items():
        write_table(df, out, name)
    return outcomes


def run_replay_request_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replays the log and writes the end state of every table; returns the row count per table."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "replay_request_log", out_dir)

    def durable(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{out}/_stage", name))

    # without copies and laid out by kind, so that each command reads its own requests only
    log = write_table(distinct_requests(t["requests"]), f"{out}/_stage", "requests", partition_by=["kind"])
    requests = spark.read.schema(t["requests"].schema).parquet(log).select(t["requests"].columns)

    # estimates and conversions
    created = est.create_estimates(t["customers"], t["vehicles"], t["staff"], requests).estimates
    created = durable(created, "created_estimates")
    revised = durable(est.revise_estimates(created, requests).estimates, "revised_estimates")
    converted = est.convert_estimates(created, revised, requests)

    # stock: receipts and adjustments in one seq-ordered fold
    receipt = stk.receive_bills(t["inventory"], requests)
    inventory = stk.final_balances(t["inventory"], requests, durable(receipt.stock_in, "stock_in"))

    # jobs: headers, lines, converted jobs
    checked = durable(
        upd.checked_job_updates(t["jobs"], t["staff"], requests).drop("doc", "keys", "payload"), "checked_updates"
    )
    jobs = upd.apply_job_updates(t["jobs"], t["staff"], requests, checked).jobs.unionByName(converted.jobs)
    lines = upd.replace_job_lines(t["jobs"], t["job_services"], t["job_parts"], t["staff"], requests, checked)
    services = lines.job_services.unionByName(converted.job_services)
    parts = lines.job_parts.unionByName(converted.job_parts)
    jobs, services, parts = durable(jobs, "jobs_updated"), durable(services, "job_services"), durable(parts, "job_parts")

    # invoices: generate, pay, void
    generated = inv.generate_invoices(jobs, services, parts, t["invoices"], requests)
    invoices = durable(generated.invoices, "invoices_generated")
    paid = inv.pay_invoices(invoices, requests).table
    voided = inv.void_invoices(paid, jobs, requests)
    invoice_events = generated.accepted.select(F.col("job_id").alias("id"), "seq", "day", F.lit("invoiced").alias("status"))
    void_events = voided.outcomes.filter(F.col("outcome") == "voided").join(
        command_requests(requests, "void_invoice", need_object=False).select("seq", "day"), "seq"
    ).select(F.col("job_id").alias("id"), "seq", "day", F.lit("completed").alias("status"))
    events = _status_events(checked, invoice_events, void_events)
    last = events.groupBy("id").agg(
        F.max_by("status", "seq").alias("_status"),
        F.min_by("day", F.when(F.col("status").isin(*TERMINAL_STATUSES), F.col("seq"))).alias("_done"),
    )
    final_jobs = with_values(
        jobs.join(last, "id", "left"),
        jobs.columns,
        {"status": F.coalesce("_status", "status"), "completed_at": F.coalesce("completed_at", "_done")},
    )

    # bills and recurring costs
    bills = t["purchase_bills"].withColumn("date_paid", F.lit(None).cast("date")).unionByName(
        receipt.bills.withColumn("date_paid", F.lit(None).cast("date"))
    )
    bills = stk.pay_bills(bills, requests).table
    costs = stk.pay_fixed_costs(t["fixed_costs"], requests).table.drop("_touched")
    costs = stk.toggle_fixed_costs(costs, requests).table.drop("toggles")

    state = {
        "customers": t["customers"],
        "vehicles": t["vehicles"],
        "staff": t["staff"],
        "inventory": inventory,
        "fixed_costs": costs,
        "jobs": final_jobs,
        "job_services": services,
        "job_parts": parts,
        "invoices": voided.invoices,
        "expenses": t["expenses"],
        "purchase_bills": bills,
        "estimates": converted.estimates,
    }
    at_rest = ("customers", "vehicles", "staff", "expenses", "job_services", "job_parts")  # stored or unchanged so far
    state = {k: v if k in at_rest else durable(v, f"pre_delete_{k}") for k, v in state.items()}
    outcomes = spark.read.parquet(write_table(delete_records(state, requests).outcomes, f"{out}/_stage", "delete_outcomes"))
    remaining = apply_deletions(state, outcomes)
    counts = []
    for name, df in remaining.items():
        path = write_table(df, out, name)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)
