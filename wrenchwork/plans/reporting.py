"""Runnable report jobs: each reads the tables it needs from a data folder and returns a DataFrame.

A job takes ``(spark, tables_dir)`` plus report parameters with reproducible defaults. The
bundled reports (tax, inventory) also write their detail lists to an output folder, by
default beneath the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.functions.dates import month_bounds
from wrenchwork.operators import dashboard as dsh
from wrenchwork.operators import reports as rpt
from wrenchwork.plans.params import HORIZON_DAYS, REPORT_DATE, TAX_MONTH, TAX_YEAR
from wrenchwork.session import output_dir
from wrenchwork.sources.tables import Tables, write_table


def run_vat_return(spark: SparkSession, tables_dir: str, year: int = TAX_YEAR, month: int = TAX_MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rpt.vat_return(t["invoices"], t["expenses"], year, month)


def run_vat_invoice_register(spark: SparkSession, tables_dir: str, year: int = TAX_YEAR, month: int = TAX_MONTH) -> DataFrame:
    return rpt.vat_invoice_register(Tables(spark, tables_dir)["invoices"], year, month)


def run_expense_breakdown(spark: SparkSession, tables_dir: str, year: int = TAX_YEAR, month: int = TAX_MONTH) -> DataFrame:
    return rpt.expense_breakdown(Tables(spark, tables_dir)["expenses"], year, month)


def run_tax_report(
    spark: SparkSession, tables_dir: str, year: int = TAX_YEAR, month: int = TAX_MONTH, out_dir: str | None = None
) -> DataFrame:
    """The monthly tax report: writes the invoice register and expense breakdown, returns the VAT row.

    The period is validated before anything is read or written.
    """
    month_bounds(year, month)
    t = Tables(spark, tables_dir)
    out = output_dir(spark, f"tax_report/{year:04d}-{month:02d}", out_dir)
    write_table(rpt.vat_invoice_register(t["invoices"], year, month), out, "vat_invoice_register")
    write_table(rpt.expense_breakdown(t["expenses"], year, month), out, "expense_breakdown")
    return rpt.vat_return(t["invoices"], t["expenses"], year, month)


def run_monthly_pnl(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rpt.monthly_pnl(t["invoices"], t["expenses"], as_of)


def run_staff_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rpt.staff_productivity(t["staff"], t["jobs"], t["invoices"])


def run_department_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rpt.department_revenue(t["jobs"], t["invoices"])


def run_profitability_report(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Monthly P&L, staff productivity and department revenue as one labelled result."""
    t = Tables(spark, tables_dir)
    null_money = F.lit(None).cast("decimal(20,2)")
    months = rpt.monthly_pnl(t["invoices"], t["expenses"], as_of).select(
        F.lit("month").alias("section"),
        F.col("month").alias("label"),
        "revenue",
        "expenses",
        "profit",
        F.lit(None).cast("bigint").alias("jobs"),
    )
    staff = rpt.staff_productivity(t["staff"], t["jobs"], t["invoices"]).select(
        F.lit("staff").alias("section"),
        F.col("staff_id").alias("label"),
        "revenue",
        null_money.alias("expenses"),
        F.lit(None).cast("decimal(21,2)").alias("profit"),
        F.col("jobs_count").alias("jobs"),
    )
    departments = rpt.department_revenue(t["jobs"], t["invoices"]).select(
        F.lit("department").alias("section"),
        F.col("department").alias("label"),
        "revenue",
        null_money.alias("expenses"),
        F.lit(None).cast("decimal(21,2)").alias("profit"),
        "jobs",
    )
    return months.unionByName(staff).unionByName(departments)


def run_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rpt.inventory_summary(Tables(spark, tables_dir)["inventory"])


def run_low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rpt.low_stock(Tables(spark, tables_dir)["inventory"])


def run_reorder_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rpt.reorder_list(Tables(spark, tables_dir)["inventory"])


def run_inventory_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock summary with the reorder count; writes the low-stock and reorder lists."""
    inventory = Tables(spark, tables_dir)["inventory"]
    out = output_dir(spark, "inventory_report", out_dir)
    write_table(rpt.low_stock(inventory), out, "low_stock")
    write_table(rpt.reorder_list(inventory), out, "reorder_list")
    reorder = rpt.reorder_list(inventory).agg(F.count(F.lit(1)).alias("reorder_count"))
    return rpt.inventory_summary(inventory).crossJoin(reorder)


def run_turnaround_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rpt.turnaround_by_department(Tables(spark, tables_dir)["jobs"])


def run_turnaround_by_technician(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rpt.turnaround_by_technician(t["jobs"], t["staff"])


def run_job_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnaround by department and by technician as one labelled result."""
    t = Tables(spark, tables_dir)
    departments = rpt.turnaround_by_department(t["jobs"]).select(
        F.lit("department").alias("section"),
        F.col("department").alias("label"),
        F.lit(None).cast("string").alias("name"),
        "avg_days",
        "job_count",
    )
    technicians = rpt.turnaround_by_technician(t["jobs"], t["staff"]).select(
        F.lit("technician").alias("section"),
        F.col("staff_id").alias("label"),
        F.col("technician").alias("name"),
        "avg_days",
        "job_count",
    )
    return departments.unionByName(technicians)


def run_revenue_kpis(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return dsh.revenue_kpis(Tables(spark, tables_dir)["invoices"], as_of)


def run_net_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dsh.net_profit(t["invoices"], t["expenses"])


def run_job_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return dsh.job_counts(Tables(spark, tables_dir)["jobs"], as_of)


def run_overdue_jobs(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return dsh.overdue_jobs(Tables(spark, tables_dir)["jobs"], as_of)


def run_receivables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dsh.receivables(Tables(spark, tables_dir)["invoices"])


def run_overdue_payables(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return dsh.overdue_payables(Tables(spark, tables_dir)["purchase_bills"], as_of)


def run_fixed_costs_due(
    spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    return dsh.fixed_costs_due(Tables(spark, tables_dir)["fixed_costs"], as_of, horizon_days)


def run_payment_alerts(
    spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dsh.payment_alerts(t["purchase_bills"], t["fixed_costs"], as_of, horizon_days)


def run_monthly_trend(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dsh.monthly_trend(t["invoices"], t["expenses"], as_of)


def run_department_revenue_mtd(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dsh.department_revenue_mtd(t["jobs"], t["invoices"], as_of)


def run_dashboard(
    spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dsh.dashboard(
        t["invoices"], t["expenses"], t["jobs"], t["purchase_bills"], t["fixed_costs"], as_of, horizon_days
    )
