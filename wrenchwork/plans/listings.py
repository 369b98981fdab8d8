"""Runnable listing, document and analytics jobs over a folder of workshop tables.

Each job takes ``(spark, tables_dir)`` and example parameters with defaults; pass other values
for other searches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wrenchwork.operators import documents as doc
from wrenchwork.operators import insights as ins
from wrenchwork.operators import matching as mat
from wrenchwork.operators import search as srch
from wrenchwork.operators.pricing import job_totals, unbilled_jobs
from wrenchwork.plans.params import FORECAST_HORIZON_DAYS, REPORT_DATE, TOP_K
from wrenchwork.sources.tables import Tables

# Example search parameters of the listing jobs.
CUSTOMER_SEARCH = "al"
JOB_STATUS = "inprogress"
JOB_SEARCH = "to"
EXPENSE_SEARCH = "rent"
INVENTORY_SEARCH = "oil"


def run_search_customers(spark: SparkSession, tables_dir: str, search: str | None = CUSTOMER_SEARCH) -> DataFrame:
    return srch.search_customers(Tables(spark, tables_dir)["customers"], search)


def run_list_vehicles(spark: SparkSession, tables_dir: str, customer_id: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return srch.list_vehicles(t["vehicles"], t["customers"], customer_id)


def run_search_jobs(
    spark: SparkSession,
    tables_dir: str,
    status: str | None = JOB_STATUS,
    department: str | None = None,
    search: str | None = JOB_SEARCH,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return srch.search_jobs(t["jobs"], t["customers"], t["vehicles"], status, department, search)


def run_search_expenses(
    spark: SparkSession, tables_dir: str, category: str | None = None, search: str | None = EXPENSE_SEARCH
) -> DataFrame:
    return srch.search_expenses(Tables(spark, tables_dir)["expenses"], category, search)


def run_search_inventory(
    spark: SparkSession, tables_dir: str, category: str | None = None, search: str | None = INVENTORY_SEARCH
) -> DataFrame:
    return srch.search_inventory(Tables(spark, tables_dir)["inventory"], category, search)


def run_list_bills(
    spark: SparkSession, tables_dir: str, supplier_id: str | None = None, paid: bool | None = False
) -> DataFrame:
    return srch.list_bills(Tables(spark, tables_dir)["purchase_bills"], supplier_id, paid)


def run_list_by_name(spark: SparkSession, tables_dir: str, table_name: str = "fixed_costs") -> DataFrame:
    if table_name not in ("staff", "fixed_costs"):
        raise ValueError("table_name must be 'staff' or 'fixed_costs'")
    return srch.list_by_name(Tables(spark, tables_dir)[table_name])


def run_job_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return doc.job_documents(t["jobs"], t["job_services"], t["job_parts"], t["customers"], t["vehicles"], t["staff"])


def run_invoice_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return doc.invoice_documents(
        t["invoices"], t["jobs"], t["job_services"], t["job_parts"], t["customers"], t["vehicles"]
    )


def run_job_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return job_totals(t["jobs"], t["job_services"], t["job_parts"])


def run_unbilled_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unbilled_jobs(t["jobs"], t["job_services"], t["job_parts"], t["invoices"])


def run_match_bill_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mat.match_bill_items(t["purchase_bills"], t["inventory"])


def run_bill_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mat.bill_match_summary(t["purchase_bills"], t["inventory"])


def run_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.daily_revenue(Tables(spark, tables_dir)["invoices"])


def run_receivables_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ins.receivables_by_customer(t["invoices"], t["customers"])


def run_vehicle_service_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ins.vehicle_service_history(t["jobs"], t["invoices"])


def run_supplier_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.supplier_spend_by_month(Tables(spark, tables_dir)["purchase_bills"])


def run_part_usage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ins.part_usage_by_month(t["jobs"], t["job_parts"])


def run_invoice_reprice_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ins.invoice_reprice_drift(t["invoices"], t["jobs"], t["job_services"], t["job_parts"])


def run_top_customers_by_revenue(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ins.top_customers_by_revenue(t["invoices"], t["customers"], k)


def run_invoice_job_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ins.invoice_job_mismatch(t["invoices"], t["jobs"])


def run_cash_outflow_forecast(
    spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, horizon_days: int = FORECAST_HORIZON_DAYS
) -> DataFrame:
    return ins.cash_outflow_forecast(Tables(spark, tables_dir)["fixed_costs"], as_of, horizon_days)


def run_approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.approx_distinct_customers_by_month(Tables(spark, tables_dir)["invoices"])


def run_approx_turnaround_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.approx_turnaround_quantiles(Tables(spark, tables_dir)["jobs"])


def run_approx_invoice_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.approx_invoice_value_quantiles(Tables(spark, tables_dir)["invoices"])


def run_aged_receivables(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ins.aged_receivables(t["invoices"], t["customers"], as_of)


def run_stock_value_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.stock_value_by_category(Tables(spark, tables_dir)["inventory"])


def run_technician_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ins.technician_workload(t["jobs"], t["staff"])
