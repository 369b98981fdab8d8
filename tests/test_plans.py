"""Plan shape: reports stay in the JVM, push filters into the scan and read only needed columns."""

from __future__ import annotations

import pytest

from wrenchwork.plans import listings, maintenance, reporting

REPORTS = [
    reporting.run_vat_return,
    reporting.run_dashboard,
    reporting.run_profitability_report,
    reporting.run_job_duration_report,
    reporting.run_inventory_summary,
    listings.run_job_documents,
    listings.run_invoice_reprice_drift,
    listings.run_match_bill_items,
    listings.run_part_usage_by_month,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_have_no_python_in_the_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_vat_return_pushes_dates_and_prunes_columns(spark, small_dir):
    df = reporting.run_vat_return(spark, small_dir)
    plan = _plan(df)
    assert "GreaterThanOrEqual(date_issued,2024-02-01)" in plan
    assert "ReadSchema: struct<date_issued:date,subtotal:decimal(10,2)>" in plan


def test_top_customers_are_named_without_shuffling_all_customers(spark, small_dir):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = _plan(listings.run_top_customers_by_revenue(spark, small_dir))
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan


def test_a_new_load_replaces_the_tables_only_when_complete(spark, odd_dir, small_dir, scratch_dir):
    with pytest.raises(FileNotFoundError):
        maintenance.loaded_tables(spark, f"{scratch_dir}/tables")
    size = lambda: maintenance.loaded_tables(spark, f"{scratch_dir}/tables")["customers"].count()
    for folder in (small_dir, odd_dir):
        counts = {r.table_name: r.rows for r in maintenance.run_load_workshop_tables(spark, folder, f"{scratch_dir}/tables").collect()}
        assert size() == counts["customers"]
    # a made-up run that stopped before its last table
    spark.range(3).write.parquet(f"{scratch_dir}/tables/run-99991231T000000-0/customers.parquet")
    assert size() == counts["customers"]
