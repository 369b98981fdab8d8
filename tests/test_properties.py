"""Empty inputs and batch-splitting properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wrenchwork.operators import dashboard as dsh
from wrenchwork.operators import invoicing as inv
from wrenchwork.operators import reports as rpt
from wrenchwork.operators import stock as stk
from wrenchwork.schemas import SCHEMAS
from wrenchwork.sources.tables import Tables

AS_OF = dt.date(2024, 12, 31)


def _empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def test_scalar_reports_on_empty_tables_are_one_row_of_zeros(spark):
    invoices, expenses, jobs = _empty(spark, "invoices"), _empty(spark, "expenses"), _empty(spark, "jobs")
    bills, costs = _empty(spark, "purchase_bills"), _empty(spark, "fixed_costs")
    zero = Decimal("0")
    assert tuple(dsh.revenue_kpis(invoices, AS_OF).first()) == (zero, zero, zero)
    assert tuple(dsh.net_profit(invoices, expenses).first()) == (zero, zero, zero)
    assert tuple(dsh.job_counts(jobs, AS_OF).first()) == (0, 0, 0, 0, 0, 0)
    assert tuple(dsh.overdue_payables(bills, AS_OF).first()) == (zero, 0)
    assert tuple(dsh.fixed_costs_due(costs, AS_OF).first()) == (zero, 0)
    vat = rpt.vat_return(invoices, expenses, 2024, 2).first()
    assert vat.period == "2024-02" and vat.net_vat == zero and vat.total_expenses == zero
    trend = dsh.monthly_trend(invoices, expenses, AS_OF).collect()
    assert [r.month for r in trend] == dsh.trend_months(AS_OF) and all(r.revenue == zero for r in trend)
    row = dsh.dashboard(invoices, expenses, jobs, bills, costs, AS_OF).first()
    assert row.overdue_job_ids == [] and row.alert_ids == [] and len(row.revenue_by_month) == len(trend)
    assert rpt.monthly_pnl(invoices, expenses, AS_OF).count() == 0


def test_stock_in_two_batches_equals_one(spark, small_dir):
    t = Tables(spark, small_dir)
    requests = t["requests"]
    cut = requests.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    first = stk.apply_stock_movements(t["inventory"], requests.filter(F.col("seq") <= cut))
    second = stk.apply_stock_movements(first.inventory, requests.filter(F.col("seq") > cut))
    whole = stk.apply_stock_movements(t["inventory"], requests)
    split = {tuple(r) for r in first.movements.collect()} | {tuple(r) for r in second.movements.collect()}
    assert split == {tuple(r) for r in whole.movements.collect()}
    assert sorted(map(tuple, second.inventory.select("id", "qty").collect())) == sorted(
        map(tuple, whole.inventory.select("id", "qty").collect())
    )


def test_payments_in_two_batches_equal_one(spark, small_dir):
    t = Tables(spark, small_dir)
    requests = t["requests"]
    cut = requests.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    once = inv.pay_invoices(t["invoices"], requests).table
    twice = inv.pay_invoices(
        inv.pay_invoices(t["invoices"], requests.filter(F.col("seq") <= cut)).table, requests.filter(F.col("seq") > cut)
    ).table
    cols = ["id", "paid", "payment_method", "date_paid"]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
