"""Queries built from other queries, checked against their parts or a plain-Python schedule."""

from __future__ import annotations

import datetime as dt

import pandas as pd

import replay
from wrenchwork.operators import stock as stk
from wrenchwork.plans import commands, listings, reporting
from wrenchwork.plans.params import FORECAST_HORIZON_DAYS, REPORT_DATE
from wrenchwork.sources.tables import Tables


def test_cash_outflow_forecast_matches_schedule(spark, small_dir):
    costs = pd.read_parquet(f"{small_dir}/fixed_costs.parquet")
    bound = REPORT_DATE + dt.timedelta(days=FORECAST_HORIZON_DAYS)
    step = {"monthly": 1, "quarterly": 3, "yearly": 12}
    want = set()
    for c in costs.itertuples():
        if not c.active or c.next_due_date is None or pd.isna(c.next_due_date):
            continue
        due = c.next_due_date
        while due <= bound:
            want.add((c.id, due, c.amount, due < REPORT_DATE))
            if c.frequency == "weekly":
                due = due + dt.timedelta(days=7)
            elif c.frequency in step:
                due = replay.add_months(due, step[c.frequency])
            else:
                break
    got = {tuple(r) for r in listings.run_cash_outflow_forecast(spark, small_dir).collect()}
    assert got == want


def test_stock_balance_history_from_replay(spark, small_dir):
    requests = pd.read_parquet(f"{small_dir}/requests.parquet")
    moves = replay.stock_movements(requests, pd.read_parquet(f"{small_dir}/inventory.parquet"))
    adj = requests[requests.kind == "adjust_stock"].drop_duplicates("seq").set_index("seq")
    want = {}
    for seq in sorted(moves):
        outcome, qty = moves[seq]
        if qty is None:
            continue
        key = (adj.loc[seq, "target_id"], adj.loc[seq, "ts"].date())
        n, applied, _ = want.get(key, (0, 0, None))
        want[key] = (n + 1, applied + (outcome == "applied"), qty)
    got = {(r.item_id, r.day): (r.movements, r.applied, r.qty_close) for r in commands.run_stock_balance_history(spark, small_dir).collect()}
    assert got == want


def test_dashboard_equals_its_parts(spark, small_dir):
    row = reporting.run_dashboard(spark, small_dir).first()
    parts = [
        reporting.run_revenue_kpis, reporting.run_job_counts, reporting.run_receivables,
        reporting.run_overdue_payables, reporting.run_fixed_costs_due,
    ]
    for run in parts:
        part = run(spark, small_dir).first().asDict()
        assert all(row[k] == v for k, v in part.items()), run.__name__
    profit = reporting.run_net_profit(spark, small_dir).first()
    assert (row.total_expenses, row.net_profit) == (profit.total_expenses, profit.net_profit)
    overdue = sorted(r.id for r in reporting.run_overdue_jobs(spark, small_dir).collect())
    assert row.overdue_job_ids == overdue
    alerts = sorted((r.due_date, r.type, r.id) for r in reporting.run_payment_alerts(spark, small_dir).collect())
    assert row.alert_ids == [f"{t}:{i}" for _, t, i in alerts]
    trend = reporting.run_monthly_trend(spark, small_dir).collect()
    assert row.revenue_by_month == {r.month: r.revenue for r in trend}
    assert row.expenses_by_month == {r.month: r.expenses for r in trend}
    mtd = reporting.run_department_revenue_mtd(spark, small_dir).collect()
    assert row.department_revenue == {r.department: r.revenue for r in mtd}


def test_receipts_and_adjustments_fold_in_seq_order(spark, small_dir):
    t = Tables(spark, small_dir)
    receipt = stk.receive_bills(t["inventory"], t["requests"])
    with_receipts = {r.id: r.qty for r in stk.final_balances(t["inventory"], t["requests"], receipt.stock_in).collect()}
    without = {r.id: r.qty for r in stk.final_balances(t["inventory"], t["requests"]).collect()}
    received = {r.id for r in receipt.receipts.collect()}
    assert set(with_receipts) == set(without)
    assert all(with_receipts[i] == without[i] for i in without if i not in received)
