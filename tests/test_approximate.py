"""Approximate summaries against exact brute-force values and their allowed error."""

from __future__ import annotations

import math

import pandas as pd

from wrenchwork.plans import commands, listings


def _rank_ok(values: list, got, q: float) -> bool:
    """``got`` occurs in ``values`` at a rank within 0.01·n of ceil(q·n); exact when n <= 100."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    slack = 0 if n <= 100 else 0.01 * n
    return any(abs(r - target) <= slack for r in ranks)


def test_invoice_value_quantiles(spark, small_dir):
    inv = pd.read_parquet(f"{small_dir}/invoices.parquet")
    inv["month"] = pd.to_datetime(inv.date_issued).dt.strftime("%Y-%m")
    groups = {m: list(g.subtotal) for m, g in inv.groupby("month")}
    rows = listings.run_approx_invoice_value_quantiles(spark, small_dir).collect()
    assert {r.month for r in rows} == set(groups)
    for r in rows:
        assert r.invoices == len(groups[r.month])
        assert _rank_ok(groups[r.month], r.p50_subtotal, 0.5) and _rank_ok(groups[r.month], r.p90_subtotal, 0.9)


def test_turnaround_quantiles(spark, small_dir):
    jobs = pd.read_parquet(f"{small_dir}/jobs.parquet")
    jobs = jobs[jobs.completed_at.notna() & jobs.department.notna()]
    days = (pd.to_datetime(jobs.completed_at) - pd.to_datetime(jobs.date_in)).dt.days
    groups = {d: list(v) for d, v in days.groupby(jobs.department)}
    rows = listings.run_approx_turnaround_quantiles(spark, small_dir).collect()
    assert {r.department for r in rows} == set(groups)
    for r in rows:
        assert r.job_count == len(groups[r.department])
        assert _rank_ok(groups[r.department], r.p50_days, 0.5) and _rank_ok(groups[r.department], r.p90_days, 0.9)


def test_distinct_customers_within_five_percent(spark, small_dir):
    inv = pd.read_parquet(f"{small_dir}/invoices.parquet")
    inv["month"] = pd.to_datetime(inv.date_issued).dt.strftime("%Y-%m")
    exact = inv.groupby("month").customer_id.nunique().to_dict()
    for r in listings.run_approx_distinct_customers_by_month(spark, small_dir).collect():
        assert abs(r.customers_estimate - exact[r.month]) <= 0.05 * exact[r.month]


def test_busiest_items_within_allowed_error(spark, small_dir):
    req = pd.read_parquet(f"{small_dir}/requests.parquet")
    moves = req[(req.kind == "adjust_stock") & req.target_id.notna()].drop_duplicates("seq")
    counts = moves.target_id.value_counts()
    n = len(moves)
    rows = commands.run_approx_busiest_stock_items(spark, small_dir).collect()
    got = {r.item_id: r.count_estimate for r in rows}
    assert len(rows) <= 20
    for item, est in got.items():
        assert counts[item] <= est <= counts[item] + 0.01 * n
    top = counts.sort_values(ascending=False).head(20)
    for item, c in top.items():
        if c > 0.01 * n:
            assert item in got
