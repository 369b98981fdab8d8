"""Money rounding, search patterns, calendar helpers and numbering on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wrenchwork.functions.dates import month_bounds
from wrenchwork.functions.money import priced
from wrenchwork.functions.text import contains_pattern
from wrenchwork.operators.dashboard import trend_months
from wrenchwork.operators.reports import months_back
from wrenchwork.operators.stock import roll_due_date


def test_tax_rounds_half_even_from_unrounded_subtotal(spark):
    rows = [(Decimal("10.29900"),), (Decimal("10.30000"),), (Decimal("-5.00000"),), (Decimal("0.10000"),), (Decimal("10.25000"),)]
    df = spark.createDataFrame(rows, "raw decimal(20,5)")
    sub, tax, grand = priced(F.col("raw"))
    got = [tuple(r) for r in df.select(sub, tax, grand).collect()]
    assert got == [
        (Decimal("10.30"), Decimal("0.51"), Decimal("10.81")),
        (Decimal("10.30"), Decimal("0.52"), Decimal("10.82")),
        (Decimal("0.00"), Decimal("0.00"), Decimal("0.00")),
        (Decimal("0.10"), Decimal("0.00"), Decimal("0.10")),
        (Decimal("10.25"), Decimal("0.51"), Decimal("10.76")),
    ]


@pytest.mark.parametrize(
    "term,pattern",
    [("abc", "%abc%"), ("a%b", "%a%b%"), ("a_b", "%a_b%"), ("a\\%b", "%a\\%b%"), ("a\\xb", "%axb%"), ("ab\\", "%ab\\%")],
)
def test_contains_pattern(term, pattern):
    assert contains_pattern(term) == pattern


def test_trend_months_step_thirty_days():
    assert trend_months(dt.date(2001, 3, 31)) == ["2000-11", "2000-12", "2001-01", "2001-03"]
    assert len(trend_months(dt.date(2024, 12, 31))) == 5


def test_month_bounds_and_validation():
    assert month_bounds(2024, 2) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    for year, month in [(1999, 5), (2024, 0), (2024, 13)]:
        with pytest.raises(ValueError):
            month_bounds(year, month)


def test_months_back_clamps():
    assert months_back(dt.date(2024, 3, 31), 1) == dt.date(2024, 2, 29)
    assert months_back(dt.date(2024, 12, 31), 12) == dt.date(2023, 12, 31)


def _step(d: dt.date, freq: str) -> dt.date:
    if freq == "weekly":
        return d + dt.timedelta(days=7)
    m = {"monthly": 1, "quarterly": 3, "yearly": 12}[freq]
    total = d.year * 12 + d.month - 1 + m
    y, mo = divmod(total, 12)
    import calendar

    return dt.date(y, mo + 1, min(d.day, calendar.monthrange(y, mo + 1)[1]))


def test_roll_due_date_equals_folding_steps(spark):
    starts = [dt.date(2023, 1, 31), dt.date(2024, 2, 29), dt.date(2023, 8, 31), dt.date(2022, 11, 30), dt.date(2024, 5, 15)]
    rows = [(s, f, n) for s in starts for f in ("weekly", "monthly", "quarterly", "yearly") for n in (1, 2, 3, 5, 13, 50, 70)]
    df = spark.createDataFrame(rows, "start date, freq string, n int")
    got = df.select("start", "freq", "n", roll_due_date(F.col("start"), F.col("freq"), F.col("n")).alias("due")).collect()
    for r in got:
        want = r.start
        for _ in range(r.n):
            want = _step(want, r.freq)
        assert r.due == want, (r.start, r.freq, r.n)
