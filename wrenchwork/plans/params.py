"""Default parameters of the runnable jobs, so that a run is reproducible.

Reports take an explicit report date instead of reading the clock. The defaults are the
example period used throughout the documentation and tests; pass other values to run a
report for another day or month.
"""

from __future__ import annotations

import datetime as dt

REPORT_DATE = dt.date(2024, 12, 31)
TAX_YEAR = 2024
TAX_MONTH = 2
INACTIVE_SINCE = dt.date(2024, 1, 1)
HORIZON_DAYS = 30
FORECAST_HORIZON_DAYS = 90
TOP_K = 10
BUSIEST_K = 20


def sql_params(
    as_of: dt.date = REPORT_DATE,
    year: int = TAX_YEAR,
    month: int = TAX_MONTH,
    horizon_days: int = HORIZON_DAYS,
) -> dict[str, str]:
    """Literal values for the placeholders of the reference SQL kept beside the operators."""
    from wrenchwork.functions.dates import month_bounds
    from wrenchwork.operators.dashboard import trend_months
    from wrenchwork.operators.reports import months_back

    first, last = month_bounds(year, month)
    return {
        "as_of": as_of.isoformat(),
        "month_start": as_of.replace(day=1).isoformat(),
        "horizon_end": (as_of + dt.timedelta(days=horizon_days)).isoformat(),
        "forecast_end": (as_of + dt.timedelta(days=FORECAST_HORIZON_DAYS)).isoformat(),
        "since": months_back(as_of, 12).isoformat(),
        "trend_months": ", ".join(f"'{m}'" for m in trend_months(as_of)),
        "year": str(year),
        "month": str(month),
        "first": first.isoformat(),
        "last": last.isoformat(),
        "period": f"{year:04d}-{month:02d}",
        "top_k": str(TOP_K),
        "cutoff": INACTIVE_SINCE.isoformat(),
    }
