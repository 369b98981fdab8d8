"""Exact money arithmetic shared by pricing, reports and purchasing.

Two rounding modes are in play. Stored amounts (subtotals, line quantities) are rounded
half away from zero to the column scale, which is what a decimal cast does. Tax is rounded
half to even from the unrounded subtotal, so it is computed with ``bround``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


# Tax rate applied to every new invoice and estimate, in percent.
DEFAULT_TAX_RATE = Decimal("5.00")


def money_sum(col: Column | str) -> Column:
    """Sum of a ``decimal(10,2)`` column that is 0, not null, over no rows."""
    return F.coalesce(F.sum(col), F.lit(Decimal("0.00"))).cast("decimal(20,2)")


def line_value(qty: Column | str, price: Column | str) -> Column:
    """Exact ``qty × price``: ``decimal(10,3) × decimal(10,2)`` gives ``decimal(21,5)``."""
    return F.col(qty) * F.col(price) if isinstance(qty, str) else qty * price


def to_scale(col: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals, as storing into the column does."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def priced(raw: Column, tax_rate: Decimal = DEFAULT_TAX_RATE) -> tuple[Column, Column, Column]:
    """Subtotal, tax and grand total from an exact pre-tax amount ``raw``.

    A negative ``raw`` (discount above the lines) is clamped to 0. The subtotal is ``raw``
    rounded half away from zero to cents; the tax is ``raw × rate / 100`` rounded half to
    even from the unrounded amount, so 10.299 is taxed 0.51 while its subtotal is 10.30.
    """
    clamped = F.greatest(raw.cast("decimal(20,5)"), F.lit(Decimal("0")).cast("decimal(20,5)"))
    subtotal = clamped.cast("decimal(10,2)")
    rate = F.lit(tax_rate / Decimal(100)).cast("decimal(6,4)")
    tax = F.bround(clamped * rate, 2).cast("decimal(10,2)")
    grand = (subtotal + tax).cast("decimal(10,2)")
    return subtotal, tax, grand


def items_value(items: Column | str, dtype: str = "decimal(31,5)") -> Column:
    """Exact ``Σ qty × cost_price`` over an array of bill items, 0 for an empty or null list.

    Computed inside the row with a higher-order function, so bill totals need no explode and
    no shuffle.
    """
    arr = F.col(items) if isinstance(items, str) else items
    zero = F.lit(Decimal("0")).cast(dtype)
    total = F.aggregate(
        arr, zero, lambda acc, x: (acc + F.coalesce(x["qty"] * x["cost_price"], F.lit(Decimal("0")))).cast(dtype)
    )
    return F.coalesce(total, zero)
