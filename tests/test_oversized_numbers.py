"""Numbers that do not fit their column refuse one request and leave the others alone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from wrenchwork.operators.stock import apply_stock_movements, receive_bills
from wrenchwork.schemas import SCHEMAS
from wrenchwork.sources.documents import document_lines
from wrenchwork.sources.tables import Tables

TS = dt.datetime(2024, 5, 1, 9, 0)


@pytest.fixture
def log(spark):
    """A request log from (kind, target, payload), made up for the test."""
    return lambda *rows: spark.createDataFrame([(i, TS, *r) for i, r in enumerate(rows, 1)], SCHEMAS["requests"])


def test_stock_keeps_balances_of_any_size(spark, small_dir, log):
    stock = Tables(spark, small_dir)["inventory"].limit(1).cache()
    item = stock.first().id
    moves = log(
        ("adjust_stock", item, '{"type": "set", "qty": 9999999}'),
        ("adjust_stock", item, '{"type": "add", "qty": 1e17}'),
        ("adjust_stock", item, '{"type": "add", "qty": 9999999}'),
    )
    run = apply_stock_movements(stock, moves)
    assert [r.outcome for r in run.movements.orderBy("seq").collect()] == ["applied", "bad_payload", "applied"]
    assert run.inventory.first().qty == Decimal("19999998.000")
