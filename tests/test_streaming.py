"""The streaming jobs over a log split into files, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wrenchwork.operators import stock as stk
from wrenchwork.sources.requests import classify_requests
from wrenchwork.sources.tables import Tables
from wrenchwork.streaming import low_stock_alerts, requests_ingest, stock_balances


def _split_log(spark, small_dir, scratch_dir, parts: int = 4) -> list[str]:
    """Writes the log as seq-ordered files; the last file also redelivers rows of the first."""
    requests = Tables(spark, small_dir)["requests"]
    bounds = requests.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        chunk = requests.filter((F.col("seq") >= lo) & (F.col("seq") < hi))
        if i == parts - 1:
            chunk = chunk.unionByName(requests.filter(F.col("seq") < bounds[0] + 200))
        path = f"{scratch_dir}/staged/part{i}"
        chunk.coalesce(1).sortWithinPartitions("seq").write.parquet(path)
        paths.append(path)
    return paths


def _publish(spark, staged: str, source: str, i: int) -> None:
    spark.read.parquet(staged).coalesce(1).write.mode("append").parquet(source)


def test_ledger_survives_restarts(spark, small_dir, scratch_dir):
    staged = _split_log(spark, small_dir, scratch_dir)
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/ledger"
    inventory = Tables(spark, small_dir)["inventory"]
    for i, path in enumerate(staged):
        _publish(spark, path, source, i)
        query = stock_balances.start_stock_ledger(spark, source, inventory, out)
        query.awaitTermination()
    got = sorted(map(tuple, stock_balances.ledger_movements(spark, out).collect()))
    t = Tables(spark, small_dir)
    want = sorted(map(tuple, stk.apply_stock_movements(t["inventory"], t["requests"]).movements.collect()))
    assert got == want
    balances = {r.item_id: r.qty for r in stock_balances.current_balances(spark, out).collect()}
    final = {r.item_id: r.qty for r in stk.current_balances(stk.stock_movements(t["inventory"], t["requests"])).collect()}
    assert balances == final


def test_ingest_survives_restarts(spark, small_dir, scratch_dir):
    staged = _split_log(spark, small_dir, scratch_dir)
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/ingest"
    for i, path in enumerate(staged):
        _publish(spark, path, source, i)
        requests_ingest.start_requests_ingest(spark, source, out).awaitTermination()
    got = sorted(map(tuple, requests_ingest.ingested(spark, out).collect()))
    want = sorted(map(tuple, classify_requests(Tables(spark, small_dir)["requests"]).collect()))
    assert got == want


def _alerts(inventory, requests) -> list[tuple]:
    """Alerts of the batch ledger: each applied movement against the balance before it."""
    before = F.coalesce(F.lag("qty_after").over(Window.partitionBy("item_id").orderBy("seq")), "qty")
    levels = inventory.select(F.col("id").alias("item_id"), "qty", "reorder_qty")
    moved = stk.stock_movements(inventory, requests).join(levels, "item_id").withColumn("before", before)
    falls = moved.where("outcome = 'applied' and before > reorder_qty and qty_after <= reorder_qty")
    times = requests.select("seq", "ts").distinct()
    return sorted(map(tuple, falls.join(times, "seq").select("seq", "item_id", "ts", "qty_after", "reorder_qty").collect()))


def test_streams_equal_the_batch_result_in_any_file_order(spark, small_dir, scratch_dir):
    staged = _split_log(spark, small_dir, scratch_dir)
    t = Tables(spark, small_dir)
    source, inventory = f"{scratch_dir}/source", t["inventory"]
    for i in (3, 1, 0, 2):
        _publish(spark, staged[i], source, i)
        requests_ingest.start_requests_ingest(spark, source, f"{scratch_dir}/ingest").awaitTermination()
        stock_balances.start_stock_ledger(spark, source, inventory, f"{scratch_dir}/ledger").awaitTermination()
        low_stock_alerts.start_alerts(spark, source, inventory, f"{scratch_dir}/alerts").awaitTermination()
    log = classify_requests(t["requests"])
    assert sorted(map(tuple, requests_ingest.ingested(spark, f"{scratch_dir}/ingest").collect())) == sorted(map(tuple, log.collect()))
    moved = sorted(map(tuple, stock_balances.ledger_movements(spark, f"{scratch_dir}/ledger").collect()))
    assert moved == sorted(map(tuple, stk.apply_stock_movements(inventory, t["requests"]).movements.collect()))
    alerts = sorted(map(tuple, low_stock_alerts.current_alerts(spark, f"{scratch_dir}/alerts").collect()))
    assert alerts == _alerts(inventory, t["requests"]) and alerts


@pytest.fixture
def memory_state(spark):
    """A session that keeps the state of streams in memory, as Spark does unless told otherwise."""
    before = spark.conf.get(requests_ingest.STATE_STORE)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(requests_ingest.STATE_STORE, in_memory)
    yield
    assert spark.conf.get(requests_ingest.STATE_STORE) == in_memory
    spark.conf.set(requests_ingest.STATE_STORE, before)


def test_ledger_runs_in_a_session_with_default_settings(spark, small_dir, memory_state):
    t = Tables(spark, small_dir)
    moved = sorted(map(tuple, stock_balances.run_stream_stock_balances(spark, small_dir).collect()))
    assert moved == sorted(map(tuple, stk.apply_stock_movements(t["inventory"], t["requests"]).movements.collect()))


def test_alerts_run_in_a_session_with_default_settings(spark, small_dir, memory_state):
    t = Tables(spark, small_dir)
    alerts = low_stock_alerts.run_stream_low_stock_alerts(spark, small_dir)
    assert sorted(map(tuple, alerts.collect())) == _alerts(t["inventory"], t["requests"])


def test_late_movements_redo_only_what_they_change():
    """Blocks fed in any order end as if all had come in order."""
    draw = random.Random(4)
    moves = np.zeros(400, stock_balances.MOVES)
    moves["seq"], moves["outcome"] = np.arange(400), stock_balances.OPEN
    moves["action"] = [draw.choice([0, 0, 1, 1, 1, 2, 5]) for _ in moves]
    moves["qty"] = [draw.randrange(9) for _ in moves]
    expected = moves.copy()
    stock_balances.carry_balance(expected, 7, again=False)
    held = np.zeros(0, stock_balances.MOVES)
    order = draw.sample(range(400), 400)
    for i in range(0, 400, 23):
        held = stock_balances.merge_moves(held, moves[order[max(i - 5, 0) : i + 23]])
        changed, _ = stock_balances.carry_balance(held, 7, again=False)
        assert len(changed) <= len(held) and (held["outcome"] != stock_balances.OPEN).all()
    assert (held == expected).all()
    _, moved_on = stock_balances.carry_balance(held, 7, again=True)
    assert not moved_on


class CountedState:
    """A map of state values in memory that counts how often it is asked."""

    def __init__(self) -> None:
        self.values, self.calls = {}, 0

    def exists(self):
        self.calls += 1
        return bool(self.values)

    def getValue(self, key):
        self.calls += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value


def _ledger() -> tuple[stock_balances.StockLedger, dict[str, CountedState]]:
    states = {"items": CountedState(), "blocks": CountedState()}
    ledger = stock_balances.StockLedger()
    ledger.init(SimpleNamespace(getMapState=lambda name, *_: states[name]))
    return ledger, states


def _moves(draw: random.Random, items: int, seqs: range) -> pd.DataFrame:
    rows = [(f"item {draw.randrange(items)}", s, s, draw.choice([0, 0, 1, 1, 1, 2, 5]), draw.randrange(9), 7) for s in seqs]
    return pd.DataFrame(rows, columns=["item", "seq", "ts", "action", "qty", "opening"])


def test_state_calls_follow_the_items_and_not_the_time_between_their_movements():
    ledger, states = _ledger()
    rows = _moves(random.Random(5), 20, range(0, 1000 << 20, 1 << 20))
    assert sum(len(r) for r in ledger.handleInputRows((0,), iter([rows]), None)) == 1000
    assert sum(s.calls for s in states.values()) <= 3 * 20


@pytest.mark.parametrize(("block", "held"), [(1 << 12, 1 << 18), (8, 20)])
def test_divided_blocks_give_the_balances_of_one_pass(block, held, monkeypatch):
    monkeypatch.setattr(stock_balances, "BLOCK_MOVES", block)
    monkeypatch.setattr(stock_balances, "HELD_MOVES", held)
    rows = _moves(random.Random(6), 5, range(600))
    expected = {}
    for _, of_item in rows.groupby("item"):
        moves = np.zeros(len(of_item), stock_balances.MOVES)
        for name in ("seq", "action", "qty"):
            moves[name] = of_item[name]
        moves["outcome"] = stock_balances.OPEN
        stock_balances.carry_balance(moves, 7, again=False)
        expected |= {int(m["seq"]): (stock_balances.OUTCOMES[m["outcome"]], int(m["before"]), int(m["after"])) for m in moves}
    ledger, _ = _ledger()
    mixed, got = rows.sample(frac=1, random_state=6), {}
    for at in range(0, 600, 90):
        batch = mixed.iloc[max(at - 10, 0) : at + 90]  # some rows come twice
        for report in ledger.handleInputRows((0,), iter([batch.iloc[:40], batch.iloc[40:]]), None):
            for r in report.itertuples():
                assert r.corrects == (r.seq in got) and r.version >= got.get(r.seq, (0,))[0]
                got[r.seq] = (r.version, r.outcome, r.before_milli, r.after_milli)
    assert {seq: tuple(row[1:]) for seq, row in got.items()} == expected
