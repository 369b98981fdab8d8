"""Request-log commands against sequential replays of the same log."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import replay
from wrenchwork.operators import invoicing as inv
from wrenchwork.operators import stock as stk
from wrenchwork.sources.tables import Tables


def _pd(path: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{path}/{name}.parquet")


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _na(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def test_stock_movements_match_sequential_replay(spark, data_dir):
    want = replay.stock_movements(_pd(data_dir, "requests"), _pd(data_dir, "inventory"))
    t = Tables(spark, data_dir)
    got = {r.seq: (r.outcome, r.qty_after) for r in stk.apply_stock_movements(t["inventory"], t["requests"]).movements.collect()}
    assert got == want


def test_stock_segments_carry_across_small_blocks(spark, small_dir):
    want = replay.stock_movements(_pd(small_dir, "requests"), _pd(small_dir, "inventory"))
    t = Tables(spark, small_dir)
    got = {r.seq: (r.outcome, r.qty_after) for r in stk.stock_movements(t["inventory"], t["requests"], segment_block=7).collect()}
    assert got == want


def test_stock_fold_does_not_depend_on_partitioning(spark, small_dir):
    t = Tables(spark, small_dir)
    a = stk.stock_movements(t["inventory"], t["requests"]).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = stk.stock_movements(t["inventory"], t["requests"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_stock_fold_on_made_up_segments(spark):
    # made-up item and movements: sets split the history, a refused removal keeps the balance
    inventory = spark.createDataFrame([("i1", "decimal", 2)], "id string, name string, qty int").selectExpr(
        "id", "CAST(qty AS DECIMAL(10,3)) AS qty", "TIMESTAMP_NTZ '2023-01-01 00:00:00' AS created_at"
    )
    rows = [
        (1, "i1", '{"type": "remove", "qty": 3}'),
        (2, "i1", '{"type": "add", "qty": 1.0005}'),
        (3, "i1", '{"type": "remove", "qty": 3.001}'),
        (4, "i1", '{"type": "set", "qty": 10}'),
        (5, "i1", '{"type": "Add", "qty": 1}'),
        (6, "i1", '{"type": "remove", "qty": 10}'),
        (7, "i1", '{"type": "remove", "qty"'),
        (8, "zz", '{"type": "add", "qty": 1}'),
        (9, "i1", '{"type": "add", "qty": -2}'),
        (9, "i1", '{"type": "add", "qty": -2}'),
    ]
    requests = spark.createDataFrame(rows, "seq long, target_id string, payload string").selectExpr(
        "seq", "TIMESTAMP_NTZ '2024-01-01 10:00:00' AS ts", "'adjust_stock' AS kind", "target_id", "payload"
    )
    got = {r.seq: (r.outcome, None if r.qty_after is None else str(r.qty_after)) for r in stk.apply_stock_movements(inventory, requests).movements.collect()}
    assert got == {
        1: ("insufficient", "2.000"),
        2: ("applied", "3.001"),
        3: ("applied", "0.000"),
        4: ("applied", "10.000"),
        5: ("bad_type", "10.000"),
        6: ("applied", "0.000"),
        7: ("bad_payload", "0.000"),
        8: ("not_found", None),
        9: ("applied", "-2.000"),
    }


def test_pay_fixed_costs_matches_replay(spark, data_dir):
    want = replay.pay_fixed_costs(_pd(data_dir, "requests"), _pd(data_dir, "fixed_costs"))
    t = Tables(spark, data_dir)
    table = stk.pay_fixed_costs(t["fixed_costs"], t["requests"]).table.filter("_touched")
    got = {r.id: (r.paid, r.last_paid_date, r.active, r.next_due_date) for r in table.collect()}
    want = {k: (v[0], v[1], v[2], _na(v[3])) for k, v in want.items()}
    assert got == want


def test_pay_invoices_last_request_wins(spark, data_dir):
    want = replay.pay_invoices(_pd(data_dir, "requests"), _pd(data_dir, "invoices"))
    t = Tables(spark, data_dir)
    table = inv.pay_invoices(t["invoices"], t["requests"]).table
    got = {r.id: (r.paid, r.payment_method, r.date_paid) for r in table.collect() if r.id in want}
    assert got == want


def test_toggles_flip_once_per_request(spark, data_dir):
    want = replay.toggles(_pd(data_dir, "requests"), _pd(data_dir, "fixed_costs"))
    t = Tables(spark, data_dir)
    table = stk.toggle_fixed_costs(t["fixed_costs"], t["requests"]).table.filter(F.col("toggles").isNotNull())
    assert {r.id: (r.toggles, r.active) for r in table.collect()} == want


def test_void_first_request_wins(spark, data_dir):
    want = replay.void_invoices(_pd(data_dir, "requests"), _pd(data_dir, "invoices"))
    t = Tables(spark, data_dir)
    out = inv.void_invoices(t["invoices"], t["jobs"], t["requests"]).outcomes
    assert {r.seq: (r.invoice_id, r.job_id, r.outcome) for r in out.collect()} == want


def test_generate_invoices_numbers_and_prices(spark, small_dir):
    t = Tables(spark, small_dir)
    run = inv.generate_invoices(t["jobs"], t["job_services"], t["job_parts"], t["invoices"], t["requests"])
    new = run.new_invoices.orderBy("inv_num").collect()
    stored = _pd(small_dir, "invoices")
    start = max(len(stored), stored.inv_num.str.extract(r"^INV-(\d+)$")[0].dropna().astype(int).max())
    assert [r.inv_num for r in new] == [f"INV-{start + i:05d}" for i in range(1, len(new) + 1)]
    assert len({r.job_id for r in new}) == len(new)
    assert not set(r.job_id for r in new) & set(stored.job_id)
    assert all(r.grand_total == r.subtotal + r.tax_amount and r.paid is False for r in new)
    rejected = run.rejects.count()
    requests = _pd(small_dir, "requests")
    assert rejected + len(new) == requests[requests.kind == "invoice_job"].seq.nunique()


def test_deletes_match_replay(spark, data_dir):
    from wrenchwork.operators.deletes import delete_records

    names = ("customers", "vehicles", "staff", "inventory", "fixed_costs", "jobs", "invoices", "expenses", "purchase_bills")
    want = replay.deletes(_pd(data_dir, "requests"), {n: _pd(data_dir, n) for n in names})
    t = Tables(spark, data_dir)
    run = delete_records(t.get_many(names), t["requests"])
    got = {r.seq: r.outcome for r in run.outcomes.collect()}
    assert got == want


def test_document_lines_match_replay(spark, data_dir):
    from wrenchwork.sources.documents import document_lines

    want = replay.document_lines(_pd(data_dir, "requests"))
    got = {tuple(r) for r in document_lines(Tables(spark, data_dir)["requests"]).collect()}
    assert got == want


def test_request_targets_match_lookup(spark, data_dir):
    from wrenchwork.plans.maintenance import run_resolve_request_targets

    requests = _pd(data_dir, "requests").drop_duplicates("seq")
    tables = {n: set(_pd(data_dir, n).id) for n in ("inventory", "fixed_costs", "jobs", "invoices", "purchase_bills", "customers", "vehicles", "staff", "expenses")}
    created = requests[requests.kind == "create_estimate"].groupby("target_id").seq.min().to_dict()
    kinds = {
        "adjust_stock": "inventory", "update_job": "jobs", "invoice_job": "jobs", "pay_invoice": "invoices",
        "void_invoice": "invoices", "pay_bill": "purchase_bills", "pay_fixed_cost": "fixed_costs",
        "toggle_fixed_cost": "fixed_costs", "revise_estimate": "estimates", "convert_estimate": "estimates",
    }
    want = {}
    for r in requests.itertuples():
        if r.kind in ("create_estimate", "receive_bill"):
            continue
        if r.kind == "delete_record":
            p = replay.payload(r.payload)
            table = p.get("table") if p is not None and isinstance(p.get("table"), str) else None
        else:
            table = kinds.get(r.kind)
        target = _na(r.target_id)
        if table == "estimates":
            found = target in created and created[target] < r.seq
        else:
            found = table in tables and target in tables[table]
        want[r.seq] = (r.kind, target, table, bool(found))
    got = {r.seq: (r.kind, r.target_id, r.target_table, r.found) for r in run_resolve_request_targets(spark, data_dir).collect()}
    assert got == want


def test_receipts_match_replay(spark, data_dir):
    want = replay.receipts(_pd(data_dir, "requests"), _pd(data_dir, "inventory"))
    t = Tables(spark, data_dir)
    got = {r.id: r.qty_received for r in stk.receive_bills(t["inventory"], t["requests"]).receipts.collect()}
    assert got == want
