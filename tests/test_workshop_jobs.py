"""Job history, reordering, customer care, labels and saved records: against plain Python, and a second run on their own output."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import replay
from wrenchwork.operators.customer_care import erase_personal_data, inactive_customers
from wrenchwork.operators.job_history import job_status_timeline
from wrenchwork.operators.records import SAVED_TABLES, save_records
from wrenchwork.operators.stock import receive_bills
from wrenchwork.schemas import SCHEMAS
from wrenchwork.sources.tables import Tables

DAY = dt.date(2024, 12, 31)
NOW = dt.datetime(2024, 1, 1)


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


def made(spark, name, *rows):
    """A table of made-up rows, given by the columns that matter."""
    fields = SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def periods(df) -> dict:
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.job_id, r.period)):
        if out[r.job_id]:
            assert out[r.job_id][-1][2] == r.from_seq
        out[r.job_id].append((r.status, r.from_seq, r.to_seq))
        assert r.period == len(out[r.job_id]) and (r.since is None) == (r.from_seq is None)
    return {job: [p[:2] for p in of] for job, of in out.items()}


def test_timeline_equals_a_replay(tables):
    names = ("jobs", "staff", "invoices", "requests")
    got = periods(job_status_timeline(*(tables[n] for n in names)))
    jobs, staff, invoices, requests = (tables[n].toPandas() for n in names)
    want = replay.status_periods(requests, jobs, staff, invoices)
    assert got == want and any(len(p) > 2 for p in want.values())


def test_a_job_is_invoiced_again_once_it_has_no_invoice(spark):
    """Made-up requests: refused while an invoice is left, accepted after the last void, and never twice."""
    steps = [
        ("invoice_job", "j", "{}"), ("void_invoice", "i1", None), ("invoice_job", "j", "{}"), ("update_job", "j", '{"status": "qc"}'),
        ("void_invoice", "i2", None), ("void_invoice", "i2", None), ("invoice_job", "j", '{"date_issued": "soon"}'),
        ("invoice_job", "j", "{}"), ("update_job", "j", '{"status": "invoiced"}'), ("invoice_job", "j", "{}"), ("void_invoice", None, None),
    ]
    requests = made(spark, "requests", *({"seq": n, "ts": NOW, "kind": k, "target_id": t, "payload": p} for n, (k, t, p) in enumerate(steps)))
    jobs = made(spark, "jobs", {"id": "j", "status": "invoiced"}, {"id": "quiet", "status": "qc"})
    invoices = made(spark, "invoices", {"id": "i1", "job_id": "j"}, {"id": "i2", "job_id": "j"})
    got = periods(job_status_timeline(jobs, made(spark, "staff"), invoices, requests.union(requests)))
    assert got == {"j": [("invoiced", None), ("completed", 1), ("qc", 3), ("completed", 4), ("invoiced", 7)], "quiet": [("qc", None)]}


def matcher(inventory):
    """part number, name -> the one stock item that a line stands for."""
    by = {"part_no": defaultdict(list), "name": defaultdict(list)}
    for r in inventory:
        for c, keys in by.items():
            if r[c]:
                keys[r[c].lower()].append(r.id)

    def match(part_no, name):
        found = by["part_no"].get((part_no or "").lower(), []) or by["name"].get((name or "").lower(), [])
        return found[0] if len(found) == 1 else None

    return match


def test_erased_customers_keep_their_amounts(tables):
    cutoff = dt.date(2024, 1, 1)
    owned = tables.get_many(("customers", "vehicles", "jobs"))
    erased = inactive_customers(**owned, invoices=tables["invoices"], cutoff=cutoff).cache()
    after = {n: df.cache() for n, df in erase_personal_data(owned, erased).items()}
    gone = {r.customer_id for r in erased.collect()}
    assert {r.id for r in after["customers"].where("name = 'Erased' and phone is null and email is null").collect()} == gone and gone
    for name, table in after.items():
        key = "id" if name == "customers" else "customer_id"
        kept = ~F.col(key).isin(*gone)
        assert table.count() == owned[name].count() and table.where(kept).exceptAll(owned[name].where(kept)).isEmpty()
    assert after["jobs"].select("id", "discount", "date_in").exceptAll(owned["jobs"].select("id", "discount", "date_in")).isEmpty()
    again = erase_personal_data(after, inactive_customers(**after, invoices=tables["invoices"], cutoff=cutoff))
    assert all(again[n].exceptAll(after[n]).isEmpty() for n in again)


def test_saving_records(spark):
    """Made-up records: edits that omit, clear and repeat fields, new rows, and refusals of each kind."""
    tables = {n: made(spark, n) for n in SAVED_TABLES}
    known = {"id": "c1", "name": "Ann", "phone": "1", "email": "a@x.test", "customer_type": "individual", "created_at": NOW}
    tables["customers"] = made(spark, "customers", known)
    batch = [
        ("customers", "c1", {"phone": "2", "email": None}, "edited"),
        ("customers", "c1", {"phone": "3"}, "edited"),
        ("customers", "c1", {"name": None}, "invalid"),
        ("customers", "c2", {"name": "Bo"}, "added"),
        ("customers", "c2", {"trn": "t"}, "edited"),
        ("customers", None, {"phone": "4"}, "invalid:missing:name"),
        ("vehicles", "v1", {"customer_id": "c2", "year": 2020}, "added"),
        ("vehicles", "v1", {"customer_id": "nobody"}, "missing_reference:customer_id"),
        ("vehicles", "v2", {"customer_id": "nobody"}, "missing_reference:customer_id"),
        ("vehicles", "v3", {"customer_id": "c1", "year": "old"}, "invalid"),
        ("vehicles", "v3", {"make": "m"}, "not_found"),
        ("inventory", "i1", {"name": "oil", "qty": 2.5}, "added"),
        ("inventory", "i2", None, "invalid"),
        ("elsewhere", "e", {}, None),
    ]
    rows = [(n, NOW, t, i, None if p is None else json.dumps(p)) for n, (t, i, p, _) in enumerate(batch)]
    run = save_records(tables, spark.createDataFrame(rows, "seq long, ts timestamp_ntz, table_name string, id string, payload string"))
    assert {r.seq: r.outcome for r in run.outcomes.collect()} == {n: o for n, (*_, o) in enumerate(batch) if o}
    people = {r.id: (r.name, r.phone, r.email, r.trn, r.customer_type) for r in run.tables["customers"].collect()}
    assert people == {"c1": ("Ann", "3", None, None, "individual"), "c2": ("Bo", None, None, "t", "individual")}
    assert [(r.id, r.customer_id, r.year) for r in run.tables["vehicles"].collect()] == [("v1", "c2", 2020)]
    assert [(r.id, r.qty, r.cost_price) for r in run.tables["inventory"].collect()] == [("i1", Decimal("2.5"), 0)]


def counted(spark, rows):
    """The rows, and a counter of how often Spark makes one of them."""
    made_rows = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made_rows.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), made_rows


def test_a_batch_of_records_is_made_once(spark):
    """A batch may be the result of a long query, so its rows are not made anew for each table and step."""
    tables = {n: made(spark, n) for n in SAVED_TABLES}
    rows = [(n, NOW, "staff", f"s{n % 3}", json.dumps({"name": f"made-up {n}"})) for n in range(9)]
    batch, times = counted(spark, spark.createDataFrame(rows, "seq long, ts timestamp_ntz, table_name string, id string, payload string"))
    run = save_records(tables, batch)
    assert sorted(r.outcome for r in run.outcomes.collect()) == ["added"] * 3 + ["edited"] * 6
    assert {r.id: r.name for r in run.tables["staff"].collect()} == {f"s{n}": f"made-up {n + 6}" for n in range(3)}
    assert times.value == len(rows)


def test_received_bills_are_read_once(spark):
    """The bills, the stock and the receipts of a made-up log come from one reading of its requests."""
    item = {"part_no": "P1", "part_name": "oil", "qty": 2, "cost_price": 3}
    payload = json.dumps({"supplier_id": "s", "bill_date": "2024-01-02", "items": [item]})
    rows = [(n, NOW, "receive_bill", f"b{n}", payload) for n in range(4)]
    requests, times = counted(spark, spark.createDataFrame(rows, "seq long, ts timestamp_ntz, kind string, target_id string, payload string"))
    stock = made(spark, "inventory", {"id": "i1", "name": "oil", "part_no": "P1", "qty": Decimal(1), "created_at": NOW})
    run = receive_bills(stock, requests)
    assert [r.qty for r in run.inventory.collect()] == [9]
    assert sorted(r.id for r in run.bills.collect()) == ["b0", "b1", "b2", "b3"]
    assert run.stock_in.count() == 4
    assert times.value == len(rows)
