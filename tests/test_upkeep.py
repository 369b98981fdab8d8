"""Jobs that correct the stored tables: against plain Python over the same rows, and a second run on their own output."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wrenchwork.operators.customers import customer_statements, merge_duplicate_customers
from wrenchwork.operators.dashboard import receivables
from wrenchwork.schemas import SCHEMAS
from wrenchwork.sources.tables import Tables

OWNED = ("vehicles", "jobs", "invoices")
AS_OF = dt.date(2024, 12, 31)


@pytest.fixture
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def merges(customers) -> dict[str, str]:
    """Merged record -> kept record, by joining sets one contact at a time."""
    root = {c.id: c.id for c in customers}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holder = {}
    for c in customers:
        digits = re.sub("[^0-9]", "", c.phone or "")
        keys = [(c.email or "").strip(" ").lower(), digits[-9:] if len(digits) >= 9 and len(c.phone) <= 50 else ""]
        for key in filter(None, keys):
            root[find(c.id)] = find(holder.setdefault(key, c.id))
    groups = defaultdict(list)
    for c in customers:
        groups[find(c.id)].append((c.created_at, c.id))
    return {i: min(g)[1] for g in groups.values() for _, i in g if i != min(g)[1]}


def test_merging_customers(tables):
    """Some stored customers get a made-up second record, by e-mail or by phone, which takes over half of their rows."""
    twice = F.xxhash64("id") % 5 == 0
    second = tables["customers"].where(twice).withColumns(
        {
            "id": F.concat(F.lit("2-"), "id"), "created_at": F.expr("created_at + interval 1 day * (length(name) % 3 - 1)"),
            "email": F.when(F.length("name") % 2 == 0, F.concat(F.lit(" "), F.upper("email"))), "phone": F.concat(F.lit("00"), "phone"),
        }
    )
    customers = tables["customers"].unionByName(second).cache()
    moved = F.when((F.xxhash64("customer_id") % 5 == 0) & (F.hash("id") % 2 == 0), F.concat(F.lit("2-"), "customer_id"))
    owned = {n: df.withColumn("customer_id", F.coalesce(moved, "customer_id")).cache() for n, df in tables.get_many(OWNED).items()}
    run = merge_duplicate_customers(customers, owned)
    want = merges(customers.select("id", "phone", "email", "created_at").collect())
    held = {n: Counter(r.customer_id for r in df.select("customer_id").collect()) for n, df in owned.items()}
    assert {r.id: tuple(r)[1:] for r in run.merged.collect()} == {i: (k, *(held[n][i] for n in OWNED)) for i, k in want.items()}
    assert want
    after = {r.id: r.customer_id for r in run.tables["jobs"].collect()}
    assert after == {r.id: want.get(r.customer_id, r.customer_id) for r in owned["jobs"].collect()}
    again = merge_duplicate_customers(run.tables["customers"], {n: run.tables[n] for n in OWNED})
    assert again.merged.count() == 0


def test_a_chain_of_contacts_is_one_customer(spark):
    """Made-up customers: each shares an e-mail with one neighbour and a phone with the other."""
    day = dt.datetime(2024, 1, 1)
    rows = [
        (f"c{i:03d}", "n", f"+971 50 {1_000_000 + i // 2}", f" User{(i + 1) // 2}@x.test ", None, None, "individual", None, day)
        for i in range(120)
    ]
    rows += [("short", "n", "12345678", "", None, None, "individual", None, day), ("none", "n", None, None, None, None, "x", None, day)]
    run = merge_duplicate_customers(spark.createDataFrame(rows, SCHEMAS["customers"]), {})
    assert {r.merged_into for r in run.merged.collect()} == {"c000"} and run.merged.count() == 119
    assert sorted(r.id for r in run.tables["customers"].collect()) == ["c000", "none", "short"]


def test_statements_add_up_to_the_receivables(tables):
    last = {}
    for r in sorted(customer_statements(tables["invoices"]).collect(), key=lambda r: (r.customer_id, r.month)):
        assert r.opening == last.get(r.customer_id, 0) and r.closing == r.opening + r.invoiced - r.paid
        last[r.customer_id] = r.closing
    assert sum(last.values()) == receivables(tables["invoices"]).first().unpaid_invoices_amount
