"""Generic appends, patches, unique keys, line replacement and new job cards on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wrenchwork.operators.tables import append_rows, check_unique, open_jobs, patch_rows, replace_lines
from wrenchwork.schemas import SCHEMAS

TS = dt.datetime(2024, 5, 1, 9, 0)


def _customers(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["customers"])


def test_check_unique_first_arrival_wins_and_nulls_never_clash(spark):
    existing = spark.createDataFrame([("a",), (None,)], "k string")
    incoming = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None), (5, None)], "seq long, k string")
    valid, rejects = check_unique(existing, incoming, ("k",))
    assert sorted(r.seq for r in valid.collect()) == [2, 4, 5]
    assert sorted(r.seq for r in rejects.collect()) == [1, 3]


def test_append_rows_fills_defaults_and_refuses_bad_rows(spark):
    # made-up customers for the test
    table = _customers(spark, [("c1", "Ann", None, None, None, None, "individual", None, TS)])
    rows = spark.createDataFrame(
        [(1, TS, None, "Bob", None), (2, TS, "c1", "Dup", None), (3, TS, None, None, None), (4, TS, None, "Long", "x" * 25)],
        "seq long, ts timestamp_ntz, id string, name string, customer_type string",
    )
    run = append_rows(table, rows, "customers")
    got = {r.name: r for r in run.table.collect()}
    assert set(got) == {"Ann", "Bob"}
    assert got["Bob"].customer_type == "individual" and len(got["Bob"].id) == 36 and got["Bob"].created_at == TS
    reasons = {r.seq: r.reason for r in run.rejects.collect()}
    assert reasons[2] == "duplicate_key"
    assert reasons[3] == "invalid:missing:name"
    assert reasons[4] == "invalid:too_long:customer_type"


def test_patch_rows_last_write_per_field(spark):
    # made-up customer and patches for the test
    table = _customers(spark, [("c1", "Ann", "1", "a@x", None, "n", "individual", None, TS)])
    patches = spark.createDataFrame(
        [(1, "c1", '{"name": "Anne", "phone": "2"}'), (2, "c1", '{"phone": null}'), (3, "c1", '{"notes": "later"}'),
         (4, "zz", '{"name": "x"}'), (5, "c1", '{"email": 5}')],
        "seq long, id string, payload string",
    )
    run = patch_rows(table, patches, "customers")
    row = run.table.first()
    assert (row.name, row.phone, row.email, row.notes) == ("Anne", None, "a@x", "later")
    assert {r.seq: r.reason for r in run.rejects.collect()} == {4: "not_found", 5: "invalid"}


def test_replace_lines_latest_non_null_list(spark):
    lines = spark.createDataFrame(
        [("l1", "j1", "old", None, Decimal("1.00")), ("l2", "j2", "keep", None, Decimal("2.00"))],
        SCHEMAS["job_services"],
    )
    item = "struct<description:string,department:string,rate:decimal(10,2)>"
    lists = spark.createDataFrame([(1, "j1"), (2, "j1"), (3, "j2")], "seq long, parent string").withColumn(
        "items",
        F.when(F.col("seq") == 1, F.array(F.struct(F.lit("a").alias("description"), F.lit(None).cast("string").alias("department"), F.lit(Decimal("5.00")).cast("decimal(10,2)").alias("rate"))))
        .when(F.col("seq") == 2, F.array().cast(f"array<{item}>"))
        .otherwise(F.lit(None).cast(f"array<{item}>")),
    )
    out = replace_lines(lines, lists, "job_id", "job_services")
    assert sorted((r.job_id, r.description) for r in out.collect()) == [("j2", "keep")]


def test_open_jobs_numbers_after_existing(spark):
    jobs = spark.createDataFrame([], SCHEMAS["jobs"]).unionByName(
        spark.createDataFrame([("j1", "JOB-00041", "c", "v", None, None, "pending", "normal", dt.date(2024, 1, 1), None, None, None, None, Decimal("0.00"), None, TS, TS)], SCHEMAS["jobs"])
    )
    svc = "array<struct<description:string,department:string,rate:decimal(10,2)>>"
    prt = "array<struct<description:string,part_no:string,qty:decimal(10,3),rate:decimal(10,2)>>"
    docs = spark.createDataFrame([(7, "c", "v", "completed"), (3, "c", "v", None)], "seq long, customer_id string, vehicle_id string, status string").select(
        "seq", F.lit(TS).alias("ts"), "customer_id", "vehicle_id", "status", F.lit(dt.date(2024, 2, 2)).alias("date_in"),
        F.lit(TS).alias("updated_at"), F.array().cast(svc).alias("services"), F.array().cast(prt).alias("parts"),
    )
    new, _, _ = open_jobs(jobs, docs)
    got = sorted((r.job_num, r.status, r.completed_at) for r in new.collect())
    assert got == [("JOB-00042", "pending", None), ("JOB-00043", "completed", None)]


def test_a_refused_row_takes_no_key(spark):
    existing = spark.createDataFrame([("a", "j0")], "id string, num string")
    rows = [(1, "a", "j1"), (2, "b", "j1"), (3, "b", "j2"), (4, "c", "j2"), (5, None, "j2"), (6, "d", None)]
    valid, rejects = check_unique(existing, spark.createDataFrame(rows, "seq long, id string, num string"), ("id", "num"))
    assert sorted(r.seq for r in valid.collect()) == [2, 4, 6]
    assert sorted(r.seq for r in rejects.collect()) == [1, 3, 5]


def test_patches_keep_the_rules_of_the_table(spark):
    # made-up customer and patches for the test
    table = _customers(spark, [("c1", "Ann", None, None, None, None, "individual", None, TS)])
    patches = [(1, "c1", '{"name": null}'), (2, "c1", '{"customer_type": "' + "x" * 25 + '"}'), (3, "c1", '{"phone": null}')]
    run = patch_rows(table, spark.createDataFrame(patches, "seq long, id string, payload string"), "customers")
    assert run.table.first().name == "Ann"
    assert {r.seq: r.reason for r in run.rejects.collect()} == {1: "invalid", 2: "invalid"}


def test_a_refused_job_leaves_no_lines_and_no_number(spark):
    # made-up job documents for the test: the first has an unknown status
    line = F.array(F.struct(F.lit("check").alias("description"), F.lit(None).cast("string").alias("department"), F.lit(5).alias("rate")))
    part = "array<struct<description:string,part_no:string,qty:decimal(10,3),rate:decimal(10,2)>>"
    docs = spark.createDataFrame([(1, "c", "v", "lost"), (2, "c", "v", "pending")], "seq long, customer_id string, vehicle_id string, status string")
    docs = docs.select(
        "*", F.lit(TS).alias("ts"), F.lit(TS).alias("updated_at"), F.lit(dt.date(2024, 2, 2)).alias("date_in"),
        line.alias("services"), F.array().cast(part).alias("parts"),
    )
    jobs, services, _ = open_jobs(spark.createDataFrame([], SCHEMAS["jobs"]), docs)
    new = jobs.collect()
    assert [r.job_num for r in new] == ["JOB-00001"]
    assert [r.job_id for r in services.collect()] == [new[0].id]
