"""Saving a batch of incoming records: new ones are added, known ones edited."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchwork.functions.frames import stored
from wrenchwork.functions.ids import derived_id
from wrenchwork.operators.tables import INVALID, MISSING_REFERENCE, append_rows, patch_rows
from wrenchwork.schemas import FOREIGN_KEYS, SCHEMAS
from wrenchwork.sources.requests import has_key, is_null_or_absent, typed_field, with_doc

#: Tables that take records this way, parents before the tables that refer to them.
SAVED_TABLES = ("customers", "vehicles", "staff", "expenses", "inventory")

#: Folder of the intermediate tables, beneath the cluster's shared one.
STEPS = "saved_records"

ADDED = "added"
EDITED = "edited"


@dataclass
class SaveRun:
    outcomes: DataFrame
    tables: dict[str, DataFrame]


def _typed(records: DataFrame, name: str) -> DataFrame:
    """The records as columns of the table, and ``misfit`` where one is no JSON object or has a value of another type."""
    values, misfit = {}, F.col("keys").isNull()
    for f in SCHEMAS[name].fields:
        if f.name not in ("id", "created_at"):
            values[f.name] = typed_field(f.name, f.dataType)
            misfit = misfit | (has_key(f.name) & ~is_null_or_absent(f.name) & values[f.name].isNull())
    return with_doc(records).select("seq", "ts", "id", *[v.alias(c) for c, v in values.items()], misfit.alias("misfit"))


def _save(table: DataFrame, records: DataFrame, name: str, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The table with the new rows, the table with the edits too, and the outcomes. ``parents`` hold all rows that may be named."""
    known = table.select("id").distinct()
    first = records.join(known, "id", "left_anti").groupBy("id").agg(F.min("seq").alias("seq"))
    records = stored(records.join(first.select("seq", F.lit(ADDED).alias("done")), "seq", "left"), STEPS)
    new = stored(_typed(records.where("done is not null"), name), STEPS)
    added = append_rows(table, new.where("not misfit").drop("misfit"), name, parents)
    table = stored(added.table, STEPS)
    refused = [added.rejects, new.where("misfit").select("seq", "id", F.lit(INVALID).alias("reason"))]

    edits = records.where("done is null").select("seq", "id", "payload")
    for child, column, parent in FOREIGN_KEYS:
        if child == name:
            ids = parents[parent].select(F.col("id").alias("_parent")).distinct()
            sent = with_doc(edits).select("seq", "id", "payload", typed_field(column, SCHEMAS[name][column].dataType).alias("_sent"))
            sent = stored(sent.join(ids, F.col("_sent") == F.col("_parent"), "left"), STEPS)
            orphan = F.col("_sent").isNotNull() & F.col("_parent").isNull()
            refused.append(sent.where(orphan).select("seq", "id", F.lit(f"{MISSING_REFERENCE}:{column}").alias("reason")))
            edits = sent.where(~orphan).select("seq", "id", "payload")
    edited = patch_rows(table, edits, name)
    refusals = reduce(DataFrame.unionByName, [*refused, edited.rejects]).select("seq", "reason")
    outcomes = records.select("seq", "id", "done").join(refusals, "seq", "left")
    return table, edited.table, outcomes.select("seq", F.lit(name).alias("table_name"), "id", F.coalesce("reason", "done", F.lit(EDITED)).alias("outcome"))


def save_records(tables: dict[str, DataFrame], records: DataFrame) -> SaveRun:
    """Adds and edits rows of ``SAVED_TABLES`` from a batch of records.

    ``records`` has a unique ``seq``, ``ts``, ``table_name``, the row's ``id`` and ``payload``, a JSON object of its
    fields. A record edits the row with its id: fields that it omits stay, null clears, and of several records the
    latest to carry a field wins. If there is no such row, the id's first record adds it, with
    defaults for what is omitted; a record without an id always adds a row. Records that break the table's
    rules or name an unknown customer are refused whole. If an id's first record is refused, its later ones
    find no row. ``outcomes`` has a row for each record of a known table.
    """
    # the batch may be costly to make, so it is made once, and each table reads its own part only
    batch = records.where(F.col("table_name").isin(*SAVED_TABLES)).select("seq", "ts", "table_name", "id", "payload")
    batch = stored(batch, STEPS)
    grown, saved, outcomes = {}, {}, []
    for name in SAVED_TABLES:
        mine = batch.where(F.col("table_name") == name).select("seq", "ts", F.coalesce("id", derived_id(name, F.col("seq"))).alias("id"), "payload")
        parents = {parent: grown[parent] for child, _, parent in FOREIGN_KEYS if child == name}
        grown[name], saved[name], done = _save(tables[name], mine, name, parents)
        outcomes.append(done)
    return SaveRun(outcomes=reduce(DataFrame.unionByName, outcomes), tables=saved)
