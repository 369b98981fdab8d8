"""Generic table changes: append rows with defaults and checks, patch fields, enforce unique
keys, replace child lines, and open new job cards from documents.

Each takes the current table and a table of changes ordered by ``seq`` and returns the new table
plus the refused rows with a reason, with the same outcome as applying the changes one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wrenchwork.functions.frames import stored, with_values
from wrenchwork.functions.ids import derived_id, document_number, number_suffix
from wrenchwork.operators.integrity import row_reasons
from wrenchwork.operators.numbering import number_rows
from wrenchwork.schemas import COLUMN_DEFAULTS, FOREIGN_KEYS, SCHEMAS, UNIQUE_KEYS
from wrenchwork.session import shared_dir
from wrenchwork.sources.requests import typed_field

DUPLICATE_KEY = "duplicate_key"
MISSING_REFERENCE = "missing_reference"
INVALID = "invalid"
NOT_FOUND = "not_found"


@dataclass
class ChangeRun:
    table: DataFrame
    rejects: DataFrame


def _default(name: str, column: str, dtype) -> Column | None:
    value = COLUMN_DEFAULTS.get(name, {}).get(column)
    if value is None:
        return None
    if isinstance(dtype, DecimalType):
        value = Decimal(str(value))
    return F.lit(value).cast(dtype)


def check_unique(existing: DataFrame, incoming: DataFrame, keys: tuple[str, ...], order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Incoming rows whose keys clash neither with existing rows nor with an earlier accepted row.

    A null key never clashes. A refused row takes no key, so with several keys a later row may be
    valid although an earlier, refused one shares a key with it. Rows are therefore decided in
    rounds: those that come first on all their keys are accepted, those that clash with them are
    refused, and the rest goes on. With one key, one round decides all. ``order`` is unique.
    Returns ``(valid, rejects)``; rejects carry ``reason``.
    """

    def clashing(rows: DataFrame, taken: DataFrame) -> DataFrame:
        """Adds ``_clash``: whether ``taken`` holds one of the row's keys."""
        rows = rows.withColumn("_clash", F.lit(False))
        for key in keys:
            used = taken.filter(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct().withColumn("_used", F.lit(True))
            rows = rows.join(used, F.col(key) == F.col("_k"), "left").withColumn("_clash", F.col("_clash") | F.col("_used").isNotNull())
            rows = rows.drop("_k", "_used")
        return rows

    def leading(rows: DataFrame) -> DataFrame:
        """Adds ``_leads``: whether the row comes first on every key it has."""
        marked = rows.withColumn("_leads", F.lit(True))
        for key in keys:
            first = rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(F.min(order).alias("_first"))
            marked = marked.join(first, F.col(key) == F.col("_k"), "left")
            marked = marked.withColumn("_leads", F.col("_leads") & F.coalesce(F.col("_first") == F.col(order), F.lit(True)))
            marked = marked.drop("_k", "_first")
        return marked

    checked = clashing(incoming, existing)
    refused = [checked.filter("_clash").drop("_clash")]
    open_ = checked.filter("not _clash").drop("_clash")
    accepted = []
    shared_dir(incoming.sparkSession)  # rounds are cut by checkpoints in the shared folder
    while True:
        marked = leading(open_)
        if len(keys) > 1:
            marked = marked.checkpoint()
        accepted.append(marked.filter("_leads").drop("_leads"))
        waiting = marked.filter("not _leads").drop("_leads")
        if len(keys) == 1:
            refused.append(waiting)
            break
        if waiting.isEmpty():
            break
        checked = clashing(waiting, accepted[-1])
        refused.append(checked.filter("_clash").drop("_clash"))
        open_ = checked.filter("not _clash").drop("_clash")
    return reduce(DataFrame.unionByName, accepted), reduce(DataFrame.unionByName, refused).withColumn("reason", F.lit(DUPLICATE_KEY))


def append_rows(
    table: DataFrame, rows: DataFrame, name: str, parents: dict[str, DataFrame] | None = None
) -> ChangeRun:
    """Inserts rows, filling ``id`` (derived from ``seq``), ``created_at`` (from ``ts``) and defaults.

    ``rows`` carries ``seq`` and ``ts`` plus any subset of the table's columns. Rows that fail
    validation, clash on a unique key or name a missing parent (when ``parents`` are given) are
    refused whole.
    """
    schema = SCHEMAS[name]
    cols = []
    for f in schema.fields:
        col = F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)
        if f.name == "id":
            col = F.coalesce(col, derived_id(name, F.col("seq")))
        elif f.name == "created_at":
            col = F.coalesce(col, F.col("ts"))
        else:
            default = _default(name, f.name, f.dataType)
            if default is not None:
                col = F.coalesce(col, default)
        cols.append(col.cast(f.dataType).alias(f.name))
    filled = rows.select("seq", *cols)
    checked = filled.withColumn("_reasons", row_reasons(filled, name))
    invalid = checked.filter(F.size("_reasons") > 0).withColumn("reason", F.concat(F.lit(INVALID + ":"), F.array_join("_reasons", ","))).drop("_reasons")
    valid, rejects = checked.filter(F.size("_reasons") == 0).drop("_reasons"), [invalid]
    for child, column, parent in FOREIGN_KEYS:
        if child != name or not parents or parent not in parents:
            continue
        keys = parents[parent].select(F.col("id").alias("_pk")).distinct()
        orphan = F.col(column).isNotNull() & F.col("_pk").isNull()
        joined = valid.join(keys, F.col(column) == F.col("_pk"), "left")
        rejects.append(joined.filter(orphan).drop("_pk").withColumn("reason", F.lit(f"{MISSING_REFERENCE}:{column}")))
        valid = joined.filter(~orphan).drop("_pk")
    # keys come last, so that only rows that are otherwise valid take one
    valid, dups = check_unique(table, valid, UNIQUE_KEYS.get(name, ("id",)))
    rejects.append(dups)
    return ChangeRun(
        table=table.unionByName(valid.select(*table.columns)),
        rejects=reduce(DataFrame.unionByName, [r.select("seq", "id", "reason") for r in rejects]),
    )


def patch_rows(table: DataFrame, patches: DataFrame, name: str, key: str = "id") -> ChangeRun:
    """Partial updates: a present field sets, an explicit null clears, an absent field keeps.

    ``patches`` has ``seq``, the target ``id`` and ``payload``, a JSON object of fields. Per row and
    field the latest patch carrying the field wins. A patch naming no row, or with a value that
    does not fit its column or that the table does not allow there, is refused whole.
    """
    schema = SCHEMAS[name]
    editable = [f for f in schema.fields if f.name not in (key, "created_at")]
    p = patches.withColumn("doc", F.expr("try_parse_json(payload)")).withColumn("keys", F.json_object_keys("payload"))
    bad = F.col("keys").isNull()
    for f in editable:
        present = F.coalesce(F.array_contains("keys", f.name), F.lit(False))
        value = typed_field(f.name, f.dataType)
        null_sent = F.expr(f"is_variant_null(variant_get(doc, '$.{f.name}'))")
        p = p.withColumn(f"has_{f.name}", present).withColumn(f"v_{f.name}", value)
        bad = bad | (present & ~null_sent & F.col(f"v_{f.name}").isNull())
    # the table's own rules, applied to the fields that were sent
    values = {f.name: F.col(f"v_{f.name}") if f in editable else F.lit(None).cast(f.dataType) for f in schema.fields}
    p = p.withColumn("_bad", bad).select(F.struct("*").alias("p"), *[v.alias(c) for c, v in values.items()])
    broken = F.exists(row_reasons(p, name), lambda r: F.array_contains(F.col("p.keys"), F.element_at(F.split(r, ":"), -1)))
    p = p.select("p.*", F.coalesce(broken, F.lit(False)).alias("_broken"))
    bad = F.col("_bad") | F.col("_broken")
    known = table.select(F.col(key).alias("id")).distinct().withColumn("_known", F.lit(True))
    checked = p.join(known, "id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit(NOT_FOUND)).when(bad, F.lit(INVALID))
    )
    # both the new table and the refusals come from here, and reading the payloads is most of the work
    sent = [c for f in editable for c in (f"has_{f.name}", f"v_{f.name}")]
    checked = stored(checked.select("seq", "id", "reason", *sent), "checked_patches")
    winners = checked.filter(F.col("reason").isNull()).groupBy("id").agg(
        *[
            F.max_by(F.struct(F.col(f"v_{f.name}").alias("v")), F.when(F.col(f"has_{f.name}"), F.col("seq"))).alias(f"w_{f.name}")
            for f in editable
        ]
    )
    out = with_values(
        table.join(winners.withColumnRenamed("id", key), key, "left"),
        table.columns,
        {f.name: F.when(F.col(f"w_{f.name}").isNotNull(), F.col(f"w_{f.name}.v")).otherwise(F.col(f.name)) for f in editable},
    )
    return ChangeRun(table=out, rejects=checked.filter(F.col("reason").isNotNull()).select("seq", "id", "reason"))


def replace_lines(lines: DataFrame, lists: DataFrame, parent_key: str, table: str) -> DataFrame:
    """Replaces all lines of a parent with the latest non-null list sent for it.

    ``lists`` has ``seq``, ``parent`` and ``items`` (an array of line structs). A null list keeps
    the lines, an empty one removes them; new lines get ids derived from the request and position.
    """
    latest = (
        lists.filter(F.col("items").isNotNull())
        .groupBy("parent")
        .agg(F.max_by(F.struct("seq", "items"), "seq").alias("w"))
        .select("parent", "w.seq", "w.items")
    )
    kept = lines.join(latest.select(F.col("parent").alias(parent_key)), parent_key, "left_anti")
    new = latest.select(F.col("parent").alias(parent_key), "seq", F.posexplode("items").alias("pos", "x")).select(
        derived_id(table, F.col("seq"), F.col("pos")).alias("id"), parent_key, "x.*"
    )
    return kept.unionByName(new.select(*lines.columns))


def open_jobs(jobs: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New job cards from documents, numbered ``JOB-`` in seq order after the existing ones.

    ``docs`` has ``seq``, ``ts``, the job's header columns and ``services``/``parts`` arrays.
    A terminal status does not set ``completed_at``. A document that is no valid job, or whose id
    is taken, yields nothing: no job, no lines and no number. Returns the new jobs, services and parts.
    """
    given = F.col("id") if "id" in docs.columns else F.lit(None).cast("string")
    docs = docs.withColumn("id", F.coalesce(given, derived_id("jobs", F.col("seq"))))
    header = docs.drop("services", "parts", "job_num")
    refused = append_rows(jobs, header, "jobs").rejects.select("seq")
    accepted = docs.join(refused, "seq", "left_anti")
    start = jobs.agg(
        F.greatest(F.count(F.lit(1)), F.coalesce(F.max(number_suffix("job_num", "JOB")), F.lit(0))).alias("_start")
    )
    numbered = number_rows(accepted.drop("job_num").crossJoin(start), "seq", F.col("_start"))
    numbered = numbered.withColumn("job_num", document_number("JOB", F.col("number")))
    new_jobs = append_rows(jobs.limit(0), numbered.drop("services", "parts"), "jobs").table

    def lines(kind: str) -> DataFrame:
        return accepted.select(F.col("id").alias("job_id"), "seq", F.posexplode(F.coalesce(kind, F.array())).alias("pos", "x"))

    services = lines("services").select(
        derived_id("job_services", F.col("seq"), F.col("pos")).alias("id"), "job_id",
        F.col("x.description").alias("description"), F.col("x.department").alias("department"),
        F.col("x.rate").cast("decimal(10,2)").alias("rate"),
    )
    parts = lines("parts").select(
        derived_id("job_parts", F.col("seq"), F.col("pos")).alias("id"), "job_id",
        F.col("x.description").alias("description"), F.col("x.part_no").alias("part_no"),
        F.col("x.qty").cast("decimal(10,3)").alias("qty"), F.col("x.rate").cast("decimal(10,2)").alias("rate"),
    )
    return new_jobs, services, parts
