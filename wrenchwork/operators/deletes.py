"""Delete requests with the model's cascade, restrict and set-null rules.

Requests are applied in seq order, set-wise. A delete of a parent row is refused (``blocked``)
while a referencing row still exists, i.e. was not deleted by an earlier request. Rather than
joining each request with every referencing row (a fleet customer may own a third of all jobs),
the referencing rows are first reduced per parent and creation seq (stored rows count as created
before the log) to the latest deletion seq among them, with "never deleted" as +infinity; a
request at seq ``s`` is blocked when some span was created before ``s`` and ends after it.
Tables are decided in levels, children first (jobs and estimates, then staff and vehicles, then
customers), all tables of a level in one pass over unioned keys and references, so a chain of
deletes in one log behaves as it would one request at a time.

Rules: job, estimate and bill lines go with their parent; a customer, vehicle or job with an
invoice cannot be deleted; deleting staff clears ``jobs.staff_id`` but is blocked by an estimate
that names them; invoices are removed by voiding, not by a delete request.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchwork.functions.frames import with_values
from wrenchwork.sources.requests import BAD_PAYLOAD, NOT_FOUND, command_requests, field

DELETED = "deleted"
BLOCKED = "blocked"
UNSUPPORTED = "unsupported_table"

_NEVER = 9223372036854775807  # "never deleted"

# Referencing (child table, column) per parent table whose rows block the parent's deletion.
RESTRICTING = {
    "customers": [("vehicles", "customer_id"), ("jobs", "customer_id"), ("invoices", "customer_id"), ("estimates", "customer_id")],
    "vehicles": [("jobs", "vehicle_id"), ("invoices", "vehicle_id"), ("estimates", "vehicle_id")],
    "jobs": [("invoices", "job_id")],
    "staff": [("estimates", "staff_id")],
}
# Tables a delete request may name, by level: a table's blockers live in earlier levels.
LEVELS = (
    ("estimates", "purchase_bills", "expenses", "inventory", "fixed_costs", "jobs"),
    ("staff", "vehicles"),
    ("customers",),
)
DELETABLE = tuple(t for level in LEVELS for t in level)


@dataclass
class DeleteRun:
    outcomes: DataFrame
    source: dict[str, DataFrame]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The remaining tables; built on demand, as callers usually store ``outcomes`` first."""
        return apply_deletions(self.source, self.outcomes)


def _born(df: DataFrame) -> Column:
    """Seq at which a row came to exist; stored rows existed before the log."""
    return F.col("create_seq") if "create_seq" in df.columns else F.lit(-1).cast("long")


def delete_records(tables: dict[str, DataFrame], requests: DataFrame) -> DeleteRun:
    """Applies ``delete_record`` requests; returns per-request outcomes and the remaining tables.

    ``tables`` holds the stored tables and, optionally, ``estimates``. Outcome: ``deleted``,
    ``not_found`` (no such row, or deleted earlier), ``blocked``, ``bad_payload`` or
    ``unsupported_table``. All tables are decided together, one pass per level of LEVELS.
    """
    reqs = command_requests(requests, "delete_record").select("seq", "target_id", "bad", field("table").alias("table_name"))
    present = [t for t in DELETABLE if t in tables]
    keys = reduce(
        DataFrame.unionByName,
        [tables[t].select(F.lit(t).alias("table_name"), F.col("id").alias("target_id"), _born(tables[t]).alias("_b")) for t in present],
    ).groupBy("table_name", "target_id").agg(F.min("_b").alias("_born"))
    edges = [
        tables[child]
        .filter(F.col(column).isNotNull())
        .select(
            F.lit(parent).alias("table_name"), F.col(column).alias("target_id"),
            F.lit(child).alias("child_table"), F.col("id").alias("child_id"), _born(tables[child]).alias("_from"),
        )
        for parent, refs in RESTRICTING.items()
        for child, column in refs
        if parent in tables and child in tables
    ]
    blockers = reduce(DataFrame.unionByName, edges) if edges else None
    checked = (
        reqs.filter(~F.col("bad") & F.col("table_name").isin(*present))
        .join(keys, ["table_name", "target_id"], "left")
        .withColumn("_exists", F.when(F.col("_born") < F.col("seq"), F.lit(True)))
    )
    decided: DataFrame | None = None
    for level in LEVELS:
        mine = checked.filter(F.col("table_name").isin(*level))
        if blockers is not None:
            rows = blockers.filter(F.col("table_name").isin(*level))
            if decided is not None:
                gone = decided.filter(F.col("outcome") == DELETED).select(
                    F.col("table_name").alias("child_table"), F.col("target_id").alias("child_id"), F.col("seq").alias("_del")
                )
                rows = rows.join(gone, ["child_table", "child_id"], "left")
            else:
                rows = rows.withColumn("_del", F.lit(None).cast("long"))
            # one row per parent and creation seq: the latest deletion among those rows
            spans = rows.groupBy("table_name", "target_id", "_from").agg(
                F.max(F.coalesce(F.col("_del"), F.lit(_NEVER))).alias("_until")
            )
            hits = (
                mine.select("seq", "table_name", "target_id")
                .join(spans, ["table_name", "target_id"])
                .filter((F.col("_from") < F.col("seq")) & (F.col("_until") > F.col("seq")))
                .select("seq").distinct().withColumn("_blocked", F.lit(True))
            )
            mine = mine.join(hits, "seq", "left")
        else:
            mine = mine.withColumn("_blocked", F.lit(None).cast("boolean"))
        first = (
            mine.filter(F.col("_exists").isNotNull() & F.col("_blocked").isNull())
            .groupBy("table_name", "target_id")
            .agg(F.min("seq").alias("_first"))
        )
        outcome = (
            F.when(F.col("_exists").isNull(), F.lit(NOT_FOUND))
            .when(F.col("_blocked").isNotNull(), F.lit(BLOCKED))
            .when(F.col("seq") == F.col("_first"), F.lit(DELETED))
            .otherwise(F.lit(NOT_FOUND))
        )
        part = mine.join(first, ["table_name", "target_id"], "left").select("seq", "table_name", "target_id", outcome.alias("outcome"))
        decided = part if decided is None else decided.unionByName(part)
    missing_tables = reqs.filter(~F.col("bad") & F.col("table_name").isin(*[t for t in DELETABLE if t not in tables])).select(
        "seq", "table_name", "target_id", F.lit(NOT_FOUND).alias("outcome")
    )
    other = reqs.filter(F.col("bad") | ~F.coalesce(F.col("table_name").isin(*DELETABLE), F.lit(False))).select(
        "seq", "table_name", "target_id",
        F.when(F.col("bad"), F.lit(BAD_PAYLOAD)).otherwise(F.lit(UNSUPPORTED)).alias("outcome"),
    )
    outcomes = decided.unionByName(missing_tables).unionByName(other)
    return DeleteRun(outcomes=outcomes, source=tables)


def apply_deletions(tables: dict[str, DataFrame], outcomes: DataFrame) -> dict[str, DataFrame]:
    """The tables without deleted rows, their job lines cascaded and deleted staff cleared from jobs.

    Pass ``outcomes`` read back from storage when several tables are written, so the decisions
    are computed once.
    """
    remaining: dict[str, DataFrame] = {}
    for name, df in tables.items():
        gone = outcomes.filter((F.col("table_name") == name) & (F.col("outcome") == DELETED)).select(
            F.col("target_id").alias("id")
        )
        remaining[name] = df.join(gone, "id", "left_anti") if name in DELETABLE else df
    gone_jobs = outcomes.filter((F.col("table_name") == "jobs") & (F.col("outcome") == DELETED)).select(F.col("target_id").alias("job_id"))
    for lines in ("job_services", "job_parts"):
        if lines in remaining:
            remaining[lines] = remaining[lines].join(gone_jobs, "job_id", "left_anti")
    if "jobs" in remaining:
        gone_staff = outcomes.filter((F.col("table_name") == "staff") & (F.col("outcome") == DELETED)).select(
            F.col("target_id").alias("staff_id"), F.lit(True).alias("_staff_gone")
        )
        jobs = remaining["jobs"]
        remaining["jobs"] = with_values(
            jobs.join(gone_staff, "staff_id", "left"),
            jobs.columns,
            {"staff_id": F.when(F.col("_staff_gone").isNull(), F.col("staff_id"))},
        )
    return remaining
