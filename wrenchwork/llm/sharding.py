"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text (so equal texts stand together) and then by a hash of
their id. The ``shards - 1`` boundaries of that order are found by counting: each round sums the
exact bytes below candidate boundaries and narrows every boundary that is not yet within
tolerance to one of its intervals. Only those sums, at most 256 a boundary, reach the Spark
driver. Then every row's shard follows from comparing its key with the boundaries, and one
exchange brings a shard's rows together. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wrenchwork.llm.frames import read_documents, stored

#: Hexadecimal digits by which a boundary is narrowed in one round (256 candidates).
DIGITS = 2
#: Sorts after every hexadecimal digit: ``prefix + AFTER`` is the boundary behind all keys with that prefix.
AFTER = "g"
#: Rows numbered together in one sort; larger shards are numbered slice by slice.
SLICE_ROWS = 10_000


def sort_key(*columns: Column) -> Column:
    """Hashes of the columns, one after the other, as text whose order is uniform over the rows."""
    return F.concat(*[F.lower(F.lpad(F.hex(F.xxhash64(c)), 16, "0")) for c in columns])


@dataclass
class _Boundary:
    target: float
    prefix: str = ""
    below: float = 0.0
    found: str | None = None


def find_boundaries(items: DataFrame, shards: int, tolerance: float = 0.002) -> list[str]:
    """Keys that cut ``items`` (columns ``sort_key``, ``size``) into ``shards`` runs of near-equal size.

    A boundary is taken once it lies within ``tolerance`` of a shard's size from its target. Where
    a single key is heavier than that, the nearer of its two sides is taken. An empty table gives
    boundaries that put every row into shard 0.
    """
    total = items.agg(F.sum("size")).first()[0] or 0
    bounds = [_Boundary(target=total * i / shards) for i in range(1, shards)]
    slack = tolerance * total / shards
    length = 0
    while total and (open_ := [b for b in bounds if b.found is None]):
        parent, child = F.substring("sort_key", 1, length), F.substring("sort_key", 1, length + DIGITS)
        scope = items.where(parent.isin(sorted({b.prefix for b in open_}))) if length else items
        counted = (
            scope.groupBy(child.alias("prefix"))
            .agg(F.sum("size").alias("size"), F.min("sort_key").alias("low"), F.max("sort_key").alias("high"))
            .collect()
        )
        bins: dict[str, list] = {}
        for row in sorted(counted, key=lambda r: r.prefix):
            bins.setdefault(row.prefix[:length], []).append(row)
        for b in open_:
            for row in bins[b.prefix]:
                if b.below + row["size"] >= b.target or row is bins[b.prefix][-1]:
                    before, after = abs(b.target - b.below), abs(b.below + row["size"] - b.target)
                    if min(before, after) <= slack or row.low == row.high:
                        b.found = row.prefix if before <= after else row.prefix + AFTER
                    b.prefix = row.prefix
                    break
                b.below += row["size"]
        length += DIGITS
    return [b.found or AFTER for b in bounds]


def assign_shards(items: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within the shard).

    ``items`` holds ``sort_key`` (see ``sort_key``) and ``size`` besides any other columns. It is
    read several times, so pass a written table. Shards differ in size by about ``tolerance`` or
    by one row. Rows with equal keys share a shard; a group of equal texts is split only where a
    boundary has to cross it.
    """
    bounds = find_boundaries(items, shards, tolerance)
    shard = reduce(lambda a, b: a + b, [(F.col("sort_key") >= b).cast("int") for b in bounds], F.lit(0))
    slices = items.count() // (shards * SLICE_ROWS) + 1
    placed = items.withColumns({"shard": shard, "_slice": F.pmod(F.xxhash64("sort_key"), F.lit(slices))})
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "_slice")
        .agg(F.count("*").alias("n"))
        .select("shard", "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("shard", "_slice").orderBy("sort_key")
    return (
        placed.join(offsets, ["shard", "_slice"])
        .withColumn("slot", (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_slice", "_offset")
    )


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard`` and ``slot`` of every row.

    A null text counts as empty. Rows that repeat an id each get a slot of their own. Other
    columns of ``docs`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    items = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sort_key(text, F.col("doc_id")).alias("sort_key"),
    )
    return assign_shards(stored(items, "shard_items"), shards, tolerance).drop("sort_key")


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_documents(read_documents(spark, folder)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
