"""Packs documents into training sequences of fixed capacity, best fit first.

Within a group of documents, the longest come first and each goes into the fullest bin that still
has room for it. Bins are kept in the order of the room they have left and carry bitmaps of the
sources and duplicate clusters they hold. If the tightest bin holds the document's source or
cluster already, the search goes on to its successor, until one is compatible or a new bin opens.

Groups are drawn by a hash of the id and packed independently, each in one task of bounded size.
Every group leaves only its last few bins unfilled, so the loss does not grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.llm.frames import read_documents

#: Documents packed together, about.
GROUP_ROWS = 4000

PACKED = "doc_id {id}, piece int, start long, size long, bin string, position int"


def pack(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """Bin number of each item. No bin exceeds ``capacity`` or holds a source or a cluster twice.

    ``None`` conflicts with nothing. Items are taken from the largest to the smallest, ties in
    the order given.
    """
    source_bits, cluster_bits = ({v: 1 << i for i, v in enumerate(dict.fromkeys(x))} for x in (sources, repeated(clusters)))
    source_bits.pop(None, None)
    rooms: list[tuple[int, int]] = []  # (room left, bin), in order
    held: list[tuple[int, int]] = []  # bitmaps of each bin
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[item], source_bits.get(sources[item], 0), cluster_bits.get(clusters[item], 0)
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms):
            in_sources, in_clusters = held[rooms[at][1]]
            if not (in_sources & source or in_clusters & cluster):
                break
            at += 1
        if at < len(rooms):
            room, bin_ = rooms.pop(at)
            held[bin_] = (held[bin_][0] | source, held[bin_][1] | cluster)
        else:
            room, bin_ = capacity, len(held)
            held.append((source, cluster))
        placed[item] = bin_
        if room > size:
            insort(rooms, (room - size, bin_))
    return placed


def repeated(values: list) -> list:
    """Values that occur more than once; only these can conflict."""
    seen: set = set()
    return [v for v in values if v is not None and (v in seen or seen.add(v))]


def pack_documents(docs: DataFrame, capacity: int, size: Column, cluster: Column, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per packed piece: ``doc_id``, ``piece``, ``start``, ``size``, ``bin`` and ``position`` in the bin.

    ``size`` is a document's length in whatever unit ``capacity`` has, and ``cluster`` names its
    group of duplicates. A document longer than a bin is cut: its full pieces fill bins of their
    own and the rest is packed like a short document. Null counts as size 0, and a document of
    size 0 is one piece of size 0. Documents without source or cluster conflict with none. Every
    row is packed, repeated ones too.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(
        "doc_id",
        F.coalesce(size, F.lit(0)).cast("long").alias("whole"),
        F.col("source").cast("string").alias("source"),
        cluster.alias("cluster"),
        F.xxhash64("doc_id", F.lit("pack")).alias("draw"),
    )
    groups = docs.count() // group_rows + 1
    group = F.pmod("draw", F.lit(groups)).alias("group")
    full = F.greatest(F.ceil(F.col("whole") / capacity) - 1, F.lit(0)).cast("int")

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["whole", "draw"], ascending=[False, True], kind="stable")
        known = frame["cluster"].astype(object).where(frame["cluster"].notna(), None)
        bins = pack(frame["size"].tolist(), frame["source"].tolist(), known.tolist(), capacity)
        out = frame[["doc_id", "piece", "start", "size"]].assign(bin=bins)
        out["position"] = out.groupby("bin").cumcount()
        out["bin"] = f"{frame['group'].iloc[0]}-" + out["bin"].astype(str)
        return out

    kind = PACKED.format(id=id_type)
    short = rows.select("*", group, full.alias("piece")).withColumn("start", F.col("piece").cast("long") * capacity)
    rest = short.withColumn("size", F.col("whole") - F.col("start")).groupBy("group").applyInPandas(run, kind)
    pieces = rows.where(full > 0).select("*", F.explode(F.sequence(F.lit(0), full - 1)).alias("piece"))
    alone = pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.lit(capacity).cast("long").alias("size"),
        F.concat_ws("-", F.lit("full"), F.hex("draw"), F.monotonically_increasing_id()).alias("bin"),
        F.lit(0).alias("position"),
    )
    return rest.union(alone)


def pack_texts(docs: DataFrame, capacity: int = 16_384) -> DataFrame:
    """Documents packed by their UTF-8 bytes; documents with equal texts are duplicates of each other."""
    return pack_documents(docs, capacity, F.octet_length("text"), F.xxhash64("text"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 16 KiB."""
    return pack_texts(read_documents(spark, folder))
