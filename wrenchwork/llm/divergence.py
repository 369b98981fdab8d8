"""How far the word use of a corpus's sources differs, within each language.

Every source of a language is compared with every other one over all kept terms. The comparison is a
cube: (source block, source block, term block). A task owns one cell, gets the counts of its two source
blocks for its term block only, and returns the distances over these terms. Summing the cells along
the term axis gives the distance of each pair. A source's counts are copied to as many cells as there
are source blocks, and a cell's memory depends on the block sizes alone, never on the corpus.

Shares are whole numbers, so all sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wrenchwork.llm.frames import read_documents, stored
from wrenchwork.llm.hashing import byte_table, mix, slices, words
from wrenchwork.llm.terms import take_ranges

#: ASCII letters, and every byte of a non-ASCII character.
LETTERS = byte_table(bytes(b for b in range(256) if b >= 0x80 or chr(b).isalpha()))
#: Documents of a language that a kept term occurs in at least.
LEAST_DOCUMENTS = 30
#: Shares are given in parts of this; each count is raised by ``PRIOR``.
SCALE, PRIOR = 1_000_000_000, 5
#: Sources and terms of a block, on average.
SOURCES_A_BLOCK, TERMS_A_BLOCK = 64, 4096

COUNTS = "lang string, source string, term string, n long, docs long"
DISTANCES = "lang string, source string, other string, value long"


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents that hold it).

    A term is a run of letters with A to Z in lower case. Null texts, languages and sources are empty
    strings. Every row counts as a document of its own, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                found = words(values, offsets, LETTERS)
                if not len(found.codes):
                    continue
                text, group = found.texts(), batch.column("place").slice(i, j - i).to_numpy().view(np.uint64)
                _, first, kind, n = np.unique(
                    mix(found.codes + group[text]), return_index=True, return_inverse=True, return_counts=True
                )
                docs_of = np.bincount(np.unique(kind * (j - i) + text) // (j - i), minlength=len(n))
                owner = pa.array(text[first] + i)
                columns = [batch.column("lang").take(owner), batch.column("source").take(owner)]
                terms = take_ranges(values, found.starts[first], found.stops[first])
                yield pa.RecordBatch.from_arrays(
                    [*columns, terms, pa.array(n), pa.array(docs_of)], ["lang", "source", "term", "n", "docs"]
                )

    given = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    rows = docs.select(*given).withColumn("place", F.xxhash64("lang", "source"))
    counted = rows.mapInArrow(run, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms))`` in whole numbers."""
    wide = lambda c: c.cast("decimal(19,0)")
    above, below = wide(count + PRIOR) * F.lit(SCALE), wide(total + PRIOR * terms)
    return F.when(terms > 0, 1 + F.call_function("div", above, below)).otherwise(F.lit(0).cast("long"))


def _cell(keys: tuple, rows: pa.Table) -> pa.Table:
    """Distances of all pairs of one cell over its terms.

    Rows without a term announce a source with the share of terms it lacks and the number of terms in the block.
    """
    lang, left, right = keys[0].as_py(), keys[1].as_py(), keys[2].as_py()
    terms = rows.column("term").combine_chunks()
    announced = np.asarray(terms.is_null())
    source = rows.column("source").combine_chunks().dictionary_encode()
    place, names = source.indices.to_numpy(), source.dictionary
    share = rows.column("share").to_numpy()
    block = np.zeros(len(names), np.int64)
    absent, in_block = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    block[place] = rows.column("block").to_numpy()
    absent[place[announced]] = share[announced]
    in_block[place[announced]] = rows.column("terms").to_numpy()[announced]
    kinds = terms.filter(pa.array(~announced)).dictionary_encode()
    table = np.repeat(absent[:, None], len(kinds.dictionary), axis=1)
    table[place[~announced], kinds.indices.to_numpy()] = share[~announced]
    ones, others = np.flatnonzero(block == left), np.flatnonzero(block == right)
    distance = np.zeros((len(ones), len(others)), np.int64)
    for row, one in enumerate(ones):
        unseen = (in_block[one] - table.shape[1]) * np.abs(absent[others] - absent[one])
        distance[row] = np.abs(table[others] - table[one]).sum(axis=1) + unseen
    a, b, value = np.repeat(ones, len(others)), np.tile(others, len(ones)), distance.ravel()
    if left != right:
        a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(value, 2)
    a, b, value = (x[a != b] for x in (a, b, value))
    columns = [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value)]
    return pa.table(columns, ["lang", "source", "other", "value"])


def pair_distances(shares: DataFrame, groups: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``other`` and ``value``: the summed differences of two sources' shares over all kept terms.

    ``shares`` has the share of every term that a source holds, ``groups`` every source with its share of
    a term that it ``lacks``, ``kept`` the kept terms of each language.
    """
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(
        kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left"
    )
    blocks = sizes.select(
        "lang",
        F.ceil(F.col("sources") / SOURCES_A_BLOCK).alias("source_blocks"),
        F.ceil(F.greatest(F.coalesce("terms", F.lit(0)), F.lit(1)) / TERMS_A_BLOCK).alias("term_blocks"),
    )
    place = lambda name, count: F.pmod(F.xxhash64(name), F.col(count)).cast("int")
    by_terms = kept.join(blocks, "lang").groupBy("lang", place("term", "term_blocks").alias("slab")).agg(F.count("*").alias("terms"))
    slabs = blocks.select("lang", F.explode(F.sequence(F.lit(0), F.col("term_blocks").cast("int") - 1)).alias("slab")).join(
        by_terms, ["lang", "slab"], "left"
    )
    announced = (
        groups.join(blocks, "lang")
        .join(slabs, "lang")
        .withColumns({"term": F.lit(None).cast("string"), "share": F.col("lacks"), "terms": F.coalesce("terms", F.lit(0))})
        .select("lang", "source", "slab", "source_blocks", "term", "share", "terms")
    )
    held = (
        shares.join(blocks, "lang")
        .withColumns({"slab": place("term", "term_blocks"), "terms": F.lit(0).cast("long")})
        .select("lang", "source", "slab", "source_blocks", "term", "share", "terms")
    )
    own = F.col("block")
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks").cast("int") - 1)).alias("across")
    copies = (
        held.unionByName(announced)
        .withColumn("block", place("source", "source_blocks"))
        .select("*", other)
        .withColumns({"left": F.least(own, "across"), "right": F.greatest(own, "across")})
        .select("lang", "left", "right", "slab", "source", "block", "term", "share", "terms")
    )
    cells = copies.groupBy("lang", "left", "right", "slab").applyInArrow(_cell, DISTANCES)
    return cells.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has every other
    source of the language, farthest first. Part ``term`` has up to ``top`` terms whose share in the source
    exceeds their share in the whole language by most. Only terms in at least ``least_documents`` documents
    of the language count. A source without terms takes part with the shares of absent terms; a language
    without kept terms has distances of 0. An empty table gives no rows.
    """
    counts = stored(count_terms(docs), "term_counts")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(by_lang.where(F.col("docs") >= least_documents).select("lang", "term", "n"), "kept_terms")
    held = stored(counts.select("lang", "source", "term", "n").join(kept.select("lang", "term"), ["lang", "term"]), "held_terms")

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("kept"))
    groups = stored(
        docs.select(*named)
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .fillna(0, ["total", "lang_total", "kept"])
        .withColumn("lacks", _share(F.lit(0).cast("long"), F.col("total"), F.col("kept"))),
        "source_totals",
    )
    shares = held.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("kept")))
    pairs = pair_distances(shares.select("lang", "source", "term", "share"), groups.select("lang", "source", "lacks"), kept)

    usual = kept.join(sizes, "lang").select("lang", "term", _share(F.col("n"), F.col("lang_total"), F.col("kept")).alias("usual"))
    above = shares.join(usual, ["lang", "term"]).select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")
    )

    ordered = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = lambda rows, part: rows.withColumn("rank", F.row_number().over(ordered)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank"
    )
    terms = rank(above.where("value > 0"), "term").where(F.col("rank") <= top)
    return rank(pairs.withColumnRenamed("other", "item"), "pair").unionByName(terms)


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_documents(spark, folder))
