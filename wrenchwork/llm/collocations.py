"""Phrases whose words stand together more often than chance, mined length by length from sorted occurrences.

The corpus is kept as a stored relation of occurrences: for each document the codes of its phrases of the
current length, in text order, with a gap wherever a piece ends or a phrase is too rare. Phrases one word
longer come from a merge join of the relation with itself, each place with the next one of the same piece;
since both sides are in the same order, that is one pass along it. The joined phrases are counted, rare ones
are dropped, and the relation is thinned to the frequent ones (a semi-join) before the next length.

The semi-join uses a bitmap of fixed size, made from the frequent phrases. Where two phrases share a bit a rare
one may stay in the relation, which costs time and never changes a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wrenchwork.llm.frames import read_documents, stored
from wrenchwork.llm.hashing import byte_table, mix, slices, words
from wrenchwork.llm.terms import take_ranges

LEAST = 10
LONGEST = 3
TOP = 2000
#: Places of the semi-join's bitmap (8 MB as bits), a power of two.
BITMAP_BITS = 1 << 26
#: Places of the relation joined at once, which bounds memory.
SLICE_PLACES = 1 << 20
#: Parts of a language ranked on their own before the last ranking.
RANK_PARTS = 32

BREAKS = byte_table(b".,;:!?\n\x0b\x0c\r")
WORD = byte_table(bytes(b for b in range(256) if b not in b" \t.,;:!?\n\x0b\x0c\r"))


def join_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Code of the phrase that starts with ``left`` and ends with ``right``, which overlap in all but one word."""
    return np.maximum(mix(left + np.uint64(0x632BE59BD9B4E019) * mix(right)), 1)


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("place"))


def _coded_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices of texts with their words; equal words of one language have equal codes, never 0."""
    for i, j, values, offsets in slices(batch.column("text")):
        found = words(values, offsets, WORD)
        place = batch.column("place").slice(i, j - i).to_numpy().view(np.uint64)
        yield i, j, values, found, np.maximum(mix(found.codes + place[found.texts()]), 1)


def count_words(docs: DataFrame) -> DataFrame:
    """``code``, ``lang``, ``phrase`` and ``n`` of every distinct word of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, values, found, codes in _coded_words(batch):
                kinds, first, n = np.unique(codes, return_index=True, return_counts=True)
                lang = batch.column("lang").take(pa.array(found.texts()[first] + i))
                text = take_ranges(values, found.starts[first], found.stops[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds.view(np.int64)), lang, text, pa.array(n)], ["code", "lang", "phrase", "n"]
                )

    counted = _texts(docs).mapInArrow(run, "code long, lang string, phrase string, n long")
    return counted.groupBy("code", "lang", "phrase").agg(F.sum("n").alias("n"))


def word_places(docs: DataFrame, known: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The relation of words: ``phrases`` has each document's known words in order, and 0 for gaps and piece ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, found, codes in _coded_words(batch):
                passed = np.concatenate([[0], np.cumsum(BREAKS[values])])
                ends = np.zeros(len(codes) + 1, dtype=np.int64)
                ends[1:-1] = passed[found.starts[1:]] > passed[found.stops[:-1]]
                ends[found.first] = 1  # a text's first word follows the end of the text before
                before = np.cumsum(ends)
                size = len(codes) + int(before[-1])
                row = np.zeros(size, dtype=np.uint64)
                row[np.arange(len(codes)) + before[:-1]] = np.where(known(codes), codes, 0)
                stops = found.first + before[found.first] - 1
                stops[-1] = size
                phrases = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(row.view(np.int64)))
                yield pa.RecordBatch.from_arrays([phrases], ["phrases"])

    return _texts(docs).mapInArrow(run, "phrases array<long>")


def _neighbours(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The relation of a batch joined with itself one place on, slice by slice; 0 where either side has a gap."""
    column = batch.column("phrases")
    flat = column.flatten().to_numpy().view(np.uint64)
    for i in range(0, len(flat), SLICE_PLACES):
        left = flat[i : i + SLICE_PLACES]
        right = np.append(flat[i + 1 : i + 1 + SLICE_PLACES], np.zeros(1, np.uint64))[: len(left)]
        both = (left > 0) & (right > 0)
        yield np.where(both, left, 0), np.where(both, right, 0)


def count_longer(places: DataFrame) -> DataFrame:
    """``left``, ``right`` and ``n`` of every phrase one word longer than those of ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in _neighbours(batch):
                left, right = left[left > 0], right[left > 0]
                _, first, n = np.unique(join_codes(left, right), return_index=True, return_counts=True)
                columns = [pa.array(c[first].view(np.int64)) for c in (left, right)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], ["left", "right", "n"])

    return places.mapInArrow(run, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def longer_places(places: DataFrame, known: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The relation of phrases one word longer, thinned to known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.zeros(len(batch.column("phrases").flatten()), np.uint64)
            at = 0
            for left, right in _neighbours(batch):
                codes = np.where(left > 0, join_codes(left, right), 0)
                row[at : at + len(codes)] = np.where(known(codes), codes, 0)
                at += len(codes)
            sizes = batch.column("phrases").value_lengths().fill_null(0).to_numpy()
            stops = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(stops, pa.array(row.view(np.int64)))], ["phrases"])

    return places.mapInArrow(run, "phrases array<long>")


def phrase_bitmap(phrases: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that holds for every ``code`` in ``phrases`` and for few others. Its size does not depend on the table."""
    at = (F.col("code").bitwiseAND(BITMAP_BITS - 1) + 1).alias("at")
    parts = phrases.select(at).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")
    )
    bits = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        found = np.frombuffer(row.bits, np.uint8)
        bits[(row.part - 1) * len(found) : row.part * len(found)] = found
    sent = phrases.sparkSession.sparkContext.broadcast(bits)

    def known(codes: np.ndarray) -> np.ndarray:
        at = codes & np.uint64(BITMAP_BITS - 1)
        held = sent.value[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)
        return (held & 1).astype(bool)

    return known


def _with_code(longer: DataFrame) -> DataFrame:
    """Adds the code that ``join_codes`` gives a phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
            code = pa.array(join_codes(left, right).view(np.int64))
            yield pa.RecordBatch.from_arrays([code, *batch.columns], ["code", *batch.schema.names])

    return longer.mapInArrow(run, "code long, left long, right long, n long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(16,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000), wide(left) * wide(right))


def describe(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Gives phrases their language and text and, for each cut, the counts of both parts.

    ``shorter`` has the phrases one word shorter, described alike. ``heads`` are the counts of a phrase's
    first word, first two words and so on, ``tails`` those of what is left after them.
    """
    left = shorter.select(
        F.col("code").alias("left"), "lang", F.col("phrase").alias("start"), F.array_append("heads", F.col("n")).alias("heads")
    )
    right = shorter.select(F.col("code").alias("right"), "last", F.array_prepend("tails", F.col("n")).alias("tails"))
    joined = longer.join(left, "left").join(right, "right")
    return joined.select(
        "code", "left", "right", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n", "heads", "tails"
    )


def score_phrases(phrases: DataFrame) -> DataFrame:
    """``l``, ``r`` and ``score`` of the lowest-scoring cut; of equal ones the first counts."""
    cuts = F.transform(
        F.arrays_zip("heads", "tails"),
        lambda x, i: F.struct(
            _score(F.col("n"), x["heads"], x["tails"]).alias("score"), i.alias("at"), x["heads"].alias("l"), x["tails"].alias("r")
        ),
    )
    return phrases.withColumn("cut", F.array_min(cuts)).select(
        "code", "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"
    )


def drop_fragments(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Leaves out phrases that at least half of the time stand within one of the phrases one word longer.

    Still longer phrases need no look: the one between them holds the phrase too and is at least as frequent.
    """
    around = longer.select(F.explode(F.array("left", "right")).alias("code"), "n").groupBy("code").agg(F.max("n").alias("around"))
    return phrases.join(around, "code", "left").where("around is null or 100 * around < 50 * a").drop("around")


def mine_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, most strongly tied first.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (occurrences of the parts at
    the weakest cut), ``n`` (words of the language) and ``score`` (``a * a / (l * r)`` in millionths). Phrases
    occur ``least`` times or more and don't cross punctuation or line ends. Rows without a language form
    the language ``und``; null and empty texts have no words, and repeated rows count again.
    """
    counts = stored(count_words(docs), "word_counts")
    none = F.array().cast("array<long>")
    level = counts.where(F.col("n") >= least).select(
        "code", "lang", "phrase", F.col("phrase").alias("last"), "n", none.alias("heads"), none.alias("tails")
    )
    places = stored(word_places(docs, phrase_bitmap(level)), "phrase_places", compression="zstd")
    levels = []
    for length in range(2, longest + 1):
        level = stored(describe(_with_code(count_longer(places).where(F.col("n") >= least)), level), "phrases")
        levels.append(level)
        if length < longest:
            places = stored(longer_places(places, phrase_bitmap(level)), "phrase_places", compression="zstd")

    scored = [drop_fragments(score_phrases(a), b) for a, b in zip(levels, levels[1:])] + [score_phrases(levels[-1])]
    found = reduce(DataFrame.unionByName, scored)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod("code", F.lit(RANK_PARTS))
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly tied phrases of each language in all documents."""
    return mine_collocations(read_documents(spark, folder))
