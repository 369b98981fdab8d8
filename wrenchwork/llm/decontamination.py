"""Benchmark passages in training documents, found with a positional inverted index.

The index stores, for every document, the positions of each word that some benchmark item uses,
ordered by word and position. Each partition indexes its own documents, so nothing is exchanged.
A search starts from the rarest word of each window of benchmark words, shifts its positions to
where the window's other words have to stand, and intersects with their positions, rarest first.
What survives is an exact phrase match; words that only stand near each other give a proximity
match. The benchmark is sent to the tasks in blocks of bounded size, so it may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.llm.frames import read_documents, stored
from wrenchwork.llm.hashing import ALPHANUMERIC, slices, text_buffers, words

#: Benchmark text, in bytes, that is searched for at once.
BLOCK_BYTES = 4 << 20
#: Candidate positions that a task checks at once.
CANDIDATES = 1 << 20

INDEX = "n_words long, terms array<int>, positions array<int>"
MATCH = pa.struct([("item", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("exact", pa.bool_())])


@dataclass
class Block:
    """Benchmark items as numbered words: item ``i`` owns ``terms[first[i]:first[i + 1]]``."""

    items: list[str]
    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray


@dataclass
class Windows:
    """Windows of benchmark words, ordered by their rarest word; word offsets run from rare to common."""

    item: np.ndarray
    length: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    of_term: np.ndarray


def read_block(items: list[tuple[str, str]]) -> Block:
    values, offsets = text_buffers(pa.array([text for _, text in items], pa.string()))
    found = words(values, offsets, ALPHANUMERIC)
    vocabulary, terms = np.unique(found.codes, return_inverse=True)
    return Block([i for i, _ in items], vocabulary, terms.astype(np.int32), found.first)


def cut_windows(block: Block, counts: np.ndarray, size: int) -> Windows:
    """Every run of ``size`` words of an item; a shorter item is one window."""
    lengths = np.diff(block.first)
    number = np.where(lengths > 0, np.maximum(lengths - size, 0) + 1, 0)
    item = np.repeat(np.arange(len(lengths)), number)
    start = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + block.first[item]
    length = np.minimum(lengths[item], size)
    at = np.arange(size)
    there = at[None, :] < length[:, None]
    terms = block.terms[np.where(there, start[:, None] + at, start[:, None])]
    rank = np.where(there, counts[terms], np.iinfo(np.int64).max)
    offsets = np.argsort(rank, axis=1, kind="stable")
    terms = np.take_along_axis(terms, offsets, axis=1)
    order = np.argsort(terms[:, 0], kind="stable")
    of_term = np.searchsorted(terms[order, 0], np.arange(len(block.vocabulary) + 1))
    return Windows(item[order], length[order], terms[order], offsets[order].astype(np.int32), of_term)


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values, kind))


def index_texts(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, int, list[pa.Array]]]:
    """Slices of texts with their word count and the postings of vocabulary words."""
    for i, j, values, offsets in slices(column):
        found = words(values, offsets, ALPHANUMERIC)
        number = np.diff(found.first)
        text = np.repeat(np.arange(j - i), number)
        position = np.arange(len(text)) - np.repeat(found.first[:-1], number)
        term = np.minimum(np.searchsorted(vocabulary, found.codes), max(len(vocabulary) - 1, 0))
        known = np.flatnonzero(vocabulary[term] == found.codes) if len(vocabulary) else np.zeros(0, np.int64)
        text, term, position = text[known], term[known], position[known]
        order = np.argsort(text * len(vocabulary) + term, kind="stable")
        held = np.bincount(text, minlength=j - i)
        yield i, j, [
            pa.array(number, pa.int64()),
            lists(term[order].astype(np.int32), held, pa.int32()),
            lists(position[order].astype(np.int32), held, pa.int32()),
        ]


class Postings:
    """Postings of a batch of documents as sorted keys (document, word, position)."""

    def __init__(self, terms: pa.ListArray, positions: pa.ListArray, vocabulary: int) -> None:
        self.vocabulary = vocabulary
        self.terms = terms.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.positions = positions.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.text = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
        self.keys = self.key(self.text, self.terms, self.positions)

    def key(self, text: np.ndarray, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        return ((text * self.vocabulary + term) << 32) + np.maximum(position, 0)

    def first_from(self, text: np.ndarray, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first position of the word between ``low`` and ``high``, or -1."""
        at = np.searchsorted(self.keys, self.key(text, term, low))
        at = np.minimum(at, len(self.keys) - 1)
        found = (self.keys[at] >= self.key(text, term, low)) & (self.keys[at] <= self.key(text, term, high)) & (high >= 0)
        return np.where(found, self.positions[at], -1)


def search_batch(postings: Postings, windows: Windows, reach: int) -> np.ndarray:
    """Matches as columns (text, item, start, stop, exact), merged to maximal runs."""
    found = []
    owned = np.diff(windows.of_term)[postings.terms]
    anchors = np.flatnonzero(owned)
    steps = np.searchsorted(np.cumsum(owned[anchors]), np.arange(0, owned.sum() + CANDIDATES, CANDIDATES), side="right")
    for a, b in zip(steps[:-1], np.maximum(steps[1:], steps[:-1] + 1), strict=True):
        anchor = anchors[a:b]
        number = owned[anchor]
        posting = np.repeat(anchor, number)
        window = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        window += windows.of_term[postings.terms[posting]]
        text, anchored = postings.text[posting], postings.positions[posting]
        start = anchored - windows.offsets[window, 0]
        exact, low, high = start >= 0, anchored.copy(), anchored.copy()
        for k in range(1, windows.terms.shape[1]):
            more = k < windows.length[window]
            term, due = windows.terms[window, k], start + windows.offsets[window, k]
            there = postings.first_from(text, term, due, due) >= 0
            place = np.where(there, due, postings.first_from(text, term, anchored - reach, anchored + reach))
            keep = ~more | (place >= 0)
            exact &= there | ~more
            low, high = (np.where(more, f(edge, place), edge) for f, edge in ((np.minimum, low), (np.maximum, high)))
            text, window, anchored, start, exact, low, high = (
                x[keep] for x in (text, window, anchored, start, exact, low, high)
            )
        low, high = np.where(exact, start, low), np.where(exact, start + windows.length[window], high + 1)
        found.append(np.stack([text, windows.item[window], low, high, exact.astype(np.int64)]))
    rows = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
    return merge_runs(rows)


def merge_runs(rows: np.ndarray) -> np.ndarray:
    """Joins overlapping and touching matches of one text, item and kind."""
    rows = rows[:, np.lexsort((rows[3], rows[2], rows[4], rows[1], rows[0]))]
    if not rows.shape[1]:
        return rows
    group = np.concatenate([[0], np.cumsum(np.any(rows[[0, 1, 4], 1:] != rows[[0, 1, 4], :-1], axis=0))])
    far = group * (int(rows[3].max()) + 1)
    reached = np.maximum.accumulate(rows[3] + far)
    opens = np.concatenate([[True], rows[2, 1:] + far[1:] > reached[:-1]]) | np.concatenate([[True], group[1:] != group[:-1]])
    firsts = np.flatnonzero(opens)
    merged = rows[:, firsts]
    merged[3] = np.maximum.reduceat(rows[3], firsts)
    return merged


def build_index(docs: DataFrame, block: Block) -> DataFrame:
    """Writes the positional index of ``docs`` for the block's words: one row per document."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(block.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, columns in index_texts(batch.column("text"), vocabulary.value):
                kept = [batch.column(c).slice(i, j - i) for c in ("doc_id", "text_code")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *columns], ["doc_id", "text_code", "n_words", "terms", "positions"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_code", F.xxhash64("text"))
    return stored(rows.mapInArrow(run, f"doc_id {id_type}, text_code long, {INDEX}"), "positional_index")


def count_terms(index: DataFrame, size: int) -> np.ndarray:
    """How often each of the ``size`` vocabulary words occurs in the indexed documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["term", "n"])

    counts = np.zeros(size, dtype=np.int64)
    for term, n in index.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def search_index(index: DataFrame, block: Block, window: int, reach: int) -> DataFrame:
    """Adds ``matches`` to each indexed document: item, first word, last word + 1, and whether it is an exact phrase."""
    windows = cut_windows(block, count_terms(index, len(block.vocabulary)), window)
    sent = index.sparkSession.sparkContext.broadcast((windows, pa.array(block.items, pa.string())))
    size = len(block.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched, items = sent.value
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                postings = Postings(batch.column("terms"), batch.column("positions"), size)
                text, item, start, stop, exact = search_batch(postings, searched, reach)
                fields = [
                    items.take(pa.array(item)),
                    pa.array(start, pa.int32()),
                    pa.array(stop, pa.int32()),
                    pa.array(exact.astype(bool)),
                ]
                found = pa.StructArray.from_arrays(fields, ["item_id", "start", "stop", "exact"])
                kept = [batch.column(c) for c in ("doc_id", "text_code", "n_words")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, lists(found, np.bincount(text, minlength=batch.num_rows), MATCH)],
                    ["doc_id", "text_code", "n_words", "matches"],
                )

    id_type = index.schema["doc_id"].dataType.simpleString()
    match = "struct<item_id: string, start: int, stop: int, exact: boolean>"
    return index.mapInArrow(run, f"doc_id {id_type}, text_code long, n_words long, matches array<{match}>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, reach: int = 16) -> DataFrame:
    """``doc_id``, ``text_code``, ``n_words`` and ``matches`` of every row of ``docs``.

    An exact match is a run of ``window`` consecutive words of an item (all its words if it has
    fewer). A proximity match has all words of such a run within ``reach`` words of its rarest
    word. Words are runs of ASCII letters, digits and non-ASCII characters, in lower case. Null
    and wordless texts match nothing; items without id or text are left out; repeated items count
    once. Other columns of both tables are not read.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    result = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        block = read_block([(r.item_id, r.text) for r in part.collect()])
        found = search_index(build_index(docs, block), block, window, reach)
        if result is None:
            result = found
            continue
        more = found.dropDuplicates(["doc_id", "text_code"]).select(
            F.col("doc_id").alias("_id"), F.col("text_code").alias("_code"), F.col("matches").alias("_more")
        )
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_code") == F.col("_code"))
        result = result.join(more, same).withColumn("matches", F.concat("matches", "_more")).drop("_id", "_code", "_more")
    return result


COVERED_WORDS = """
aggregate(
    array_sort(transform(filter(matches, m -> m.exact), m -> struct(m.start, m.stop))),
    struct(0L as reached, 0L as covered),
    (a, m) -> struct(
        greatest(a.reached, cast(m.stop as long)) as reached,
        a.covered + greatest(0L, m.stop - greatest(a.reached, cast(m.start as long))) as covered),
    a -> a.covered)
"""


def contamination(matches: DataFrame, one_in: int = 20) -> DataFrame:
    """Words hit by exact matches, the items concerned, and whether at least one word in ``one_in`` is hit."""
    items = F.array_sort(F.array_distinct(F.expr("transform(filter(matches, m -> m.exact), m -> m.item_id)")))
    hit = matches.withColumns({"n_hit": F.expr(COVERED_WORDS), "items": items})
    return hit.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents of which benchmark passages make up 5% of the words or more."""
    found = contamination(benchmark_matches(docs, benchmark)).where("contaminated").select("doc_id", "text_code")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("code"))
    same = rows["id"].eqNullSafe(found["doc_id"]) & (rows["code"] == found["text_code"])
    return rows.join(found, same, "left_anti").select("row.*")


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination(benchmark_matches(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        F.size(F.expr("filter(matches, m -> not m.exact)")).cast("long").alias("n_near"),
    )
