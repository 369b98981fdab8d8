"""Near-duplicate texts: a Jaccard join of word shingles through parity sketches.

Every shingle flips one bit of a text's sketch, so the Hamming distance of two sketches is at most
the number of shingles that only one of the texts has. Texts alike enough to be linked differ in a
limited number of shingles. If the shingles are dealt over more blocks than that, at least one
block is the same in both texts, and texts are joined on equal blocks. Texts are sketched per band
of sizes, because the number of blocks depends on the size.

Equal blocks give candidates. A block's members are first compared with one leader only, the member that
meets most others over all its blocks: in a group of edited copies that is the text in their middle.
Once the links found so are gathered into components, members outside a block's main component meet a few
members of it, and what is still apart then is compared by sketch, inside the join. What passes is verified on the full
shingle sets. So every link between components is found, while thousands of near copies never yield all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wrenchwork.llm.components import connected_components
from wrenchwork.llm.frames import read_documents, stored
from wrenchwork.llm.hashing import NON_SPACE, mix, slices, words

#: Each size band ends at this many times the end of the one before.
BAND_GROWTH = 1.4
#: Bits of a sketch for each shingle, so that few differences cancel out, and its 64-bit words at most.
SKETCH_BITS, SKETCH_WORDS = 8, 256
#: How many members of a component a text outside it is compared with before all remaining pairs are.
SECOND_LEADERS = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(values: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of all texts, sorted within each text, and where each text's begin.

    A shingle is ``size`` consecutive words; a text with fewer words is one shingle.
    """
    found = words(values, offsets, NON_SPACE)
    number = np.diff(found.first)
    text = found.texts()
    codes = np.zeros(len(text), dtype=np.uint64)
    left = found.first[text + 1] - np.arange(len(text))
    for k in range(size):  # a short text's missing words add nothing
        more = np.flatnonzero(left > k)
        codes[more] = mix(codes[more] * _STEP + found.codes[more + k] + np.uint64(k))
    starts = (left >= size) | ((number[text] < size) & (left == number[text]))
    text, codes = text[starts], codes[starts]
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    text, codes = text[new], codes[new]
    return codes, np.searchsorted(text, np.arange(len(offsets)))


def differing(total: int, percent: int) -> int:
    """Shingles that at most one of two linked texts has alone, if they have ``total`` together."""
    return total * (100 - percent) // (100 + percent)


class Bands:
    """Size bands: band ``k`` holds sets of up to ``ends[k]`` shingles, dealt over ``blocks[k]`` blocks.

    There are ``spare[k] + 1`` more blocks than two linked texts of the band can differ in.
    """

    def __init__(self, percent: int) -> None:
        growth = max(BAND_GROWTH, 100 / percent)
        ends = [4]
        while ends[-1] < 1 << 40:
            ends.append(int(ends[-1] * growth) + 1)
        self.percent, self.ends = percent, np.array(ends)
        most = np.array([differing(2 * e, percent) for e in ends])
        self.spare = np.where(most > 0, most // 8 + 1, 0)
        self.blocks = most + 1 + self.spare
        self.sketch_words = np.clip(self.ends * SKETCH_BITS // 64, 1, SKETCH_WORDS)

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(set, band) for each band in which a set can have partners: its own, and the next if those can be larger."""
        own = np.searchsorted(self.ends, sizes)
        used = np.flatnonzero(sizes > 0)
        upper = np.flatnonzero((sizes > 0) & (sizes * 100 >= self.percent * (self.ends[own] + 1)))
        return np.concatenate([used, upper]), np.concatenate([own[used], own[upper] + 1])


def fold(codes: np.ndarray, text: np.ndarray, parts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each code when each text's codes are dealt over its parts, and where each filled slot begins.

    Codes are sorted, and higher codes get higher parts, so slots come out in order.
    """
    slot = first[text] + (((codes >> np.uint64(32)) * parts[text].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])) if len(slot) else np.zeros(0, np.int64)
    return slot, begins


def sketch_sets(codes: np.ndarray, first: np.ndarray, bands: Bands) -> tuple[np.ndarray, ...]:
    """For each set and band: (set, band, keys, number of keys, sketch words, number of words)."""
    sizes = np.diff(first)
    owner, band = bands.of(sizes)
    number = sizes[owner]
    text = np.repeat(np.arange(len(owner)), number)
    taken = codes[np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + first[owner][text]]

    blocks = bands.blocks[band]
    base = np.cumsum(blocks) - blocks
    slot, begins = fold(taken, text, blocks, base)
    folded = np.zeros(blocks.sum(), dtype=np.uint64)
    filled = np.zeros(len(folded), dtype=bool)
    if len(begins):
        folded[slot[begins]] = np.bitwise_xor.reduceat(mix(taken), begins)
        filled[slot[begins]] = True
    row = np.repeat(np.arange(len(owner)), blocks)
    place = np.arange(len(folded)) - base[row]
    keys = mix(folded + mix((band[row] << 40 | place).astype(np.uint64)))
    # Equal blocks outnumber the spare ones. So unless a set has more empty blocks than that, one that is not empty is equal.
    many_empty = np.bincount(row, weights=~filled, minlength=len(owner)) > bands.spare[band]
    used = filled | many_empty[row]

    width = bands.sketch_words[band]
    slot, begins = fold(taken, text, width, np.cumsum(width) - width)
    sketch = np.zeros(width.sum(), dtype=np.uint64)
    if len(begins):
        sketch[slot[begins]] = np.bitwise_xor.reduceat(np.uint64(1) << (taken & np.uint64(63)), begins)
    return owner, band, keys[used], np.bincount(row[used], minlength=len(owner)), sketch, width


def long_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def set_identity(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit codes that together identify a set."""
    none = np.zeros(1, dtype=np.uint64)
    total, other = (np.concatenate([none, np.cumsum(mix(c), dtype=np.uint64)]) for c in (codes, codes ^ _STEP))
    return tuple((t[first[1:]] - t[first[:-1]]).view(np.int64) for t in (total, other))


def sketch_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row for each document (``node``) and band: the set's size and identity, block keys and parity sketch."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["node", "n", "id_a", "id_b", "band", "keys", "sketch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                codes, first = shingle_sets(values, offsets, size)
                a, b = set_identity(codes, first)
                owner, band, keys, n_keys, sketch, width = sketch_sets(codes, first, bands)
                columns = [
                    batch.column("doc_id").slice(i, j - i).take(pa.array(owner)),
                    *(pa.array(x[owner], pa.int64()) for x in (np.diff(first), a, b)),
                    pa.array(band, pa.int32()),
                    long_lists(keys, n_keys),
                    long_lists(sketch, width),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = f"node {id_type}, n long, id_a long, id_b long, band int, keys array<long>, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, kind)


def identify_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n`` (shingles) and the identity of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                codes, first = shingle_sets(values, offsets, size)
                columns = [pa.array(x, pa.int64()) for x in (np.diff(first), *set_identity(codes, first))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), *columns], ["doc_id", "n", "id_a", "id_b"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n long, id_a long, id_b long")


def shingles_of(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and its sorted ``shingles`` for the documents that stand for a set in ``nodes``; repeated rows repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                codes, first = shingle_sets(values, offsets, size)
                a, b = set_identity(codes, first)
                same = (a == batch.column("id_a").slice(i, j - i).to_numpy()) & (b == batch.column("id_b").slice(i, j - i).to_numpy())
                columns = [batch.column("node").slice(i, j - i), long_lists(codes, np.diff(first)), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "shingles", "same"])

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node").select("node", "text", "id_a", "id_b")
    found = texts.mapInArrow(run, f"node {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>, same boolean")
    return found.where("same").drop("same")


HAMMING = "aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"

#: A sketch with each four words folded into one. Shingles may cancel out, so its distances are never larger.
SHORTENED = "transform(sequence(0, (size(sketch) - 1) div 4), i -> aggregate(slice(sketch, i * 4 + 1, 4), 0L, (s, x) -> s ^ x))"


def verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are alike enough."""
    left, right = (shingles.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in ("a", "b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    alike = both * 100 >= (F.size("of_a") + F.size("of_b") - both) * percent
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Texts are linked when their sets of ``size``-word shingles (words parted by white space, ASCII
    letters in lower case) have a Jaccard similarity of ``percent`` or more. ``component_id`` is the
    smallest id reachable over links. The links themselves are not given, and not all are verified:
    pairs within a component that is already connected are left out. Null texts and texts without words are linked with nothing.
    Rows that share an id count as one document. A row without an id belongs to the component of
    its text but never names one.
    """
    every = stored(identify_sets(docs, size), "shingle_sets")
    same = ["id_a", "id_b"]
    nodes = every.where("n > 0").groupBy(same).agg(F.min("doc_id").alias("node"))
    # Documents with equal sets stand behind the smallest of them; the others are left out from here on.
    others = every.join(nodes, same).where("doc_id != node").select(F.col("doc_id").alias("node"), *same).distinct()
    sketched = lambda rows: sketch_documents(rows, size, percent).join(others, ["node", *same], "left_anti")
    named = docs.where("doc_id is not null")

    block = sketched(named).select("node", "band", F.explode("keys").alias("key"))
    met = block.withColumn("met", F.count("*").over(Window.partitionBy("key"))).where("met > 1")
    shared = stored(met, "shared_blocks")
    members = shared.select("node").distinct()
    sketches = stored(sketched(named.join(members, F.col("doc_id") == F.col("node"), "left_semi")).drop("keys"), "sketches")
    shingles = stored(shingles_of(docs, sketches.select("node", *same).distinct(), size), "candidate_shingles")

    sketches = sketches.select("node", "band", "n", "sketch")
    close = lambda sketch: F.expr(
        f"{HAMMING.format(a=f'{sketch}_a', b=f'{sketch}_b')} * {100 + percent} <= (n_a + n_b) * {100 - percent}"
    )
    side = lambda df, c, *keep: df.select(*keep, *(F.col(x).alias(f"{x}_{c}") for x in df.columns if x not in keep))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (``node_a``, ``node_b``) of a band that are linked."""
        pairs = pairs.select("node_a", "node_b", "band").distinct()
        pairs = pairs.join(side(sketches, "a", "band"), ["node_a", "band"]).join(side(sketches, "b", "band"), ["node_b", "band"])
        near = pairs.where(close("sketch")).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
        return verified(near, shingles, percent)

    central = shared.groupBy("node", "band").agg(F.sum("met").alias("met"))
    leaders = shared.drop("met").join(central, ["node", "band"]).groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("leader"))
    leaders = stored(leaders, "leaders")
    led = shared.join(leaders, "key").where("node != leader").select(F.col("leader").alias("node_a"), F.col("node").alias("node_b"), "band")
    components = connected_components(stored(linked(led), "first_links"))

    def still_open() -> DataFrame:
        """Members of blocks that hold several components, and whether each is in the leader's (``main``)."""
        placed = shared.join(components, "node", "left").select("key", "band", "node", F.coalesce("component", "node").alias("component"))
        # The leader has been compared with all others, so a block is open only if those differ among themselves.
        among = F.when(F.col("node") != F.col("leader"), F.col("component"))
        mains = (
            placed.join(leaders, "key")
            .groupBy("key", "leader")
            .agg(F.min(among).alias("low"), F.max(among).alias("high"), F.max(F.when(among.isNull(), F.col("component"))).alias("main"))
            .where("low < high")
        )
        waiting = placed.join(mains.select("key", "leader", "main"), "key").where("node != leader").drop("leader")
        return stored(waiting.withColumn("main", F.col("component") == F.col("main")), "open_blocks")

    merged = lambda links: connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    # Members outside the main component meet a few others inside it, which links most that belong there.
    open_ = still_open()
    drawn = F.xxhash64("node", F.pmod("key", F.lit(SECOND_LEADERS)))
    second = open_.where("main").groupBy("key").agg(F.min(F.struct(drawn.alias("drawn"), "node"))["node"].alias("node_a"))
    components = merged(stored(linked(open_.where("not main").withColumnRenamed("node", "node_b").join(second, "key")), "second_links"))

    # Short sketches choose the pairs of what is still open, so that each block's rows stay small.
    compared = still_open().join(sketches.select("node", "band", "n", F.expr(SHORTENED).alias("short")), ["node", "band"])
    apart = (F.col("component_a") < F.col("component_b")) | (F.col("main_b") & (F.col("component_a") != F.col("component_b")))
    others = side(compared.where("not main"), "a", "key", "band").join(side(compared, "b", "key", "band"), ["key", "band"])
    final = merged(linked(others.where(apart & close("short"))))
    groups = nodes.join(final, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    rows = every.join(groups, same, "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_key(docs: DataFrame) -> Column:
    """What tells the documents apart: the id where every row has its own, else id and text code, rows without id last."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return F.col("doc_id")
    code = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), code.alias("code"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Different texts are different documents, even if they share an id or have none. A document
    without an id stays only if no other of its group has one. Rows that repeat both id and text
    are the same document and stay or go together.
    """
    key = document_key(docs)
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), size, percent)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("doc_id"))
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles, directly or through others."""
    return near_duplicates(read_documents(spark, folder), size=3, percent=90)
