"""Exact duplicates found with compressed radix (Patricia) tries.

Texts go to partitions by byte length and content hash. There each text is inserted whole into a
trie of byte strings; the node where it ends stores the owner, the document that stays. Sorting by
length and hash makes each subtree arrive in one run, so a task holds one subtree at a time and
Spark's sort spills the others. Copies are first combined within each input partition, so a text
with millions of copies reaches its subtree once per partition and not once per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.llm.frames import read_documents

#: Bytes of distinct texts that a task combines before it passes them on.
COMBINE_BYTES = 32 << 20

OWNERS = "text_sha256 string, keep_id long, group_size long"


@dataclass
class Node:
    """A trie node: the bytes on its edge, its children by first byte, and the owner of the text that ends here."""

    label: bytes
    children: dict[int, "Node"] = field(default_factory=dict)
    owner: int | None = None
    copies: int = 0


class PatriciaTrie:
    """Byte strings with an owner and a number of copies each; chains of single children are one edge."""

    def __init__(self, keep_largest: bool = True) -> None:
        self.root = Node(b"")
        self.better = max if keep_largest else min

    def insert(self, text: bytes, owner: int, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                node = child
                break
            label = child.label
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            shared = common_prefix(label, text, at)
            upper = Node(label[:shared], {label[shared]: child})
            child.label = label[shared:]
            node.children[text[at]] = upper
            node, at = upper, at + shared
        node.owner = owner if node.owner is None else self.better(node.owner, owner)
        node.copies += copies

    def items(self) -> Iterator[tuple[bytes, int, int]]:
        """(text, owner, copies) of every stored text."""
        stack = [(self.root, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.copies:
                yield text, node.owner, node.copies
            stack.extend((child, text) for child in node.children.values())


def common_prefix(label: bytes, text: bytes, at: int) -> int:
    """Length of the common start of ``label`` and ``text[at:]``, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def duplicate_owners(docs: DataFrame, keep_largest: bool = True) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` (the owner) and ``group_size`` (rows with that text).

    Texts are equal when all their bytes are; null counts as the empty text. Rows that repeat an
    id count one by one. Rows without an id are counted but own a text only when no other row has it.
    """
    none = -(1 << 63) if keep_largest else (1 << 63) - 1

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = PatriciaTrie(keep_largest), 0
        for batch in batches:
            for text, owner in zip(batch.column("text"), batch.column("owner").to_pylist(), strict=True):
                text = text.as_buffer().to_pybytes()
                trie.insert(text, owner)
                held += len(text)
                if held >= COMBINE_BYTES:
                    yield from emit(trie)
                    trie, held = PatriciaTrie(keep_largest), 0
        yield from emit(trie)

    def emit(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
        rows = list(trie.items())
        for i in range(0, len(rows), 1000):
            text, owner, copies = zip(*rows[i : i + 1000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(text, pa.binary()), pa.array(owner, pa.int64()), pa.array(copies, pa.int64())],
                ["text", "owner", "copies"],
            )

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, subtree = PatriciaTrie(keep_largest), None
        for batch in batches:
            done: list[tuple[str, int, int]] = []
            columns = [batch.column(c).to_pylist() for c in ("bytes", "hash", "owner", "copies")]
            for text, *key, owner, copies in zip(batch.column("text"), *columns, strict=True):
                if key != subtree:
                    done += digests(trie)
                    trie, subtree = PatriciaTrie(keep_largest), key
                trie.insert(text.as_buffer().to_pybytes(), owner, copies)
            yield table(done)
        yield table(digests(trie))

    def digests(trie: PatriciaTrie) -> list[tuple[str, int, int]]:
        return [(hashlib.sha256(text).hexdigest(), owner, copies) for text, owner, copies in trie.items()]

    def table(rows: list[tuple[str, int, int]]) -> pa.RecordBatch:
        kinds = {"text_sha256": pa.string(), "keep_id": pa.int64(), "group_size": pa.int64()}
        arrays = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())]
        return pa.RecordBatch.from_arrays(arrays, list(kinds))

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(none)).alias("owner")
    combined = docs.select(text, owner).mapInArrow(combine, "text binary, owner long, copies long")
    keyed = combined.withColumns({"bytes": F.length("text"), "hash": F.xxhash64("text")})
    sorted_ = keyed.repartition("bytes", "hash").sortWithinPartitions("bytes", "hash")
    return sorted_.mapInArrow(own, OWNERS).withColumn("keep_id", F.when(F.col("keep_id") != none, F.col("keep_id")))


def text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Of equal texts the row with the largest id stays. Rows that repeat both id and text are the
    same document, and all of them carry its decision.
    """
    members = docs.select("doc_id", text_digest().alias("text_sha256"))
    return members.join(duplicate_owners(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id; all columns stay."""
    none = -(1 << 63)  # plain equality on both keys lets one exchange serve the join and the last step
    rows = docs.select(
        F.struct("*").alias("row"), text_digest().alias("text_sha256"), F.coalesce(F.col("doc_id").cast("long"), F.lit(none)).alias("id")
    )
    owners = duplicate_owners(docs).select("text_sha256", F.coalesce("keep_id", F.lit(none)).alias("id"))
    keys = ["text_sha256", "id"]
    return rows.join(owners, keys, "left_semi").dropDuplicates(keys).select("row.*")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return mark_duplicates(read_documents(spark, folder))
