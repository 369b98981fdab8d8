"""Token counts of whole texts with a public tokenizer.

The tokenizer runs inside Arrow functions and only lengths come back. Texts are encoded in batches
of about equal bytes. A long text is cut where no token can span the cut, between a letter and a
space that a letter follows, so that memory for its tokens stays bounded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.llm.frames import read_documents

#: Characters of text that one call of the tokenizer gets, about; longer texts are cut.
BATCH_CHARS = 1 << 18
#: Two ASCII letters with one space between them: tokens start at word starts, so none spans the space.
SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def load_counter(vocabulary: bytes, kind: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """Token counts of texts, and whether a later piece of a cut text keeps its leading space.

    ``kind`` is ``model`` (sentencepiece) or ``json`` (tokenizers). No begin, end or other special
    tokens are added and nothing is truncated.
    """
    if kind == "model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        # a piece's own start stands for the space before it when the model puts one there
        keeps_space = len(processor.encode("a")) == len(processor.encode(" a"))
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)], keeps_space
    if kind == "json":
        import tokenizers

        encoder = tokenizers.Tokenizer.from_buffer(vocabulary)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda texts: [len(e) for e in encoder.encode_batch(texts, add_special_tokens=False)], True
    raise ValueError(f"unknown kind of vocabulary: {kind}")


def cut_text(text: str, limit: int, keeps_space: bool) -> Iterator[str]:
    """Pieces of about ``limit`` characters whose token counts add up to the text's."""
    start = 0
    while len(text) - start > limit:
        cut = SAFE_CUT.search(text, start + limit)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start() if keeps_space else cut.end()
    yield text[start:]


def count_texts(texts: list[str], count: Callable, keeps_space: bool, limit: int = BATCH_CHARS) -> np.ndarray:
    """Tokens of each text, encoded in batches of about ``limit`` characters."""
    total = np.zeros(len(texts), dtype=np.int64)
    pieces: list[str] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        np.add.at(total, owners, count(pieces))

    for i, text in enumerate(texts):
        for piece in cut_text(text, limit, keeps_space) if len(text) > limit else (text,):
            pieces.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= limit:
                flush()
                pieces, owners, held = [], [], 0
    if pieces:
        flush()
    return total


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = BATCH_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; a null text counts as empty.

    The vocabulary file is read once here and sent with the tasks, so executors need no copy of
    it. Other columns of ``docs`` are not read; repeated rows are counted one by one.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()
    kind = os.path.splitext(vocabulary_path)[1].lstrip(".")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, keeps_space = load_counter(vocabulary, kind)
        for batch in batches:
            tokens = count_texts(batch.column("text").to_pylist(), count, keeps_space, limit)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    source = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return source.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def run_token_counts(spark: SparkSession, folder: str, context: int = 4096) -> DataFrame:
    """Token counts of all documents and whether they exceed the context length."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_documents(spark, folder), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > context)
