"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchwork.llm.frames import stored


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents (all, if there are fewer), as a written table.

    ``labels`` holds ``doc_id`` and ``label``. The documents are drawn by a hash of their id. Rows
    without id, label or text are left out, an id with several labels has the largest, and equal
    texts count once, so that a much copied text weighs no more than another.
    """
    known = labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1 << 30)) / (1 << 30)
    drawn = F.broadcast(known.where(draw < share))  # about ``most`` rows of two numbers
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(drawn, "doc_id")
    return stored(texts.groupBy("text").agg(F.max("label").alias("label")), "labelled_texts")
