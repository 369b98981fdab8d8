"""Text quality by ordinal regression on graded ratings.

Ratings are ordered grades. One set of weights over hashed text features gives each text a single
number, and ordered thresholds cut that number into grades (a cumulative-link model with logistic
links). From it follow the expected grade and the tail probability, that a text reaches a given
grade or a better one, by which documents are selected.

The features are relative frequencies, so a text's length does not matter: hashed byte pairs, word
shapes (length, capitals, symbols) and repetition of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.llm.frames import holdout, read_documents
from wrenchwork.llm.hashing import ALPHANUMERIC, NON_SPACE, mix, slices, words
from wrenchwork.llm.labelled import labelled_texts

#: Features; the upper half holds byte pairs, the lower half words.
FEATURES = 1024
#: Labelled texts that the fit uses at most.
SAMPLE = 10_000
STEPS = 400

CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[ord("A") : ord("Z") + 1] = True
SYMBOLS = NON_SPACE & ~ALPHANUMERIC
LENGTH_EDGES = np.array([2, 4, 7, 11, 16, 25])


def shares(text: np.ndarray, slot: np.ndarray, n: int, width: int) -> np.ndarray:
    """Square roots of how a text's items spread over the slots."""
    counts = np.bincount(text * width + slot, minlength=n * width).reshape(n, width).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def text_features(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Feature vectors of texts; an empty text has only zeros."""
    n, half = len(offsets) - 1, FEATURES // 2
    owner = np.repeat(np.arange(n), np.diff(offsets))
    pairs = values[:-1].astype(np.uint32) * np.uint32(257) + values[1:] + np.uint32(1)
    slot = ((pairs * np.uint32(2654435761)) >> np.uint32(16)) % np.uint32(half)
    inside = owner[1:] == owner[:-1]
    by_pair = shares(owner[:-1][inside], slot[inside].astype(np.int64), n, half)

    found = words(values, offsets, NON_SPACE, lower=False)
    text = found.texts()
    within = lambda table: (total := np.concatenate([[0], np.cumsum(table[values])]))[found.stops] - total[found.starts]
    size = found.stops - found.starts
    capitals, symbols = within(CAPITALS), within(SYMBOLS)
    shape = np.digitize(size, LENGTH_EDGES) * 16 + np.minimum(symbols, 3) * 4
    shape += np.where(capitals == 0, 0, np.where(capitals == 1, 1, 2)) + np.where(symbols == size, 1, 0)
    repeated = np.zeros(len(size), dtype=np.int64)
    for back in (1, 2):
        same = found.codes[back:] == found.codes[:-back]
        repeated[back:] += (same & (text[back:] == text[:-back])) * back
    quarter = half // 2
    spread = lambda kinds: (mix(kinds.astype(np.uint64)) % np.uint64(quarter)).astype(np.int64)
    by_shape, by_repeat = shares(text, spread(shape), n, quarter), shares(text, spread(repeated + 1000), n, quarter)
    return np.concatenate([by_pair, by_shape, by_repeat], axis=1)


@dataclass
class OrdinalModel:
    """Grades ``0`` to ``len(thresholds)``; ``thresholds`` rise."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of reaching grade 1, 2 and so on; never rises from one grade to the next."""
        level = (features @ self.weights)[:, None] - self.thresholds[None, :]
        return 1 / (1 + np.exp(-np.clip(level, -30, 30)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, best: int, ridge: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood of a cumulative-link model by gradient steps with moments.

    The first threshold is free and the gaps to the next ones are exponentials, which keeps them in order.
    """
    features = features.astype(np.float32)
    n, width = features.shape
    params = np.zeros(width + best)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(n)
    for step in range(1, STEPS + 1):
        gaps = np.exp(np.clip(params[width + 1 :], -10, 5))
        thresholds = params[width] + np.concatenate([[0], np.cumsum(gaps)])
        level = features @ params[:width].astype(np.float32)
        reach = 1 / (1 + np.exp(-np.clip(level[:, None] - thresholds, -30, 30)))
        edges = np.concatenate([np.ones((n, 1)), reach, np.zeros((n, 1))], axis=1)
        slopes = edges * (1 - edges)
        chance = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-9)
        up, down = slopes[rows, grades] / chance, slopes[rows, grades + 1] / chance
        by_level = (up - down) / n
        by_threshold = np.array([(-up[grades == k + 1].sum() + down[grades == k].sum()) / n for k in range(best)])
        by_gap = np.array([by_threshold[k:].sum() * gaps[k - 1] for k in range(1, best)])
        slope = np.concatenate([by_level.astype(np.float32) @ features, [by_threshold.sum()], by_gap])
        slope[:width] -= ridge * params[:width]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        pace = 0.3 * (1 - step / (STEPS + 1))
        params += pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(np.clip(params[width + 1 :], -10, 5))
    return OrdinalModel(params[:width].astype(np.float32), params[width] + np.concatenate([[0], np.cumsum(gaps)]))


def train_quality_model(docs: DataFrame, ratings: DataFrame, best: int, most: int = SAMPLE) -> OrdinalModel:
    """Fits on about ``most`` rated documents; ``ratings`` holds ``doc_id`` and ``label``, a grade from 0 to ``best``.

    Without ratings every grade is equally likely for every text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                rows = [r.tobytes() for r in text_features(values, offsets).astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(i, j - i), pa.array(rows, pa.binary())], ["label", "features"]
                )

    sample = labelled_texts(docs, ratings.withColumn("label", F.col("label").cast("int")), most)
    rows = sorted(sample.select("text", "label").mapInArrow(run, "label int, features binary").collect())
    if not rows:
        even = np.arange(best, 0, -1) / (best + 1)
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.log((1 - even) / even))
    features = np.frombuffer(b"".join(r.features for r in rows), np.float16).reshape(len(rows), -1)
    return fit_ordinal(features, np.array([r.label for r in rows]), best)


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tails`` (probability of grade 1 or better, 2 or better, ...) of every row.

    Only the text counts. Null and empty texts are graded by the thresholds alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                tails = sent.value.tails(text_features(values, offsets)).astype(np.float64)
                ends = pa.array(np.arange(0, tails.size + 1, tails.shape[1]), pa.int32())
                columns = [pa.array(tails.sum(axis=1)), pa.ListArray.from_arrays(ends, pa.array(tails.ravel()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), *columns], ["doc_id", "expected_grade", "tails"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, expected_grade double, tails array<double>")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all documents: 0 poor, 1 well-formed but toxic, 2 well-formed and clean.

    Learned from the labels of documents that are not held out. ``selected`` are those that
    likely reach grade 1, that is, the well-formed ones.
    """
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = holdout(F.col("doc_id"), 5, 0)
    ratings = labels.where(~held_out).select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("label"))
    graded = grade_documents(docs, train_quality_model(docs, ratings, best=2))
    score = F.element_at("tails", 1)
    return graded.select(
        "doc_id", held_out.alias("held_out"), "expected_grade", score.alias("score"), (score >= 0.5).alias("selected")
    )
