"""Language identification with a string kernel.

Two texts are as similar as the share of letter n-grams (one to four bytes long, the blended
spectrum) that occur in both; how often one occurs does not count. Kernel ridge regression, one
language against the rest, is fitted on a bounded sample of labelled texts through Nyström
landmarks: every text is described by its kernel values with a few hundred sample texts. All
documents are then scored in batches by matrix products. A long text holds nearly every n-gram, so
texts are scored section by section, and the whole text gets the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.llm.frames import holdout, read_documents
from wrenchwork.llm.hashing import LOWER, slices

#: n-grams are told apart by a hash of this many bits.
BITS = 13
LONGEST = 4
#: Labelled texts a language gives to the fit at most, and texts that serve as landmarks.
SAMPLE_PER_LANGUAGE = 600
LANDMARKS = 400
RIDGE = 1e-2
#: Bytes of a section, about; all sections of a text are equally long.
SECTION_BYTES = 1500
UNKNOWN = "und"


def _letter_codes() -> np.ndarray:
    """Letters and non-ASCII bytes by their own code; everything else is one blank."""
    codes = LOWER.astype(np.uint32)
    codes[: ord("a")] = 1
    codes[ord("z") + 1 : 128] = 1
    return codes * np.uint32(2654435761) | np.uint32(1)


LETTER_CODES = _letter_codes()


def cut_sections(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the sections of all texts, and the first section of each text; an empty text has one."""
    sizes = np.diff(offsets)
    number = np.maximum(-(-sizes // SECTION_BYTES), 1)
    first = np.concatenate([[0], np.cumsum(number)])
    text = np.repeat(np.arange(len(sizes)), number)
    starts = offsets[text] + (np.arange(first[-1]) - first[text]) * sizes[text] // number[text]
    return np.append(starts, offsets[-1]), first


def ngram_presence(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the n-grams that occur in it, as 0 or 1 for each hash value."""
    n, width = len(offsets) - 1, 1 << BITS
    present = np.zeros((n, width + 1), dtype=np.uint8)
    flat = present.reshape(-1)
    base = np.repeat(np.arange(n) * (width + 1), np.diff(offsets))
    codes = LETTER_CODES[values]
    grams = codes
    for length in range(1, LONGEST + 1):
        if length > 1:
            grams = grams[:-1] * np.uint32(2246822519) + codes[length - 1 :]
        if not len(grams):
            break
        slot = ((grams * np.uint32(3266489917)) >> np.uint32(32 - BITS)).astype(np.int64)
        for back in range(1, length):  # n-grams that would run into the next text
            crossing = offsets[1:] - back
            slot[crossing[(crossing >= 0) & (crossing < len(slot))]] = width
        flat[base[: len(slot)] + slot] = 1
    return present[:, :width]


def normalised(present: np.ndarray) -> np.ndarray:
    """Rows of length one, so that their products are kernel values from 0 to 1."""
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    #: Landmarks times regression weights: the value that each n-gram adds to each language.
    weights: np.ndarray

    def scores(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Regression value of each language for each text, near 1 for its own and near 0 for others."""
        sections, first = cut_sections(offsets)
        regressed = normalised(ngram_presence(values, sections)) @ self.weights
        share = np.maximum(np.diff(sections), 1)[:, None]
        return np.add.reduceat(regressed * share, first[:-1]) / np.add.reduceat(share, first[:-1])


def fit(present: np.ndarray, labels: list[str]) -> LanguageModel:
    languages = sorted(set(labels))
    rows = normalised(present).astype(np.float64)
    chosen = np.random.default_rng(0).permutation(len(rows))[:LANDMARKS]
    landmarks = rows[chosen]
    near, among = rows @ landmarks.T, landmarks @ landmarks.T
    wanted = (np.array(labels)[:, None] == np.array(languages)[None, :]).astype(np.float64)
    penalty = RIDGE * among + 1e-6 * np.eye(len(landmarks))
    weights = np.linalg.solve(near.T @ near + penalty, near.T @ wanted)
    return LanguageModel(languages, (landmarks.T @ weights).astype(np.float32))


def labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled texts of every language (all of them where there are fewer), by a hash of the id."""
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return docs.limit(0)
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return docs.where(draw < share[F.col("lang")])


def train_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fits on a bounded sample of the rows with text and ``lang``; None when there are none.

    Each sampled text gives its middle section, so that the fit is bounded in bytes as well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                sections, first = cut_sections(offsets)
                middle = (first[:-1] + first[1:]) // 2
                packed = np.packbits(ngram_presence(values, sections)[middle], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(i, j - i), pa.array([r.tobytes() for r in packed], pa.binary())],
                    ["lang", "present"],
                )

    labelled = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = labelled_sample(labelled, per_language).select("text", "lang").mapInArrow(run, "lang string, present binary")
    rows = sorted(sample.collect())
    if not rows:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(r.present for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(present, [r.lang for r in rows])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``row`` (all columns of ``docs``), ``lang_pred`` and ``score`` (0 to 1) of every row.

    Null texts and texts without any letter are ``und`` with score 0, as is everything when there
    is no model. Only the text is looked at.
    """
    source = docs.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"), has_letter(F.col("text")).alias("known")
    )
    if model is None:
        return source.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*sent.value.languages, UNKNOWN], pa.string())
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                scores = sent.value.scores(values, offsets)
                known = batch.column("known").slice(i, j - i).to_numpy(zero_copy_only=False)
                best = np.where(known, scores.argmax(axis=1), len(names) - 1)
                score = np.where(known, np.clip(scores.max(axis=1), 0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(i, j - i), names.take(pa.array(best)), pa.array(score)],
                    ["row", "lang_pred", "score"],
                )

    return source.mapInArrow(run, f"row {docs.schema.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` without the rows whose language cannot be told (``und``).

    Without a model no language is told apart, so every text with a letter stays.
    """
    if model is None:
        return docs.where(has_letter(F.col("text")))
    return identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_documents(spark, folder)
    held_out = holdout(F.col("doc_id"), 4, 2)
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
