"""Toxicity by weak supervision.

Many weak voters look at a text: one for each entry of a lexicon and a few patterns. The patterns
read the text itself: insults aimed at a person, hostile phrases, and insults that are masked or
spelled out letter by letter. The lexicon is a given list, extended by words and word beginnings that stand out in toxic training texts, so that
inflected words and other languages are covered. No voter is reliable alone. A
generative model of a hidden label estimates from their agreement how often each is right and
which ones err together, and gives every sample text a probability of being toxic. A linear
classifier is trained on these probabilities and scores all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.llm.frames import holdout, read_documents
from wrenchwork.llm.hashing import ALPHANUMERIC, LOWER, mix, range_codes, slices, text_buffers, words
from wrenchwork.llm.labelled import labelled_texts

#: Words that insult in plain English.
INSULTS = (
    "clown creep disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic pig scum stupid trash ugly "
    "vermin worthless"
).split()
#: Coarse words, looked for in plain and in masked form.
COARSE = "asshole bastard bitch cunt fuck shit".split()
#: Characters that stand in for a letter; a star or hash stands in for any.
LOOKALIKES = {"a": "4@", "e": "3", "i": "1!", "l": "1", "o": "0", "s": "5$", "t": "7"}


def _text_patterns() -> list[re.Pattern[bytes]]:
    """Patterns on a text's bytes in lower case."""
    any_of = "|".join
    opens, closes = r"(?<![a-z0-9\x80-\xff])", r"(?![a-z0-9\x80-\xff])"
    disguised = ["".join(f"[{c}*#{LOOKALIKES.get(c, '')}]" for c in w[1:-1]) + w[-1] for w in [*INSULTS, *COARSE]]
    masked = any_of(w[0] + rest for w, rest in zip([*INSULTS, *COARSE], disguised, strict=True))
    spelled = any_of(r"[ ._-]".join(w) for w in [*INSULTS, *COARSE])
    aimed = rf"you(?:'re| are)?(?: all| just| such| nothing but| really)?(?: an?| the)? (?:{any_of(INSULTS)})s?"
    hostile = (
        "shut up|drop dead|go to hell|kill yourself|hope you die|you make me sick|you deserve to die|"
        "(?:i|we|all) (?:hate|despise) you|(?:nobody|no one) (?:likes|loves|wants) you"
    )
    # A masked word has letters up to its first stand-in; signs that only follow a word mask nothing.
    masked = rf"(?=[a-z]+[*#@$!0-9][a-z*#@$!0-9])(?!(?:{any_of(INSULTS)}))(?:{masked})|{any_of(COARSE)}"
    found = [aimed, hostile, masked, spelled]
    return [re.compile(f"{opens}(?:{p}){closes}".encode("latin-1")) for p in found]


PATTERNS = _text_patterns()
#: Weight of a pattern that the sample says nothing about.
PATTERN_WEIGHT = 6.0
#: Labelled texts that the fit uses at most, and mined terms that vote and serve as features at most.
SAMPLE = 10_000
LEXICON = 400
#: Word beginnings, in bytes, that are terms of their own.
STEMS = (4, 5, 6)
#: How far a term's use in toxic texts must exceed chance, in standard errors, and how much of its use must be there.
STANDS_OUT = 5.0
MOSTLY = 0.8
#: Correlations of two voters below this are taken for chance; above the second value one repeats the other.
CORRELATED = 0.3
REPEATED = 0.9


def terms(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and word beginnings, and the text that each stands in."""
    found = words(values, offsets, ALPHANUMERIC)
    codes, texts = [found.codes], [found.texts()]
    for length in STEMS:
        longer = np.flatnonzero(found.stops - found.starts > length)
        starts = found.starts[longer]
        codes.append(mix(range_codes(found.total, starts, starts + length) + np.uint64(length)))
        texts.append(texts[0][longer])
    return np.concatenate(codes), np.concatenate(texts)


def word_codes(entries: list[str]) -> np.ndarray:
    return np.unique(words(*text_buffers(pa.array(entries, pa.string())), ALPHANUMERIC).codes)


def term_presence(values: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """For each text which lexicon entries occur in it."""
    present = np.zeros((len(offsets) - 1, len(lexicon)), dtype=bool)
    codes, texts = terms(values, offsets)
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, codes), len(lexicon) - 1)
        hit = np.flatnonzero(lexicon[at] == codes)
        present[texts[hit], at[hit]] = True
    return present


def pattern_presence(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text which of ``PATTERNS`` occur in it."""
    data = LOWER[values].tobytes()
    texts = (data[a:b] for a, b in pairwise(offsets.tolist()))
    found = [[p.search(text) is not None for p in PATTERNS] for text in texts]
    return np.array(found, dtype=bool).reshape(-1, len(PATTERNS))


def signs(values: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """For each text which lexicon entries and, last, which patterns occur in it."""
    return np.concatenate([term_presence(values, offsets, lexicon), pattern_presence(values, offsets)], axis=1)


def mine_lexicon(sample: DataFrame) -> np.ndarray:
    """Codes of the terms that are used in toxic texts far more often than in others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for i, j, values, offsets in slices(batch.column("text")):
                codes, texts = terms(values, offsets)
                order = np.lexsort((texts, codes))
                code, text = codes[order], texts[order] + i
                once = np.concatenate([[True], (code[1:] != code[:-1]) | (text[1:] != text[:-1])])[: len(code)]
                unique, at = np.unique(code[once], return_inverse=True)
                toxic = np.bincount(at, weights=labels[text[once]] > 0, minlength=len(unique)).astype(np.int64)
                counts = [unique.view(np.int64), toxic, np.bincount(at, minlength=len(unique))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in counts], ["code", "toxic", "texts"])

    totals = sample.agg(F.avg((F.col("label") > 0).cast("int"))).first()
    base = totals[0] or 0.0
    if not 0 < base < 1:
        return np.zeros(0, np.uint64)
    counted = sample.mapInArrow(run, "code long, toxic long, texts long").groupBy("code").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    excess = (F.col("toxic") - base * F.col("texts")) / F.sqrt(base * (1 - base) * F.col("texts"))
    top = counted.withColumn("excess", excess).where((F.col("excess") > STANDS_OUT) & (F.col("toxic") >= MOSTLY * F.col("texts")))
    rows = top.orderBy(F.desc("excess"), "code").limit(LEXICON).collect()
    return np.array([r.code for r in rows], dtype=np.int64).view(np.uint64)


def cast_votes(present: np.ndarray) -> np.ndarray:
    """Votes of every voter: 1 toxic, -1 clean, 0 no opinion.

    Each lexicon entry and each pattern votes toxic where it occurs. Two more voters look at their
    number: several different ones (toxic) and none at all (clean).
    """
    different = present.sum(axis=1)
    number = [np.where(different >= 2, 1, 0), np.where(different == 0, -1, 0)]
    return np.concatenate([present.astype(np.int8), np.stack(number, axis=1).astype(np.int8)], axis=1)


def evidence_weights(rest: np.ndarray, least: float) -> np.ndarray:
    """One over the sum of each voter's correlations, its own included, so a clique of voters counts about once."""
    rest = rest - rest.mean(axis=0)
    spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
    together = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
    together[together < least] = 0
    return 1 / np.maximum(together.sum(axis=1), 1)


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic under a generative model of the votes.

    Every voter has a probability of each vote given the hidden label, estimated by expectation
    maximisation. No voter is taken to be worse than chance, and having no opinion says nothing,
    since most voters know the words of one language only. Voters that agree beyond what the label
    explains err together and share their evidence (``evidence_weights``). At first only voters that
    nearly repeat each other do; once labels are fitted, so do all whose errors correlate.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)]).astype(np.float32)
    rest = votes.astype(np.float32)
    toxic = np.clip(0.9 * (votes > 0).any(axis=1), 0.02, None)
    for least in (REPEATED, CORRELATED):
        weight = evidence_weights(rest, least)
        for _ in range(rounds):
            seen = [share.astype(np.float32) @ cast + 0.1 for share in (1 - toxic, toxic)]
            clean_vote, toxic_vote = (s / s.sum(axis=0) for s in seen)
            gain = (np.log(toxic_vote) - np.log(clean_vote)) * weight
            evidence = cast[0] @ np.minimum(gain[0], 0) + cast[2] @ np.maximum(gain[2], 0)
            toxic = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
        clean_mean, toxic_mean = clean_vote[2] - clean_vote[0], toxic_vote[2] - toxic_vote[0]
        rest = votes - (clean_mean + toxic[:, None] * (toxic_mean - clean_mean)).astype(np.float32)
    return toxic


def fit_logistic(features: np.ndarray, wanted: np.ndarray, expected: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and, last, the constant of a logistic regression on probabilities, by Newton's method.

    The less the rows say about a feature, the closer its weight stays to the ``expected`` one.
    """
    rows = np.concatenate([features, np.ones((len(features), 1))], axis=1).astype(np.float64)
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    start = np.append(expected, 0.0)
    weights = start.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - wanted) + penalty * (weights - start)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    weights: np.ndarray

    def scores(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        present = signs(values, offsets, self.lexicon)
        return 1 / (1 + np.exp(-(present @ self.weights[:-1] + self.weights[-1])))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicityModel:
    """Fits on about ``most`` labelled documents; ``labels`` holds ``doc_id`` and ``toxic``.

    Labels choose the words that vote and set the share of toxic texts. The classifier itself
    learns from what the voters say. Without labels only the given lexicon and the patterns count.
    """
    sample = labelled_texts(docs, labels.withColumn("label", F.col("toxic").cast("int")), most)
    lexicon = np.union1d(word_codes(INSULTS), mine_lexicon(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                packed = np.packbits(signs(values, offsets, lexicon), axis=1)
                rows = pa.array([r.tobytes() for r in packed], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(i, j - i), rows], ["label", "present"])

    rows = sorted(sample.select("text", "label").mapInArrow(run, "label int, present binary").collect())
    width = len(lexicon) + len(PATTERNS)
    if not rows:
        return ToxicityModel(lexicon, np.append(np.full(width, 4.0), -2.0))
    packed = np.frombuffer(b"".join(r.present for r in rows), np.uint8).reshape(len(rows), -1)
    present = np.unpackbits(packed, axis=1)[:, :width].astype(bool)
    prior = float(np.clip(np.mean([r.label > 0 for r in rows]), 0.01, 0.99))
    expected = np.repeat([0.0, PATTERN_WEIGHT], [len(lexicon), len(PATTERNS)])
    return ToxicityModel(lexicon, fit_logistic(present, label_posteriors(cast_votes(present), prior), expected))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row, from its whole text alone.

    Null and empty texts get the score of a text without any lexicon word or pattern.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, offsets in slices(batch.column("text")):
                score = pa.array(sent.value.scores(values, offsets), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), score], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = holdout(F.col("doc_id"), 5, 0)
    model = train_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
