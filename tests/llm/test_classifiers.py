"""Toxicity and quality models: parts against direct formulas, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wrenchwork.llm.frames import holdout
from wrenchwork.llm.hashing import text_buffers
from wrenchwork.llm.quality import fit_ordinal, grade_documents, text_features, train_quality_model
from wrenchwork.llm.toxicity import cast_votes, label_posteriors, score_toxicity, train_toxicity_model


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: toxic ones hold insults, two of them from an invented language; poor ones repeat or shout."""
    rng = random.Random(4)
    plain = ["river", "stone", "cloud", "paper", "green", "walks", "slowly", "house", "and", "the"]
    docs, labels = [], []
    for i in range(1500):
        text = [rng.choice(plain) + rng.choice(["", "s", "ed"]) for _ in range(rng.randint(15, 200))]
        toxic, quality = int(rng.random() < 0.2), int(rng.random() < 0.7)
        for _ in range(4 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["idiot", "scum", "grumbok" + rng.choice("aeio"), "zarfwit"]))
        if not quality:
            text = [w.upper() + "!!" for w in text] if rng.random() < 0.5 else [w for w in text[:9] for _ in range(8)]
            toxic = 0
        docs.append((i, " ".join(text)))
        labels.append((i, quality, toxic))
    labels += [(3, None, None), (None, 1, 1), (99999, 1, 1)]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return frames


def right(scores, labels, column):
    judged = scores.join(labels, "doc_id").where(holdout(F.col("doc_id"), 5, 0) & F.col(column).isNotNull()).collect()
    assert len(judged) > 200 and all(0 <= r.score <= 1 for r in judged)
    return np.mean([(r.score >= 0.5) == (r[column] == 1) for r in judged])


def test_toxicity_on_held_out_texts(labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = train_toxicity_model(docs, labels.where(~holdout(F.col("doc_id"), 5, 0)))
    good = labels.where("quality = 1")
    assert right(score_toxicity(docs, model), good, "toxic") >= 0.97
    unlabelled = train_toxicity_model(docs, labels.limit(0))
    for m in (model, unlabelled):
        assert score_toxicity(odd_docs, m).where("score between 0 and 0.5").count() == odd_docs.count()
        assert score_toxicity(no_docs, m).count() == 0


def test_toxic_texts_without_a_lexicon_word(labelled, make_docs):
    docs, labels = labelled
    # Made-up insults, masked, spelled out or without any listed word, and harmless texts that look alike.
    toxic = ["what an id**t he is", "such a M0R0N", "he is an i d i o t", "oh f**k off", "Shut up, nobody likes you"]
    clean = ["x**y and a*b", "mail bob@example.org", "a b c d e f", "shut upper doors", "50% of 1000$ #tag", "*** the*** river", "**lo*** sh##"]
    texts = make_docs(list(enumerate(toxic + clean)))
    for model in (train_toxicity_model(docs, labels), train_toxicity_model(docs, labels.limit(0))):
        scores = {r.doc_id: r.score for r in score_toxicity(texts, model).collect()}
        assert [scores[i] >= 0.5 for i in range(len(scores))] == [True] * len(toxic) + [False] * len(clean)


def test_quality_on_held_out_texts(labelled, odd_docs, no_docs):
    docs, labels = labelled
    ratings = labels.where(~holdout(F.col("doc_id"), 5, 0)).withColumn("label", F.expr("quality * (2 - toxic)"))
    model = train_quality_model(docs, ratings, best=2)
    graded = grade_documents(docs, model).withColumn("score", F.element_at("tails", 1))
    assert right(graded, labels, "quality") >= 0.97
    assert graded.where("tails[0] < tails[1] or abs(expected_grade - tails[0] - tails[1]) > 1e-9").count() == 0
    for m in (model, train_quality_model(docs, ratings.limit(0), best=2)):
        assert grade_documents(odd_docs, m).where("expected_grade between 0 and 2").count() == odd_docs.count()
        assert grade_documents(no_docs, m).count() == 0


def test_correlated_voters_count_about_once():
    rng = np.random.default_rng(0)
    toxic = rng.random(4000) < 0.3
    vote = lambda hit, false: np.where(rng.random(4000) < np.where(toxic, hit, false), 1, 0)
    noisy = vote(0.4, 0.25)
    votes = np.stack([vote(0.8, 0.02), vote(0.8, 0.03), vote(0.7, 0.02), *[noisy] * 8], axis=1)
    clean = np.where(votes[:, :3].any(axis=1), 0, -1)
    found = label_posteriors(np.concatenate([votes, clean[:, None]], axis=1).astype(np.int8), 0.3) > 0.5
    assert (found == toxic).mean() > 0.93
    assert cast_votes(np.array([[True, True], [False, False]])).tolist() == [[1, 1, 1, 0], [0, 0, 0, -1]]


def test_ordinal_fit_recovers_order():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(5000, 3))
    level = features @ [2.0, -1.0, 0.0] + rng.logistic(size=5000)
    model = fit_ordinal(features, np.digitize(level, [-1.0, 0.5, 2.0]), best=3)
    assert np.allclose(model.thresholds, [-1.0, 0.5, 2.0], atol=0.25) and np.allclose(model.weights, [2, -1, 0], atol=0.25)


def test_features_do_not_depend_on_neighbours():
    texts = ["Ab ab!!", "", "x", "ab ab ab", "ÉTÉ 12"]
    together = text_features(*text_buffers(pa.array(texts)))
    for i, text in enumerate(texts):
        assert np.allclose(together[i], text_features(*text_buffers(pa.array([text])))[0])
