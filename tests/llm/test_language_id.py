"""Language identification: n-gram presence against sets, held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from wrenchwork.llm.frames import holdout
from wrenchwork.llm.hashing import text_buffers
from wrenchwork.llm.language_id import identify_languages, keep_identified, ngram_presence, train_language_model

#: Syllables from which the test makes up words of three invented languages.
SYLLABLES = {"aa": ["ti", "on", "er", "the"], "bb": ["ção", "ar", "ti", "os"], "cc": ["sch", "er", "ung", "ä"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3)))
    rows = []
    for i in range(900):
        lang = rng.choice(["aa", "aa", "bb", "cc"])
        rows.append((i, " ".join(word(lang) for _ in range(rng.choice([8, 60, 700]))), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_neighbours_in_a_batch_do_not_matter():
    texts = ["ab", "", "bca", "x", "Ab!"]
    together = ngram_presence(*text_buffers(pa.array(texts)))
    for i, text in enumerate(texts):
        assert np.array_equal(together[i], ngram_presence(*text_buffers(pa.array([text])))[0])
    assert together[0].sum() == 3 and together[1].sum() == 0


def test_held_out_accuracy(labelled):
    held_out = holdout(F.col("doc_id"), 4, 2)
    model = train_language_model(labelled.where(~held_out), per_language=100)
    judged = identify_languages(labelled.where(held_out), model).collect()
    assert len(judged) > 150 and all(0 <= r.score <= 1 for r in judged)
    assert sum(r.lang_pred == r.row.lang for r in judged) >= 0.98 * len(judged)


def test_odd_rows(labelled, odd_docs, no_docs):
    model = train_language_model(labelled, per_language=100)
    for m in (model, None):
        assert identify_languages(odd_docs, m).count() == odd_docs.count()
        assert identify_languages(no_docs, m).count() == 0
    unknown = [r.row.doc_id for r in identify_languages(odd_docs, model).where("lang_pred = 'und'").collect()]
    assert sorted(unknown) == [1, 2, 6, 7]
    assert sorted(r.doc_id or 0 for r in keep_identified(odd_docs, model).collect()) == [0, 3, 4, 4, 8]
    assert keep_identified(odd_docs, model).columns == odd_docs.columns
    assert train_language_model(no_docs) is None


def test_pipeline_stage_keeps_a_corpus_without_labels(spark, make_docs):
    docs = make_docs([(1, "a clean text"), (2, "Ещё один"), (3, "12 34"), (4, None), (None, "no id")], lang=None)
    assert sorted(r.doc_id or 0 for r in identify_language(spark, docs, "").collect()) == [0, 1, 2]
