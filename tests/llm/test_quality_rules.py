"""Text statistics are compared with Python, learned rules with what the made-up labels follow."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wrenchwork.llm.frames import stored
from wrenchwork.llm.quality_rules import COUNTS, document_statistics, learn_rules, statistics


def counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def made_up(texts=200):
    draw = random.Random(5)
    words = ["a", "b", "c", "été", "#1", "<p>", "||", "x" * 9]
    glue = [" ", " ", "\t", "\n", "\n\n", "\r\n", " \x0b"]
    return [(i, "".join(draw.choice(words) + draw.choice(glue) for _ in range(draw.choice([0, 1, 3, 9, 80])))) for i in range(texts)]


def test_statistics(make_docs, odd_docs, no_docs):
    for docs in (make_docs(made_up()), odd_docs):
        got = sorted(tuple(r) for r in document_statistics(docs).select(F.coalesce("doc_id", F.lit(-1)), *COUNTS).collect())
        texts = docs.select("doc_id", "text").collect()
        assert got == sorted((-1 if r.doc_id is None else r.doc_id, *counts(r.text)) for r in texts)
    assert document_statistics(no_docs).count() == 0


def test_rules_find_what_the_labels_follow(spark, make_docs):
    draw = random.Random(7)
    text = lambda symbols, size: " ".join(draw.choice("abcdefghijkl") * 5 + "#" * (draw.random() < symbols) for _ in range(size))
    rows = [(i, text(0.5 * (i % 4 == 0), 8 if i % 5 == 0 else 60)) for i in range(3000)]
    measured = stored(document_statistics(make_docs(rows)), "test_statistics")
    # made-up labels: texts with many symbols or few words are poor
    labels = spark.createDataFrame([(i, i % 4 > 0 and i % 5 > 0) for i in range(2000)], "doc_id long, keep boolean")
    rules = learn_rules(measured, labels)
    judged = measured.withColumns(statistics()).where("doc_id >= 2000").select("doc_id", rules.verdict().alias("keep")).collect()
    right = sum(r.keep == (r.doc_id % 4 > 0 and r.doc_id % 5 > 0) for r in judged)
    assert right >= 980, str(rules)
    assert len(rules.rules) >= 2


def test_without_labels_everything_stays(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(None, True), (3, None)], "doc_id long, keep boolean")
    for docs in (odd_docs, no_docs):
        measured = stored(document_statistics(docs), "test_statistics")
        rules = learn_rules(measured, labels)
        kept = measured.withColumns(statistics()).where(rules.verdict())
        assert rules.rules == [] and kept.count() == docs.count()
