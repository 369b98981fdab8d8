"""Benchmark matches against a direct search for every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from wrenchwork.llm import decontamination
from wrenchwork.llm.decontamination import benchmark_matches, contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(text, items, size=13):
    """Words hit and items found, by comparing every window at every place."""
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        length = min(size, len(own))
        for i in range(len(own) - length + 1 if own else 0):
            for at in range(len(words) - length + 1):
                if words[at : at + length] == own[i : i + length]:
                    hit |= set(range(at, at + length))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(11)
    lexicon = ["the", "of", "Été", "ÉTÉ", "Rare", "x9", "a", "b", "straße", "word", "日本"]
    phrase = lambda n: rng.choice([" ", ", ", "\n- "]).join(rng.choice(lexicon) for _ in range(n))
    items = [(i, phrase(rng.choice([1, 3, 12, 13, 14, 30]))) for i in range(12)] + [(50, "?!"), (51, None), (7, "the of a b")]
    rows = []
    for i in range(150):
        parts = [phrase(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 2)):
            own = (rng.choice(items)[1] or "").split(" ")
            a = rng.randint(0, len(own))
            parts += [" ".join(own[a : a + rng.randint(5, 30)]).upper(), phrase(rng.randint(0, 9))]
        rows.append((i, " ".join(parts)))
    return rows, items


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_matches_equal_a_direct_search(spark, make_docs, case, block_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "CANDIDATES", 500)
    rows, items = case
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = {r.doc_id: r for r in contamination(benchmark_matches(make_docs(rows), benchmark)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        n, hit, found = direct(text, items)
        assert (got[i].n_words, got[i].n_hit, sorted(got[i]["items"])) == (n, hit, found)
        assert got[i].contaminated == (hit > 0 and 20 * hit >= n)


def test_scattered_words_are_proximity_matches(spark, make_docs):
    benchmark = spark.createDataFrame([("q", "one two three four five")], "item_id string, text string")
    docs = make_docs([(1, "one two x three four five"), (2, "one two three four"), (3, "ONE, two three four five!")])
    got = {r.doc_id: [(m.start, m.stop, m.exact) for m in r.matches] for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {1: [(0, 6, False)], 2: [], 3: [(0, 5, True)]}


def test_contaminated_documents_go_and_odd_rows_stay(spark, make_docs, odd_docs, no_docs):
    passage = "some passage of the benchmark that is long enough to be judged as one item here"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = odd_docs.union(make_docs([(90, f"Intro. {passage}. End."), (91, "clean " * 400 + passage)]))
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 4, 6, 7, 8, 91]
    assert drop_contaminated(no_docs, benchmark).count() == 0
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
