"""The audit is compared with shares and distances computed in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wrenchwork.llm import divergence
from wrenchwork.llm.divergence import audit_sources

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def audit(rows, least, top=50):
    group, lang_counts, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        group[lang, source].update(terms)
        lang_counts[lang].update(terms)
        docs[lang].update(set(terms))
    kept = {lang: [t for t, n in docs[lang].items() if n >= least] for lang in lang_counts}

    def shares(counts, terms):
        total = sum(counts[t] for t in terms) + 5 * len(terms)
        return {t: 1 + 10**9 * (counts[t] + 5) // total for t in terms}

    share = {key: shares(counts, kept[key[0]]) for key, counts in group.items()}
    usual = {lang: shares(counts, kept[lang]) for lang, counts in lang_counts.items()}
    for (lang, source), own in share.items():
        apart = [(-sum(abs(own[t] - p[t]) for t in own), o.encode()) for (la, o), p in share.items() if la == lang and o != source]
        above = [(usual[lang][t] - own[t], t.encode()) for t in own if group[lang, source][t] and own[t] > usual[lang][t]]
        for part, found in (("pair", sorted(apart)), ("term", sorted(above)[:top])):
            for rank, (value, item) in enumerate(found, 1):
                yield lang, source, part, item.decode(), -value, rank


def check(docs, least, top=50):
    got = sorted(tuple(r) for r in audit_sources(docs, least, top).collect())
    assert got == sorted(audit([tuple(r) for r in docs.select("text", "lang", "source").collect()], least, top))
    return got


@pytest.fixture(scope="module")
def corpus(make_docs):
    """Made-up sources that prefer different words; one has only rare words, one has none."""
    draw = random.Random(3)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(60)] + ["Été", "STRASSE"]
    docs = make_docs([(0, "1234")], source="no words").unionByName(make_docs([(1, "unseen")], source="rare"))
    for n in range(7):
        texts = [(i, " ".join(draw.choices(words, [1 + (n * i) % 5 for i in range(len(words))], k=30))) for i in range(12)]
        docs = docs.unionByName(make_docs(texts, source=f"s{n}", lang="en" if n < 5 else None))
    return docs.cache()


def test_one_cell(corpus):
    check(corpus, least=5)


def test_many_cells(corpus, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_A_BLOCK", 2)
    monkeypatch.setattr(divergence, "TERMS_A_BLOCK", 9)
    check(corpus, least=5, top=3)


def test_without_kept_terms_all_distances_are_0(corpus):
    assert {r[4] for r in check(corpus, least=10_000)} == {0}


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    check(odd_docs, least=1)
    assert audit_sources(no_docs).count() == 0
