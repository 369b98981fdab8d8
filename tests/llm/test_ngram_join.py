"""Near duplicates against comparing all pairs of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wrenchwork.llm.components import connected_components
from wrenchwork.llm.ngram_join import Bands, differing, drop_near_duplicates, near_duplicates, sketch_sets


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def direct(rows, size, percent):
    """Component of each id, by comparing every pair."""
    sets = [(i, shingles(text, size)) for i, text in rows]
    component = {i: i for i, _ in rows}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                component[high] = low
    return {i: (len(s), top(i)) for i, s in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(make_docs, size, percent):
    rng = random.Random(size)
    lexicon = [f"w{i}" for i in range(400)] + ["É", "Été"]
    rows = []
    for n in (1, 2, 3, 7, 11, 12, 25, 60, 61, 150, 400) * 3:
        base = [rng.choice(lexicon) for _ in range(n)]
        for _ in range(rng.choice([1, 5, 14])):  # chains of edits: far ends differ more than neighbours
            rows.append((len(rows) * 7 % 1009, " ".join(base).upper() if rng.random() < 0.2 else "\t ".join(base)))
            for _ in range(rng.choice([0, 1, 1, 2, n // 60])):
                base[rng.randrange(n)] = rng.choice(lexicon)
            if rng.random() < 0.3:
                base = base + [rng.choice(lexicon)]
                n += 1
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(make_docs(rows), size, percent).collect()}
    assert got == direct(rows, size, percent)


def test_one_equal_block_for_every_pair_that_may_link():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        bands = Bands(percent)
        for n in (5, 9, 10, 19, 40, 300):
            for _ in range(60):
                a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
                gone = min(differing(2 * n, percent) // 2, n - 1)
                b = np.unique(np.concatenate([a[gone:], rng.integers(0, 2**63, gone, dtype=np.uint64)]))
                alike = 100 * (n - gone) >= percent * (n + gone)
                keys = []
                for s in (a, b):
                    _, _, found, *_ = sketch_sets(s, np.array([0, len(s)]), bands)
                    keys.append(set(found.tolist()))
                assert not alike or keys[0] & keys[1]


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)] + [(50, 159), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 50 for i in [50, *range(100, 160)]}


def test_odd_rows(odd_docs, no_docs):
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(odd_docs).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (4, 3), (6, 6), (7, 7), (8, 8)]
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 6, 7, 8]
    assert near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_texts_without_an_id_or_with_a_shared_one_are_told_apart(make_docs):
    text = lambda word, *more: " ".join([*(f"{word}{i}" for i in range(60)), *more])
    rows = [
        (1, text("a")),
        (5, text("a", "more")),  # shares its id with the next, which is like no other
        (5, text("b")),
        (None, text("a", "else")),
        (None, text("c")),
        (None, text("c", "more")),
        (None, None),
    ]
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(make_docs(rows)).collect()]
    assert rows[0] in kept and rows[2] in kept and rows[6] in kept
    assert len(kept) == 4 and len({rows[4], rows[5]} & set(kept)) == 1
