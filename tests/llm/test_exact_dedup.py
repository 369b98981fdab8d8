"""Exact duplicates against plain grouping; the trie against a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from wrenchwork.llm.exact_dedup import PatriciaTrie, drop_duplicates, mark_duplicates


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 99))))
def test_trie_stores_what_a_dictionary_does(rows):
    trie, groups = PatriciaTrie(keep_largest=False), defaultdict(list)
    for text, owner in rows:
        trie.insert(text.encode(), owner)
        groups[text.encode()].append(owner)
    assert {t: (o, n) for t, o, n in trie.items()} == {t: (min(g), len(g)) for t, g in groups.items()}


def test_largest_id_of_equal_texts_stays(make_docs):
    rng = random.Random(1)
    rows = [(i, rng.choice(["", "a", "a ", "ab", "é", "long" * 500, None, str(i)])) for i in range(400)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    texts = dict(rows)
    docs = make_docs(rows).repartition(7)
    for r in mark_duplicates(docs).collect():
        same = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_odd_rows(odd_docs, no_docs):
    marked = mark_duplicates(odd_docs).collect()
    assert len(marked) == odd_docs.count()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in marked} >= {(1, 2, 2), (2, 2, 2), (3, 4, 3), (4, 4, 3), (None, None, 1)}
    assert sorted(r.doc_id or 0 for r in drop_duplicates(odd_docs).collect()) == [0, 2, 4, 6, 7, 8]
    assert mark_duplicates(no_docs).count() == drop_duplicates(no_docs).count() == 0
