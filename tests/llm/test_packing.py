"""Packing: every piece once, no bin too full, no conflicts, and bins as a plain search would fill them."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wrenchwork.llm.packing import pack, pack_documents, pack_texts

ITEM = st.tuples(st.integers(0, 10), st.sampled_from(["a", "b", "c", None]), st.sampled_from([1, 2, None]))


@given(st.lists(ITEM, max_size=40))
def test_each_item_goes_to_the_tightest_compatible_bin(items):
    sizes, sources, clusters = map(list, zip(*items, strict=True)) if items else ([], [], [])
    placed = pack(sizes, sources, clusters, 10)
    bins = []
    for i in sorted(range(len(items)), key=lambda i: -sizes[i]):
        clash = lambda b: any(None is not items[i][k] == items[j][k] for j in b for k in (1, 2))
        room = lambda b: 10 - sum(sizes[j] for j in b)
        fits = [b for b in bins if room(b) >= sizes[i] and room(b) > 0 and not clash(b)]
        mine = next((b for b in bins if placed[b[0]] == placed[i]), None)
        if fits:
            assert mine in fits and room(mine) == min(map(room, fits))
            mine.append(i)
        else:
            assert mine is None
            bins.append([i])


def test_packed_documents_are_whole(make_docs):
    rng = random.Random(8)
    rows = [(i, rng.choice("xyz") * rng.choice([0, 3, 40, 99, 100, 101, 350])) for i in range(500)]
    docs = make_docs(rows).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 17)))
    packed = pack_documents(docs, 100, F.octet_length("text"), F.xxhash64("text"), group_rows=200).collect()
    texts, pieces, bins = dict(rows), defaultdict(list), defaultdict(list)
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in packed:
        pieces[r.doc_id].append((r.start, r["size"]))
        bins[r.bin].append(r)
    assert sorted(pieces) == sorted(texts)
    for i, own in pieces.items():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
        assert own[0][0] == 0 and sum(own[-1]) == len(texts[i])
    for own in bins.values():
        assert sum(r["size"] for r in own) <= 100 and sorted(r.position for r in own) == list(range(len(own)))
        for names in ([source[r.doc_id] for r in own], [texts[r.doc_id] for r in own]):
            known = [n for n in names if n is not None]
            assert len(known) == len(set(known))


def test_odd_rows(odd_docs, no_docs):
    packed = pack_texts(odd_docs).collect()
    assert len(packed) == odd_docs.count() + 200_000 // 16_384
    assert pack_texts(no_docs).count() == 0
