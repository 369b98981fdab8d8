"""Shards: near-equal bytes, gapless slots, equal texts together, every row placed once."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from wrenchwork.llm.sharding import shard_documents


def test_shards_balance_bytes_and_number_rows(make_docs):
    rng = random.Random(5)
    rows = [(i, "w" * rng.randint(0, 400) + str(i)) for i in range(3000)] + [(5000 + i, "copied text") for i in range(1500)]
    placed = shard_documents(make_docs(rows), shards=6).collect()
    sizes, slots, texts = Counter(), defaultdict(list), dict(rows)
    for r in placed:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id].encode()))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in placed) == sorted(texts)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 405
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 6
    assert len({r.shard for r in placed if r.doc_id >= 5000}) <= 2


def test_odd_rows_are_all_placed(odd_docs, no_docs):
    placed = shard_documents(odd_docs, shards=3).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in placed)[:3] == [(0, 20), (1, 1), (2, 1)]
    assert len(placed) == odd_docs.count()
    assert shard_documents(no_docs, shards=3).count() == 0
