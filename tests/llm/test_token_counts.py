"""Token counts equal the tokenizer's own on whole texts, also where long texts are cut."""

from __future__ import annotations

import os
import random

import pytest

from wrenchwork.llm.token_counts import count_tokens, load_counter

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_count_like_whole_texts(make_docs, odd_docs, no_docs, name):
    path = os.path.join(FOLDER, name)
    with open(path, "rb") as file:
        count, _ = load_counter(file.read(), name.rpartition(".")[2])
    rng = random.Random(3)
    parts = ["Straße", "naïve", "  ", "\n", "x1", "!!", "word", "other", "<s>", "<|endoftext|>", "日本語", "été"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 900)))) for i in range(60)]
    for docs, texts in ((make_docs(rows), dict(rows)), (odd_docs, None)):
        for r in count_tokens(docs, path, limit=200).collect():
            if texts is not None:
                assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), count([texts[r.doc_id]])[0])
            elif r.doc_id in (1, 2):
                assert (r.n_bytes, r.n_tokens) == (0, 0)
            elif r.doc_id == 8:
                assert r.n_tokens == count(["long text " * 20_000])[0]
    assert count_tokens(no_docs, path).count() == 0
