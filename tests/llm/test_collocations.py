"""Collocations are compared with a plain count of all phrases in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from wrenchwork.llm.collocations import count_longer, mine_collocations, phrase_bitmap, word_places

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def collocations(rows, least, top=2000):
    counts, size = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * n[part]}
        scored = []
        for p in found.keys() - inside:
            score, k = min((10**6 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, size[lang], -score


def made_up(seed=1, texts=300):
    """Made-up texts over few words, so that phrases of all lengths repeat; some carry marks, line ends and accents."""
    draw = random.Random(seed)
    words = ["Red", "red", "été", "blue", "tin", "can", "of", "the", "x", "Über"]
    glue = [" "] * 12 + ["\t ", ", ", ". ", "\n", "\x0b", ";", " ! "]
    for i in range(texts):
        size = draw.choice([0, 1, 2, 3, 10, 40])
        yield i, "".join(draw.choice(words) + draw.choice(glue) for _ in range(size))


def check(docs, least, top=2000):
    got = sorted(tuple(r) for r in mine_collocations(docs, least=least, top=top).collect())
    expected = sorted(collocations([(r.text, r.lang) for r in docs.select("text", "lang").collect()], least, top))
    assert got == expected
    return got


def test_phrases_of_each_language(make_docs):
    rows = list(made_up())
    docs = make_docs(rows[:200]).unionByName(make_docs(rows[200:280], lang="de")).unionByName(make_docs(rows[280:], lang=None))
    assert {r[0] for r in check(docs, least=3)} == {"en", "de", "und"}


def test_only_the_first_ranks_stay(make_docs):
    assert len(check(make_docs(list(made_up())), least=3, top=7)) == 7


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    check(odd_docs, least=2)
    assert mine_collocations(no_docs).count() == 0


def test_a_crowded_bitmap_changes_no_count(make_docs, monkeypatch):
    from wrenchwork.llm import collocations as module

    monkeypatch.setattr(module, "BITMAP_BITS", 1 << 15)
    monkeypatch.setattr(module, "SLICE_PLACES", 7)
    check(make_docs(list(made_up(seed=2))), least=3)


def test_pieces_and_texts_are_not_joined(spark, make_docs):
    docs = make_docs([(1, "a b. c"), (2, "d"), (3, None), (4, "e\nf g")])
    everything = lambda codes: codes >= 0
    longer = count_longer(word_places(docs, everything))
    assert longer.count() == 2  # "a b" and "f g"
    assert not phrase_bitmap(spark.createDataFrame([], "code long"))(longer.toPandas()["left"].to_numpy().view("uint64")).any()
