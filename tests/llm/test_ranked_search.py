"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from stationlake.llm import ranked_search
from stationlake.llm.ranked_search import best_documents

DOC_COLUMNS = "doc_id bigint, text string, item string, number string, score string"


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _expected(docs: list, items: list, k: int) -> list[tuple]:
    held = [(doc, Counter(_words(text))) for doc, text in docs]
    n_docs, n_words = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, words in held:
            m = 25 + 75 * sum(words.values()) * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * words[w] // (1000 * words[w] + 8 * m)) for w in _words(text) if w in words)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def _found(spark, docs, items, k=3):
    table = spark.createDataFrame([(d, t, "clash", "clash", "clash") for d, t in docs], DOC_COLUMNS)
    return sorted((tuple(r) for r in best_documents(table, spark.createDataFrame(items, "item_id bigint, text string"), k).collect()), key=repr)


def test_odd_documents_and_items(spark):
    docs = [(1, "The river, the RIVER!"), (2, "the river the river"), (3, None), (4, ""), (5, "été-river"), (None, "the river the river"), (6, " .,- "),
            (7, "x1" * 100_000 + " river"), (8, "river " * 30_000), (9, "sea"), (9, "sea"), (10, "Sea\x00sea\x7fsea"), (11, "ÉTÉ"), (12, "the old sea")]
    items = [(1, "The river river"), (2, None), (3, "..."), (4, "été sea"), (5, "unknown"), (4, "Sea"), (None, "old")]
    assert _found(spark, docs, items) == _expected(docs, items, 3)


def test_skipping_loses_no_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_GROUP", 25)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    shares = [1 / (i + 1) for i in range(400)]
    docs = [(draw.randrange(10_000), " ".join(draw.choices(words, shares, k=draw.choice([3, 20, 200])))) for _ in range(3000)]
    items = [(i, " ".join(draw.choices(words, shares if i % 2 else None, k=draw.choice([1, 5, 40])))) for i in range(60)]
    assert _found(spark, docs, items, 10) == _expected(docs, items, 10)


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "river")]) == []
    assert _found(spark, [(1, "river")], []) == []
