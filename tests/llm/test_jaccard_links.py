"""Near-duplicate groups of many random near copies around the similarity limit, against all pairs."""

from __future__ import annotations

import random

import pytest

from stationlake.llm.jaccard_join import _shared_lists, near_duplicate_groups


def _texts(seed: int) -> list[str]:
    """Families of short texts that differ in a few words, some of which they share with other families."""
    draw = random.Random(seed)
    texts = []
    for family in range(12):
        base = [f"f{family}w{i}" for i in range(draw.choice([12, 30, 60]))]
        notice = [f"shared{i}" for i in range(draw.choice([0, 5, 25]))]
        for _ in range(35):
            words = base + notice
            for _ in range(draw.choice([0, 1, 1, 2, 3])):
                at = draw.randrange(len(words))
                words = words[:at] + draw.choice([[], [f"own{draw.random()}"], [f"f{family}x{draw.randrange(3)}"]]) + words[at + draw.choice([0, 1]):]
            texts.append(" ".join(words))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_no_link_is_lost(spark, seed):
    texts = _texts(seed)
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))})
    root = list(range(len(sets)))

    def top(a: int) -> int:
        while root[a] != a:
            a = root[a]
        return a

    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc"]: r["component"] for r in near_duplicate_groups(docs).collect()} == {i: top(i) for i in range(len(sets))}


def test_shingle_lists_move_once(spark):
    rows = [(1, 7), (2, 7), (3, 8), (3, 9), (1, 9), (2, 10)]
    shared = _shared_lists(spark.createDataFrame(rows, "doc bigint, shingle bigint"))
    assert sorted(map(tuple, shared.collect())) == [(1, 7), (1, 9), (2, 7), (3, 9)]
    assert shared._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
