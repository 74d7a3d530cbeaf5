"""The conversation trie against a plain version; the turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from stationlake.llm import conversation_trie
from stationlake.llm.conversation_trie import member_digests, prefix_trie

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth string, id string"


def _expected(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             tuple(c for c in convs if len(talks[c]) == len(node))) for node, convs in members.items()}


def _found(spark, rows, named=None) -> set[tuple]:
    turns = spark.createDataFrame([(*r, "clash", "clash") for r in rows], COLUMNS)
    nodes, ends = prefix_trie(turns, named)
    at = defaultdict(list)
    for r in ends.collect():
        at[r["conv_id"], r["depth"]].append(r["member"])
    hashed = {(r["conv_id"], r["depth"]): r["sha256"] for r in member_digests(ends).collect()}
    assert hashed == {k: sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in at.items()}
    return {(*r, tuple(sorted(at[r["conv_id"], r["depth"]]))) for r in nodes.collect()}


def test_shared_openings(spark):
    draw = random.Random(1)
    talks = {c: [(draw.choice(["user", "assistant"]), draw.choice("abc")) for _ in range(draw.randrange(7))] for c in range(-20, 150)}
    talks |= {c: [("user", "hello there")] * 3 for c in range(5000, 5100)}
    talks[300] = [("user", "é" * n) for n in range(70)]
    talks[301] = talks[300][:50] + [("user", "another way")]
    talks[302] = talks[300][:33]
    rows = [(c, t * 3 if t else None, role, text) for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    named = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id bigint")
    assert _found(spark, rows, named) == _expected(talks)


def test_a_long_conversation_is_numbered_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "STRETCH", 4)
    monkeypatch.setattr(conversation_trie, "MEMBER_STEP", 2)
    talks = {1: [("user", f"turn {n}") for n in range(30)], 2: [("user", f"turn {n}") for n in range(11)], 9: [("user", f"turn {n}") for n in range(11)], 4: [("user", f"turn {n}") for n in range(11)]}
    rows = [(c, 10 * t + c, role, text) for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    assert _found(spark, rows) == _expected(talks)


def test_null_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "x"), (1, 5, "user", "x"), (2, 0, "", ""), (2, 1, "user", "x"), (None, 0, "user", "x"), (3, 7, None, "")]
    assert _found(spark, rows) == _expected({1: [("", ""), ("user", "x"), ("user", "x")], 2: [("", ""), ("user", "x")], 3: [("", "")]})


def test_no_conversations(spark):
    assert _found(spark, []) == set()
