"""Texts of unusual form end in seconds, with the same result as the plain patterns."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stationlake.llm.packing import WordTokenizer, pack
from stationlake.llm.private_data import KINDS, PATTERNS, _valid, find_spans, labelled_lines, pattern_spans, train


def test_patterns_match_as_written():
    draw = random.Random(2)
    for _ in range(30_000):
        text = "".join(draw.choices("a7@.-+ 1(é", [4, 3, 3, 4, 1, 1, 1, 2, 1, 1], k=draw.randrange(30)))
        plain = [(kind, m.start(), m.end()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text) if _valid(kind, m[0])]
        assert pattern_spans(text) == plain, text


@pytest.fixture(scope="module")
def field():
    return train(labelled_lines(60), steps=5)


@pytest.mark.parametrize(("text", "base"), [
    ("1" * 5000 + ".1.1.1", []), ("0" * 5000 + "1.1.1.255", [("ip", 0, 5009)]), ("a" * 1_000_000 + " x@y.example.com", [("email", 1_000_001, 1_000_016)]),
    ("7" * 1_000_000, []), ("a" * 1_000_000 + "@", []), ("1.1.1.1 " * 20_000, [("ip", 8 * i, 8 * i + 7) for i in range(20_000)])],
    ids=["long number in an address", "leading zeros", "letters before an at sign", "a million digits", "no host", "many addresses"])
def test_long_runs_take_seconds(field, text, base):
    began = time.time()
    [(found, _)] = find_spans([text], field)
    assert found == base
    assert time.time() - began < 20


def test_long_white_space_is_tokenized():
    folder = os.environ["TOKENIZER_DIR"]
    words, whole = WordTokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken")), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in [" " * 20_000, "a" + " " * 20_000 + "b", "a" + "\n" * 20_000 + "b c", " 　\xa0" * 5000 + "x", "a \x1c" + "\t" * 12_000 + "7", "x" + " " * 20_000 + "\né"]:
        ids, _ = words(pa.array([text]))
        assert ids[:-1].tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:9])
    began = time.time()
    ids, lengths = words(pa.array([" " * 2_000_000 + "end", "after"]))
    assert lengths.sum() == len(ids)
    assert time.time() - began < 30


def test_pieces_without_an_id_go_to_many_groups(spark):
    pieces = spark.createDataFrame([(None, 0, int(n), bytes([n])) for n in np.arange(1, 200)], "doc bigint, start bigint, length bigint, ids binary")
    groups = {r["sequence_id"] >> 32 for r in pack(pieces, 40_000).collect()}
    assert len(groups) > 5
