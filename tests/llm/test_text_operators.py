"""Text operators against plain Python versions, on small rows that hold odd cases."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationlake.llm import domain_score, jaccard_join, language_id, license_scan, packing, private_data, repeated_text, source_mix

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, id string, doc string"


def _passage(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, n)) for n in draw.integers(2, 9, words))


def _texts() -> list[str | None]:
    long, other = _passage(1, 300), _passage(2, 300)
    changed = long.split()
    changed[100] = "changed"
    return [long, long, long.upper(), " ".join(changed), other, long[:900] + " " + other[:1100], other[50:], None, "", " \n\t ", "one two", "One  two", "a" * 5000,
            "é" * 700, "é" * 650, "of " * 400, "tab\tand\nline  \n\n end ", "<|endoftext|> is text", "  led by spaces", "nbsp   mixed  x", _passage(3, 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", i, "clash", "clash", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_share_a_component(docs, width, percent):
    sets = [_shingles(t, width) for t in _texts()]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc"]: (r["size"], r["component"]) for r in jaccard_join.near_duplicate_groups(docs, width=width, percent=percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(docs):
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 4, 7, 8, 9} <= ids and not {1, 2, 3} & ids


def test_repeated_passages_go(docs):
    texts = [(t or "").encode() for t in _texts()]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    cut = {r["doc"]: r for r in repeated_text.without_repeats(docs).collect()}
    for doc, text in enumerate(texts):
        left = bytearray(b"1" * len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                left[i:i + 400] = b"0" * 400
        spans = [(m.start(), m.end()) for m in re.finditer(b"0+", left)]
        assert [tuple(s) for s in (cut[doc]["spans"] if doc in cut else [])] == spans, doc
        if doc in cut:
            assert bytes(cut[doc]["kept"]) == bytes(b for b, k in zip(text, left, strict=True) if k == 49)


def test_passages_repeat_across_rows_without_an_id_of_their_own(spark):
    a, b, c, d = (_passage(seed, 90) for seed in (21, 22, 23, 24))
    rows = [(1, a), (1, b), (None, a + c), (None, d), (2, "x" + b), (3, c[:300]), (None, None), (4, c + d[:200]), (4, c + d[:200])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = Counter((r["doc"], bytes(r["kept"]).decode()) for r in repeated_text.without_repeats(table).collect())
    assert found == Counter([(1, ""), (1, ""), (None, ""), (2, "x"), (4, ""), (4, "")])


def test_a_crowded_key_is_sorted_by_spark(docs, monkeypatch):
    plain = {tuple(r) for r in repeated_text.without_repeats(docs).select("doc", "kept").collect()}
    monkeypatch.setattr(repeated_text, "HOT", 1)
    assert {tuple(r) for r in repeated_text.without_repeats(docs).select("doc", "kept").collect()} == plain


def test_packed_pieces_hold_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    packed = packing.packed(docs)
    pieces = packed.toPandas()
    sums = packing.checksums(packed).toPandas()
    for doc, text in enumerate(_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        parts = [ids[a:a + n].tobytes() for a, n in zip(own.start, own.length, strict=True)]
        assert [bytes(x) for x in own.ids] == parts
        assert sums[sums.doc_id == doc].sort_values("start").ids_crc32.tolist() == [zlib.crc32(x) for x in parts]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= packing.SEQUENCE
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()


def test_first_fit_takes_the_first_sequence_with_room():
    sequence, offset = packing.first_fit_decreasing(np.array([3, 7, 5, 2, 6]), 10)
    assert sequence.tolist() == [0, 0, 2, 1, 1] and offset.tolist() == [7, 0, 0, 6, 0]


def test_sources_meet_their_targets(spark):
    # three sources; the second is too small for its share and gives all it may
    rows = [(i, "w " * (1 + i % 7), s) for i, s in enumerate(["a"] * 500 + ["b"] * 20 + [None] * 300)]
    found = source_mix.mix_copies(spark.createDataFrame(rows, "doc_id int, text string, source string")).toPandas()
    assert len(found) == len(rows) and found.copies.between(0, 3).all()
    whole = found.assign(taken=found["size"] * found.copies).groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert abs(whole.taken - whole.target).max() <= 7
    assert (found.taken <= 3 * found["size"]).all()
    groups = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert abs(groups.taken - groups.target).max() <= 1
    assert groups.target.sum() == pytest.approx(found["size"].sum())
    small = groups.loc[groups.index.min()]
    assert small.target == 3 * groups.index.min() == small.taken


def test_sources_with_long_documents_meet_their_targets(spark, data_root):
    found = source_mix.source_mix(spark, str(data_root / "sf0.01")).toPandas()
    groups = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert abs(groups.taken - groups.target).max() <= 1
    assert (found.taken <= 3 * found["size"]).all()


def test_mix_repeats_whole_rows(docs):
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = Counter(r["doc_id"] for r in mixed.collect())
    copies = {r["id"]: r["copies"] for r in source_mix.mix_copies(docs).collect() if r["size"] and r["copies"]}
    assert counts == copies


def test_patterns_and_field_find_private_data(spark):
    # addresses, numbers and keys made up for this test
    texts = ["write to ann.b@mail.example.com, or 10.0.0.256 and 10.0.0.25.", "card 4111 1111 1111 1111 or 4111111111111112 now",
             "call +1 (212) 555-0123 today", 'with token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" here', None, "", "in 1999 version 2.0 came"]
    found = {r["id"]: r for r in private_data.private_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    base = [[(s["kind"], texts[i][s["start"]:s["end"]]) for s in found[i]["base"]] for i in range(len(texts))]
    assert base[0] == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.25")]
    assert base[1] == [("card", "4111 1111 1111 1111")] or base[1] == []
    assert base[2] == [("phone", "+1 (212) 555-0123")]
    assert [s["kind"] for s in found[3]["spans"]] == ["secret"]
    assert not any(found[i]["spans"] for i in (4, 5, 6))


def test_items_side_by_side_are_all_masked(spark):
    # numbers and addresses made up for this test
    lists = [["212-555-0123", "+1 (212) 555-0199"], ["anna12@server", "bob.34@mail1.example.com"], ["bob.34@mail1.example.com", "anna12@server", "carl.56@mail2.example.com", "dora78@server"]]
    rows = spark.createDataFrame([(i, "contact " + " ".join(items) + " today") for i, items in enumerate(lists)], "doc_id int, text string")
    for r in private_data.masked_documents(rows).collect():
        assert r["text"].startswith("contact [") and r["text"].endswith("] today")
        assert not re.search("[0-9@]", r["text"]), r["text"]


def test_random_field_labels_held_out_lines():
    model = private_data.train(private_data.labelled_lines())
    lines = private_data.labelled_lines(200, seed=11)
    labels = private_data.decode([[word for word, _ in line] for line in lines], model)
    right = [private_data.LABELS[x] == y for line, own in zip(lines, labels, strict=True) for (_, y), x in zip(line, own, strict=True)]
    assert np.mean(right) > 0.97


def test_languages_of_held_out_documents(spark, data_root):
    found = language_id.document_languages(spark, str(data_root / "sf0.01")).where("held_out")
    truth = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_texts_without_letters_have_no_language(docs):
    found = {r["id"]: r for r in language_id.predict_language(docs, {"xx": b"one two three", "yy": b"eins zwei drei"}).collect()}
    assert {found[i]["lang"] for i in (7, 8, 9)} == {"und"} and found[10]["lang"] == "xx"


def test_scores_part_good_documents_from_bad(spark, data_root):
    rows = domain_score.quality_scores(spark, str(data_root / "sf0.01"))
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    by = rows.join(labels, "doc_id").toPandas().groupby("quality").score.median()
    assert by[1] > by[0]


def test_random_labels_do_not_show_in_the_scores(spark, data_root):
    texts = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    labelled = texts.where("crc32(cast(text AS binary)) % 4 = 0").select("doc_id")
    found = domain_score.loss_differences(texts, labelled).toPandas()
    wanted = found.id.isin({r["doc_id"] for r in labelled.collect()})
    ranks = found.score.rank()
    auc = (ranks[wanted].sum() - wanted.sum() * (wanted.sum() + 1) / 2) / (wanted.sum() * (~wanted).sum())
    assert 0.4 < auc < 0.6


@pytest.mark.parametrize("common", [(1 << 13, 1 << 10), (40, 8), (3, 0)])
def test_every_word_and_pair_counts(docs, monkeypatch, common):
    monkeypatch.setattr(domain_score, "COMMON", common[0])
    monkeypatch.setattr(domain_score, "PAIRED", common[1])
    wanted = {0, 4, 15, 20}
    texts = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in _texts()]
    pairs = [list(zip([None, *words], words, strict=False)) for words in texts]
    half = {r["doc_id"]: r["half"] for r in docs.select("doc_id", domain_score.text_half(docs.text).alias("half")).collect()}
    assert {half[i] for i in wanted} == {0, 1}
    counts = {}
    for h in (0, 1):
        for model, rows in enumerate((wanted, range(len(texts)))):
            rows = [i for i in rows if half[i] == h]
            counts[h, model] = Counter(w for i in rows for w in [*texts[i], *([None] if texts[i] else [])]), Counter(p for i in rows for p in pairs[i])
    total = {k: sum(c[1].values()) for k, c in counts.items()}
    kinds = len(set().union(*texts))

    def loss(h: int, model: int, before: str | None, word: str) -> float:
        (single, double), scale = counts[h, model], total[h, 0] / total[h, model]
        chance = (single[word] * scale + 1) / (total[h, 0] + kinds)
        return -np.log((double[before, word] * scale + domain_score.SMOOTHING * chance) / (single[before] * scale + domain_score.SMOOTHING))

    ids = docs.where(docs.doc_id.isin(wanted)).select("doc_id")
    found = {r["id"]: r for r in domain_score.loss_differences(docs, ids).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(pairs):
        assert found[i]["words"] == len(own)
        assert found[i]["score"] == pytest.approx(np.mean([loss(1 - half[i], 1, *p) - loss(1 - half[i], 0, *p) for p in own]) if own else 0, abs=1e-7), i


def test_nearest_licence_file_counts(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print(1)"), ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
             ("a/y.py", None), ("z.py", "no notice"), ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3."), (None, "x"), ("a/y.py", None)]
    found = {r["path"]: (r["license"], r["found_in"]) for r in license_scan.licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("Apache-2.0", "a/b/COPYING.txt"), "a/b/COPYING.txt": ("Apache-2.0", "a/b/COPYING.txt"),
                     "a/y.py": ("MIT", "a/LICENSE"), "z.py": (None, None), "a/b/own.py": ("GPL-3.0", "a/b/own.py"), None: (None, None)}


def test_usual_headers_and_licence_files_are_told_apart(spark):
    def full(name: str) -> str:
        return "Copyright (c) 2020 A. Writer\n\n" + (license_scan.TEXTS / f"{name}.txt").read_text()

    def header(version: int) -> str:
        lines = ["This file is part of Example.", "", "Example is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
                 f"the Free Software Foundation, either version {version} of the License, or", "(at your option) any later version."]
        return "\n".join(f"# {x}" for x in lines) + "\nimport os\nprint(os.name)\n"

    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    files = {f"{name}/LICENSE": (full(name), name) for name in names}
    files |= {f"{name}/src/main.c": ("int main;", name) for name in names}
    files |= {"gpl2.py": (header(2), "GPL-2.0"), "gpl3.py": (header(3), "GPL-3.0"), "tag.c": ("/* SPDX-License-Identifier: MIT */\nint x;", "MIT"),
              "both.rs": ("// SPDX-License-Identifier: GPL-2.0-or-later OR MIT\n", "GPL-2.0 OR MIT"), "c/head.c": ("/*\n * " + full("MIT").replace("\n", "\n * ") + "*/\nint y;", "MIT"),
              "talk.txt": ("We talked about which license to take for the work of the group, and the people of the town said that it is up to them.", None)}
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r["path"]: r["license"] for r in license_scan.licenses(rows).collect()} == {path: name for path, (_, name) in files.items()}


def test_empty_tables_give_no_rows(empty):
    assert jaccard_join.near_duplicate_groups(empty).count() == 0
    assert repeated_text.without_repeats(empty).count() == 0
    assert packing.packed(empty).count() == 0
    assert source_mix.mixed_documents(empty).count() == 0
    assert private_data.masked_documents(empty).count() == 0
    assert language_id.language_known(empty, empty).count() == 0
    assert domain_score.loss_differences(empty, empty.select("doc_id")).count() == 0
    assert license_scan.licenses(empty.selectExpr("source as path", "text")).count() == 0


def test_repeated_rows_and_null_ids_are_kept(spark):
    text = _passage(5, 80)
    rows = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, None), (2, text, "b")], "doc_id bigint, text string, source string")
    assert sorted(map(str, (r["component"] for r in jaccard_join.near_duplicate_groups(rows).collect()))) == ["1", "1", "1", "None"]
    assert packing.packed(rows).count() == 4
    assert source_mix.mix_copies(rows).count() == 4
    assert private_data.masked_documents(rows).count() == 4
    assert domain_score.loss_differences(rows, rows.select("doc_id")).count() == 4
    assert hashlib.sha256(text.encode()).hexdigest() in {hashlib.sha256(r["text"].encode()).hexdigest() for r in private_data.masked_documents(rows).collect()}


def test_many_languages_share_the_sample_text(spark, monkeypatch):
    rows = [(f"{lang}{i} {_passage(i, 40)}", f"{lang}") for lang in ("x", "y", "z") for i in range(5)]
    monkeypatch.setattr(language_id, "ALL_BYTES", 900)
    samples = language_id.language_samples(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    assert {lang: len(text) for lang, text in samples.items()} == {"x": 300, "y": 300, "z": 300}
