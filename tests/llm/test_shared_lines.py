"""Lines shared between documents, against a plain version."""

from __future__ import annotations

import random
import re

from stationlake.llm.shared_lines import drop_shared_lines

COLUMNS = "doc_id bigint, text string, doc string, row string, line string"


def _expected(rows: list[tuple[int | None, str | None]], min_chars: int) -> list[tuple]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    order = float("inf")
    holders: dict[str, set] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(order if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or min(holders[key(x)]) == (order if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def _rows(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, "clash", "clash", "clash") for d, t in rows], COLUMNS)
    return sorted((tuple(r) for r in drop_shared_lines(docs, **options).collect()), key=repr)


def test_lines_stay_in_the_first_document_that_holds_them(spark):
    notice = "All rights reserved."
    rows = [(3, f"{notice}\nthird\n{notice}"), (2, f"  {notice.upper()}\t\nsecond text of its own"), (5, f"a\n\n{notice}\r\nshort one\n"), (7, "short one\na"),
            (8, None), (9, ""), (10, "\n\n"), (11, "éééééééééé"), (12, "Éééééééééé\néééééééééé"), (13, "ééééé ééé\nééééé ééé"), (14, "ééééé ééé"),
            (None, notice), (None, "only where no id is"), (None, "only where no id is"), (20, "twice the same row"), (20, "twice the same row"), (20, "twice the same row\nmore"),
            (21, "x" * 300_000 + "\n" + notice), (22, "x" * 300_000), (-4, "second text of its own")]
    assert _rows(spark, rows) == _expected(rows, 10)


def test_many_lines_whatever_the_size_of_the_filters(spark):
    draw = random.Random(5)
    common = [f"common line {i}" for i in range(300)]
    rows = [(i, "\n".join(draw.choice(common) if draw.random() < 0.3 else f"own line {draw.random()}" for _ in range(draw.randrange(40)))) for i in range(400)]
    wanted = _expected(rows, 10)
    assert _rows(spark, rows) == wanted
    assert _rows(spark, rows, filter_bits=1) == wanted


def test_no_documents(spark):
    assert _rows(spark, []) == []
