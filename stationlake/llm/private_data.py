"""Find and mask personal data in documents.

Fixed patterns find well-formed e-mail addresses, IP addresses, payment card
and phone numbers.  A linear-chain conditional random field over the shapes of
words adds what they miss: numbers written in other ways, and secrets such as
access tokens.  It is trained on a small labelled table of lines that this
module makes up, and decodes all of a batch's word runs together with Viterbi
in numpy.  Words far from any digit or at sign are never personal data here,
so only runs around such words are decoded.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
ADDED = "secret"
LABELS = ["other", *KINDS, ADDED]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# an address begins where its digits do, so a long number is read once and not from each of its digits
_COMPILED = {kind: re.compile(("(?<![0-9])" if kind == "ip" else "") + pattern) for kind, pattern in PATTERNS.items()}
_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
NEAR = 2        # words on either side of a telling one that its run takes in
LONGEST = 64    # words of a run that are decoded in one chain
FEATURES = 1 << 12
EDGES = "\"'`.,;:!?()[]{}<>*#$%&|="
_BETWEEN = EDGES + " \t\r\n/"  # what can stand between two items


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 8 <= len(digits) <= 15


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of the e-mail pattern, found from each at sign to both sides, which takes linear time."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_NAME))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    return found


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the well-formed items, by kind and then by place."""
    if not _TELLING.search(text):
        return []
    rest = [(kind, m.start(), m.end()) for kind in KINDS[1:] for m in _COMPILED[kind].finditer(text) if _valid(kind, m[0])]
    return [("email", start, end) for start, end in _emails(text)] + rest


# --- the random field ------------------------------------------------------------


def shape(word: str) -> str:
    """A word with letters as a or A, digits as 0 and long repeats shortened."""
    kinds = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "0", word[:80]))
    return re.sub(r"(.)\1{3,}", r"\1\1\1+", kinds)


def word_features(words: list[str], i: int) -> list[int]:
    """Hashed features of one word among its neighbours."""
    def near(k: int) -> str:
        return words[k] if 0 <= k < len(words) else ""

    word = words[i].strip(EDGES)
    digits = sum(c.isdigit() for c in word)
    mixed = len(word) >= 16 and digits > 2 and bool(re.fullmatch("[0-9A-Za-z_-]+", word)) and digits < len(word)
    named = [f"w {shape(word)}", f"b {shape(near(i - 1))}", f"a {shape(near(i + 1))}", f"n {near(i - 1).strip(EDGES).lower()}",
             f"p {near(i - 2).strip(EDGES).lower()}", f"d {min(digits, 20)}", f"m {mixed}", f"@ {'@' in word}", f". {word.count('.')}"]
    return [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=4).digest(), "little") % FEATURES for x in named]


def labelled_lines(lines: int = 600, seed: int = 7) -> list[list[tuple[str, str]]]:
    """The training table: made-up lines as (word, label), all numbers drawn at random."""
    draw = np.random.default_rng(seed)

    def digits(n: int) -> str:
        return "".join(map(str, draw.integers(0, 10, n)))

    def letters(n: int) -> str:
        return "".join(chr(97 + c) for c in draw.integers(0, 26, n))

    def hexed(n: int) -> str:
        return "".join("0123456789abcdef"[c] for c in draw.integers(0, 16, n))

    def item() -> tuple[str, str]:
        d, a, h = digits, letters, hexed
        forms = [
            ("email", f"{a(6)}.{d(2)}@{a(5)}{d(1)}.example.com"), ("email", f"{a(5)}{d(2)}@{a(6)}"), ("ip", ".".join(str(x) for x in draw.integers(1, 255, 4))),
            ("card", d(16)), ("card", f"{d(4)} {d(4)} {d(4)} {d(4)}"), ("card", f"{d(4)}-{d(4)}-{d(4)}-{d(4)}"),
            ("phone", f"+{d(1)} ({d(3)}) 555-{d(4)}"), ("phone", f"({d(3)}) {d(3)}-{d(4)}"), ("phone", f"{d(3)}-{d(3)}-{d(4)}"),
            ("secret", f'token = "{h(40)}"'), ("secret", f'key = "{h(32)}"'), ("secret", f"secret: {h(40)}"), ("secret", f"password={h(18)}"),
            ("secret", f"passwd={a(4)}{d(6)}"), ("secret", f"{a(4).upper()}{d(1)}{a(3).upper()}{d(2)}{a(6).upper()}{d(1)}{a(3).upper()}"),
            ("other", f"version {d(1)}.{d(1)}."), ("other", f"in 19{d(2)},"), ("other", f"{d(2)} {a(5)}"), ("other", f"{d(1)},{d(3)},{d(3)}"),
            ("other", f"20{d(2)}-0{d(1)}-1{d(1)}"), ("other", f"{d(1)}.{d(2)}"), ("other", f"CC BY-NC {d(1)}.0."), ("other", f"{a(3)}{d(1)}"), ("other", f"{d(3)}%"), ("other", f"{d(2)}:{d(2)}"),
        ]
        return forms[draw.integers(len(forms))]

    table = []
    for _ in range(lines):
        line = [(letters(draw.integers(2, 9)), "other") for _ in range(draw.integers(0, 4))]
        kind, text = item()
        for word in text.split():
            # what introduces a secret isn't part of it
            line.append((word, kind if kind != ADDED or sum(c.isdigit() for c in word) > 2 else "other"))
        table.append(line + [(letters(draw.integers(2, 9)), "other") for _ in range(draw.integers(0, 4))])
    return table


def _padded(runs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Features (run, word, feature) and lengths; cells past a run's end point at an extra, empty feature."""
    lengths = np.array([len(r) for r in runs])
    cells = np.full((len(runs), lengths.max(), 9), FEATURES)
    for k, words in enumerate(runs):
        cells[k, :len(words)] = [word_features(words, i) for i in range(len(words))]
    return cells, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(table: Iterable[list[tuple[str, str]]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Word weights (feature, label) and transitions (label, label) of the most likely field, by Adam."""
    table = [line[:LONGEST] for line in table if line]
    cells, lengths = _padded([[word for word, _ in line] for line in table])
    runs, longest = cells.shape[:2]
    inside = np.arange(longest) < lengths[:, None]
    gold = np.zeros((runs, longest), np.int64)
    for k, line in enumerate(table):
        gold[k, :len(line)] = [LABELS.index(label) for _, label in line]
    one = np.eye(len(LABELS))[gold] * inside[..., None]
    pairs = np.einsum("nti,ntj->ij", one[:, :-1], one[:, 1:])
    weights = [np.zeros((FEATURES + 1, len(LABELS))), np.zeros((len(LABELS), len(LABELS)))]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        scores = weights[0][cells].sum(axis=2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            moved = _log_sum(ahead[:, t - 1, :, None] + weights[1], 1) + scores[:, t]
            ahead[:, t] = np.where(inside[:, t, None], moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = _log_sum(weights[1] + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(inside[:, t + 1, None], moved, 0.0)
        total = _log_sum(ahead[:, -1], 1)
        likely = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
        both = np.exp(ahead[:, :-1, :, None] + weights[1] + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]) * inside[:, 1:, None, None]
        slope = np.zeros_like(weights[0])
        np.add.at(slope, cells, (likely - one)[:, :, None, :])
        slope[-1] = 0
        for w, m, s, g in zip(weights, means, squares, (slope / runs, (both.sum(axis=(0, 1)) - pairs) / runs), strict=True):
            g = g + decay * w
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return weights[0], weights[1]


def decode(runs: list[list[str]], model: tuple[np.ndarray, np.ndarray]) -> list[list[int]]:
    """Most likely labels of every run, all runs together word by word."""
    if not runs:
        return []
    cells, lengths = _padded(runs)
    scores = model[0][cells].sum(axis=2)
    best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
    for t in range(1, scores.shape[1]):
        moved = best[:, :, None] + model[1]
        live = (t < lengths)[:, None]
        came[:, t] = np.where(live, moved.argmax(axis=1), np.arange(len(LABELS)))
        best = np.where(live, moved.max(axis=1) + scores[:, t], best)
    label = best.argmax(axis=1)
    found = np.zeros(lengths.shape + (scores.shape[1],), np.int64)
    for t in range(scores.shape[1] - 1, -1, -1):
        found[:, t] = label
        label = came[np.arange(len(label)), t, label]
    return [labels[:n].tolist() for labels, n in zip(found, lengths, strict=True)]


def _runs(text: str) -> list[list[re.Match]]:
    """Words around telling ones, in runs of at most ``LONGEST``."""
    if not _TELLING.search(text):
        return []
    words = list(_WORD.finditer(text))
    wanted = sorted({k for i, m in enumerate(words) if _TELLING.search(m[0]) for k in range(max(0, i - NEAR), min(len(words), i + NEAR + 1))})
    runs: list[list[re.Match]] = []
    for before, i in zip([None, *wanted], wanted, strict=False):
        if before != i - 1 or before is None or len(runs[-1]) == LONGEST:
            runs.append([])
        runs[-1].append(words[i])
    return runs


def _left_over(span: tuple[str, int, int], text: str, inside: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """The span without the known places in it; of a cut span, only parts with a digit or at sign stay."""
    kind, start, end = span
    if not inside:
        return [span]
    parts = []
    for a, b in [*inside, (end, end)]:
        part = text[start:max(start, a)]
        if _TELLING.search(part):
            parts.append((kind, start + len(part) - len(part.lstrip(_BETWEEN.replace("(", ""))), start + len(part.rstrip(_BETWEEN))))
        start = max(start, b)
    return parts


def _added_spans(runs: list[list[re.Match]], labels: list[list[int]], known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """What the field found beside the known spans; neighbouring words of a kind are one span."""
    spans: list[tuple[str, int, int]] = []
    for run, own in zip(runs, labels, strict=True):
        before = 0
        for m, label in zip(run, own, strict=True):
            start = m.start() + len(m[0]) - len(m[0].lstrip(EDGES.replace("(", "")))
            end = m.end() - (len(m[0]) - len(m[0].rstrip(EDGES)))
            if label and start < end:
                if label == before:
                    spans[-1] = (LABELS[label], spans[-1][1], end)
                else:
                    spans.append((LABELS[label], start, end))
                before = label
            else:
                before = 0
    taken, places, first = [], sorted((a, b) for _, a, b in known), 0
    for span in spans:  # both lists are in order of place
        while first < len(places) and places[first][1] <= span[1]:
            first += 1
        inside = [p for p in itertools.takewhile(lambda p: p[0] < span[2], itertools.islice(places, first, None)) if p[1] > span[1]]
        taken += _left_over(span, runs[0][0].string, inside)
    return sorted(taken, key=lambda s: (LABELS.index(s[0]), s[1]))


def find_spans(texts: list[str], model: tuple[np.ndarray, np.ndarray]) -> list[tuple[list, list]]:
    """Pattern spans and added spans of each text."""
    base, runs = [pattern_spans(t) for t in texts], [_runs(t) for t in texts]
    labels = iter(decode([[m[0] for m in run] for own in runs for run in own], model))
    return [(known, _added_spans(own, [next(labels) for _ in own], known)) for known, own in zip(base, runs, strict=True)]


BATCH = 256  # texts whose runs are decoded together


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) of every row: arrays of (kind, start, end) in code points, end exclusive.

    ``base`` has what the patterns find, ``spans`` those and the added ones,
    by kind and then by place.  A null text has none; repeated rows and null
    ids are kept as they are.
    """
    return _tagged(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")))


_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _tagged(rows: DataFrame) -> DataFrame:
    model = rows.sparkSession.sparkContext.broadcast(train(labelled_lines()))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def tag(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                found = find_spans([t or "" for t in batch.column("text").to_pylist()], model.value)
                both = [sorted(a + b, key=lambda s: (LABELS.index(s[0]), s[1])) for a, b in found]
                columns = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows] for rows in ([a for a, _ in found], both)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, kind) for c in columns)], ["id", "base", "spans"])

    return rows.mapInArrow(tag, f"id bigint, base {_SPANS}, spans {_SPANS}")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = private_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def masked_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets.

    All rows and columns are kept; a null text stays null.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_lines()))

    def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if end <= done:
                continue
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = end
        return "".join([*parts, text[done:]])

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                texts = batch.column(text_col).to_pylist()
                found = find_spans([t or "" for t in texts], model.value)
                clean = pa.array([t and mask(t, a + b) for t, (a, b) in zip(texts, found, strict=True)], pa.string())
                place = batch.schema.get_field_index(text_col)
                yield batch.set_column(place, text_col, clean)

    return docs.mapInArrow(run, docs.schema)
