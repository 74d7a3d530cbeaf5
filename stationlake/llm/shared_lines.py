"""Removal of lines that several documents share, such as menus and notices.

Two Bloom filters find the candidates: one of the lines seen once, one of
those seen twice.  Only lines that pass the second are shuffled, to confirm
them by their whole digests and to find the document that keeps them.

Tasks send the places that their lines take in the first filter; a place that
two tasks took, or one task for two documents, belongs to the second.  What
the second filter lets through wrongly costs a shuffled row and changes no
result, so a corpus beyond ``FILTER_BITS`` only shuffles more lines.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

BITS_PER_LINE = 16
FILTER_BITS = 1 << 31   # 256 MB, held by the driver and by each Python worker at most
BLOCK_BITS = 1 << 16    # a line's places lie in one block, so that they fit two bytes each
PLACES = 3
PART_LINES = 1 << 20
NO_ID = (1 << 63) - 1   # rows without an id count as the last document

_SPACE = b" \t\n\x0b\x0c\r"


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """128 bits of a line without outer white space and with A-Z lower-cased; None if it is too short to count."""
    key = line.strip(_SPACE).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return blake2b(key, digest_size=16).digest()


def _line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """The distinct digests of each document's lines, joined to one binary."""
    def find(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                digests = (_digest(line, min_chars) for line in (text or b"").split(b"\n"))
                found.append(b"".join(dict.fromkeys(d for d in digests if d)))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("row"), pa.array(found, pa.binary())], ["doc", "row", "digests"])

    return docs.mapInArrow(find, "doc bigint, row bigint, digests binary")


def _places(digests: np.ndarray, blocks: int) -> np.ndarray:
    """The filter places of each digest (two 64-bit halves), as block * BLOCK_BITS + place."""
    inside = np.ascontiguousarray(digests[:, 1]).view(np.uint16).reshape(-1, 4)[:, :PLACES]
    return (digests[:, :1] % np.uint64(blocks)).astype(np.int64) * BLOCK_BITS + inside


def _seen_twice(digests: DataFrame, blocks: int) -> np.ndarray:
    """The second filter: one row of bits for each block."""
    def sightings(lines: np.ndarray):
        places = np.unique(_places(lines, blocks))
        block, first = np.unique(places // BLOCK_BITS, return_index=True)
        inside = np.split((places % BLOCK_BITS).astype(np.uint16), first[1:])
        return pa.RecordBatch.from_arrays([pa.array(block), pa.array([x.tobytes() for x in inside], pa.binary())], ["block", "places"])

    def send(parts: list):
        lines, times = np.unique(np.frombuffer(b"".join(parts), "V16"), return_counts=True)
        yield sightings(lines.view(np.uint64).reshape(-1, 2))
        if (times > 1).any():  # sent again, as another task would
            yield sightings(lines[times > 1].view(np.uint64).reshape(-1, 2))

    def first(batches):
        parts, size = [], 0
        for batch in batches:
            for found in batch.column("digests").to_pylist():
                if found:
                    parts.append(found)
                    size += len(found) // 16
                if size >= PART_LINES:
                    yield from send(parts)
                    parts, size = [], 0
        if parts:
            yield from send(parts)

    def second(batches):
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, found in zip(batch.column("block").to_pylist(), batch.column("places").to_pylist(), strict=True):
                if block not in once:
                    once[block], twice[block] = np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)
                places = np.frombuffer(found, np.uint16)
                twice[block][places] |= once[block][places]
                once[block][places] = True
        full = [b for b in twice if twice[b].any()]
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array([np.packbits(twice[b]).tobytes() for b in full], pa.binary())], ["block", "bits"])

    merged = digests.select("digests").mapInArrow(first, "block bigint, places binary").repartition("block").mapInArrow(second, "block bigint, bits binary")
    bits = np.zeros((blocks, BLOCK_BITS // 8), np.uint8)
    for row in merged.toLocalIterator():  # FILTER_BITS at most
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _suspects(digests: DataFrame, twice, blocks: int) -> DataFrame:
    """A row for each line of a document that may be in another one too."""
    def test(batches):
        for batch in batches:
            found = [x or b"" for x in batch.column("digests").to_pylist()]
            lines = np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)
            places = _places(lines, blocks)
            block, inside = places // BLOCK_BITS, places % BLOCK_BITS
            passed = (twice.value[block, inside >> 3] >> (7 - (inside & 7)).astype(np.uint8) & 1).all(axis=1)
            row = pa.array(np.repeat(np.arange(len(found)), [len(x) // 16 for x in found])[passed])
            kept = pa.array(lines[passed].view("V16").ravel().tolist(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(row), batch.column("row").take(row), kept], ["doc", "row", "line"])

    return digests.mapInArrow(test, "doc bigint, row bigint, line binary")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row (doc, n_lines, n_dropped, text) per document, without the lines that an earlier document holds.

    Lines are compared without the ASCII white space around them and with A-Z
    lower-cased.  One of at least ``min_chars`` characters that two documents
    hold stays only in the one with the smallest id, as often as it stands
    there.  A null or empty text is one empty line.  Rows that repeat an id are
    one document to the comparison, and so are all rows with a null id, which
    come after every other; each row is returned.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    # the row hash spreads rows with equal or null ids over the tasks of the last join
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    docs = docs.select("id", F.coalesce("id", F.lit(NO_ID)).alias("doc"), F.xxhash64("id", "text").alias("row"), "text")
    digests = stored(_line_digests(docs.select("doc", "row", "text"), min_chars), "line_digests")
    lines = digests.agg(F.sum(F.octet_length("digests") / 16)).first()[0] or 0
    blocks = max(1, min(int(lines) * BITS_PER_LINE, filter_bits) // BLOCK_BITS)
    twice = spark.sparkContext.broadcast(_seen_twice(digests, blocks))
    suspects = stored(_suspects(digests, twice, blocks), "suspected_lines")

    shared = suspects.groupBy("line").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last")).where("keeper < last")
    shared = stored(shared.select("line", "keeper"), "shared_lines")  # both sides of the join come fresh, so that Spark can split a frequent line
    dropped = suspects.join(shared, "line").where("doc > keeper").groupBy("doc", "row").agg(F.collect_set("line").alias("dropped"))

    def rewrite(batches):
        for batch in batches:
            totals, gone, texts = [], [], []
            for text, without in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("dropped").to_pylist(), strict=True):
                rows = (text or b"").split(b"\n")
                kept = rows
                if without:
                    without = set(without)
                    kept = [line for line in rows if _digest(line, min_chars) not in without]
                totals.append(len(rows))
                gone.append(len(rows) - len(kept))
                texts.append(b"\n".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc", "n_lines", "n_dropped", "text"])

    joined = docs.join(dropped, ["doc", "row"], "left").select("id", "text", "dropped")
    return joined.mapInArrow(rewrite, "doc bigint, n_lines bigint, n_dropped bigint, text string")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_shared_lines(docs).select(F.col("doc").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
