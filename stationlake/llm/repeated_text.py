"""Remove passages that occur more than once anywhere in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in the same document or another.  Such strings, one for each
place of the corpus, are compared as suffixes in blocks: a string's bucket is
the rarest-looking ``KEY`` bytes inside it, those with the smallest hash.
Equal strings have equal keys at equal distances, so they meet in one bucket,
and each bucket is sorted by itself.

Neighbouring strings mostly share their key, so a bucket gets a stretch of
text and not each string by itself.  Equal stretches are counted by their hash
before any text moves; only different stretches with the same key, around the
ends of a repeat, are taken apart into their strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import only_ids, row_keys, stored
from stationlake.llm.textbytes import binary_bytes, running_hash, slices, spread, stretch_hash, text_bytes

LENGTH = 400
KEY = 128
BLOCK = 16_384      # stretches that are sorted together, on average
HOT = 65_536        # stretches of one key from which Spark sorts their strings one by one


def stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of string starts (low to high) with one key: row, places, the key's place and hash, and the text's hash."""
    span, last = LENGTH - KEY + 1, len(data) - LENGTH
    ends = offsets[1:]
    if last < 0:
        return {k: np.zeros(0, np.int64) for k in ("row", "low", "high", "at", "key", "same")}
    sums, place = running_hash(data), np.arange(len(data) - KEY + 1)
    keys = stretch_hash(sums, place, place + KEY)
    least, width = keys, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:last + 1], least[span - width:span - width + last + 1])
    # strings that cross the end of a row don't exist
    row_lengths = np.diff(offsets)
    there = np.zeros(len(data), bool)
    there[spread(offsets[:-1], np.maximum(0, row_lengths - LENGTH + 1))] = True
    there = there[:last + 1]
    new = there.copy()
    new[1:] &= ~there[:-1] | (least[1:] != least[:-1]) | (keys[:last] == least[:-1])
    low = np.flatnonzero(new)
    stop = there.copy()
    stop[:-1] &= ~there[1:] | new[1:]
    high = np.flatnonzero(stop)
    windows = sliding_window_view(keys, span)
    at = np.concatenate([windows[low[i:i + 8192]].argmin(axis=1) for i in range(0, len(low), 8192)] or [np.zeros(0, np.int64)]) + low
    return {"row": np.searchsorted(ends, low, side="right"), "low": low, "high": high, "at": at, "key": keys[at], "same": stretch_hash(sums, low, high + LENGTH)}


def _list_stretches(batches):
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        s = stretches(data, offsets)
        start = offsets[s["row"]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(s["row"])), pa.array(s["low"] - start), pa.array((s["high"] - s["low"]).astype(np.int32)), pa.array((s["at"] - s["low"]).astype(np.int32)),
             pa.array(s["key"].astype(np.int64)), pa.array(s["same"].astype(np.int64))], ["doc", "low", "more", "at", "key", "same"])


def _strings(table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretch, place in it, and hash, of every string of a table of stretches with their ``bytes``."""
    raw = table.column("bytes")
    raw = raw.combine_chunks() if isinstance(raw, pa.ChunkedArray) else raw
    raw = raw.chunk(0) if isinstance(raw, pa.ChunkedArray) else raw
    data, offsets = binary_bytes(raw)
    count = table.column("more").to_numpy().astype(np.int64) + 1
    starts = spread(offsets[:-1], count)
    stretch = np.repeat(np.arange(len(count)), count)
    own = stretch_hash(running_hash(data), starts, starts + LENGTH)
    return stretch, starts - offsets[stretch], own


def _sort_block(table: pa.Table) -> pa.Table:
    """Runs of strings in the block's stretches that another stretch, or another place of the same, has too."""
    table = table.combine_chunks()
    stretch, place, own = _strings(table)
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    twin = np.zeros(len(own), bool)
    same = ranked[1:] == ranked[:-1]
    twin[order[1:][same]] = True
    twin[order[:-1][same]] = True
    begins, ends = twin.copy(), twin.copy()
    begins[1:] &= ~twin[:-1] | (stretch[1:] != stretch[:-1])
    ends[:-1] &= ~twin[1:] | (stretch[1:] != stretch[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    low = table.column("low").to_numpy()[stretch[first]] + place[first]
    return pa.table({"doc": table.column("doc").take(pa.array(stretch[first])), "low": pa.array(low), "high": pa.array(low + place[last] - place[first])})


def _cut_stretches(batches):
    """Cut the listed stretches out of their documents' bytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = batch.column("text")[i].as_py().encode()
            parts = batch.column("parts")[i].as_py()
            yield pa.RecordBatch.from_pylist([p | {"doc": batch.column("doc")[i].as_py(), "bytes": text[p["low"]:p["low"] + p["more"] + LENGTH]} for p in parts],
                                             schema=pa.schema([("doc", pa.int64()), ("low", pa.int64()), ("more", pa.int32()), ("key", pa.int64()), ("hot", pa.bool_()), ("bytes", pa.binary())]))


def _one_by_one(batches):
    for batch in batches:
        stretch, place, own = _strings(batch)
        yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(stretch)), pa.array(batch.column("low").to_numpy()[stretch] + place), pa.array(own.astype(np.int64))], ["doc", "low", "own"])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc, low, high): runs of places in bytes where a string starts that also starts elsewhere.

    ``docs`` has doc, not null and the same only on rows with equal text, and
    text.  Runs may touch or overlap.
    """
    listed = stored(docs.where(F.octet_length("text") >= LENGTH).mapInArrow(_list_stretches, "doc bigint, low bigint, more int, at int, key bigint, same bigint"), "text_stretches")
    met = listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    listed = stored(listed.join(met, "key"), "met_stretches")
    shape = ["key", "same", "more", "at"]
    kinds = stored(listed.groupBy(*shape).agg(F.count("*").alias("n"), F.min(F.struct("doc", "low")).alias("one")), "stretch_kinds")
    equal = listed.join(kinds.where("n > 1").select(*shape), shape).select("doc", "low", (F.col("low") + F.col("more")).alias("high"))

    # different stretches with one key: their strings are compared.  An equal
    # stretch takes part once, for the others' sake
    many = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    apart = kinds.join(many, "key").select("one.doc", F.struct("one.low", "more", "key", (F.col("kinds") > HOT).alias("hot")).alias("part"))
    parts = stored(apart.groupBy("doc").agg(F.collect_list("part").alias("parts")), "stretch_parts")
    texts = only_ids(docs, "doc", parts.select("doc")).join(parts, "doc").select("doc", "text", "parts")
    texts = stored(texts.mapInArrow(_cut_stretches, "doc bigint, low bigint, more int, key bigint, hot boolean, bytes binary"), "stretch_texts")
    blocks = max(1, texts.count() // BLOCK)
    cool = texts.where("not hot").withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    sorted_ = cool.groupBy("block").applyInArrow(_sort_block, "doc bigint, low bigint, high bigint")
    single = texts.where("hot").mapInArrow(_one_by_one, "doc bigint, low bigint, own bigint")
    twins = single.groupBy("own").agg(F.count("*").alias("n")).where("n > 1").select("own")
    single = single.join(twins, "own").select("doc", "low", F.col("low").alias("high"))
    return equal.unionByName(sorted_).unionByName(single)


def removed_spans(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal removed stretches (start, end) from runs of string starts."""
    spans: list[list[int]] = []
    for low, high in sorted(runs):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high + LENGTH)
        else:
            spans.append([low, high + LENGTH])
    return [(a, b) for a, b in spans]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, kept, spans) of the documents that lose something: the id, the bytes left, and what went.

    Null texts and texts shorter than ``LENGTH`` bytes lose nothing.  Every row
    is a document of its own, also where ids are null or repeated.
    """
    keyed = row_keys(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text", "doc")
    named = keyed.select("doc", "id")
    return named.join(_cut_rows(keyed).distinct(), "doc").select(F.col("id").cast("bigint").alias("doc"), "kept", "spans")


def _cut_rows(keyed: DataFrame) -> DataFrame:
    """(doc, kept, spans) of the rows that lose something; ``doc`` is their key."""
    rows = keyed.select("doc", "text").where("text is not null")
    runs = repeated_strings(rows).distinct().groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    runs = stored(runs, "repeated_runs")
    kind = pa.schema([("doc", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                text, spans = row["text"].encode(), removed_spans([(r["low"], r["high"]) for r in row["runs"]])
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                yield pa.RecordBatch.from_pylist([{"doc": row["doc"], "kept": kept, "spans": [{"start": a, "end": b} for a, b in spans]}], schema=kind)

    return only_ids(rows, "doc", runs.select("doc")).join(runs, "doc").select("doc", "text", "runs").mapInArrow(
        cut, "doc bigint, kept binary, spans array<struct<start:bigint,end:bigint>>")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses, with a checksum of what is left."""
    docs = row_keys(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), "doc_id", "text", "row_key")
    cut = _cut_rows(docs.select(F.col("row_key").alias("doc"), "text"))
    gone = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    cut = cut.select("doc", gone.alias("gone"), F.size("spans").cast("bigint").alias("n"), F.sha2("kept", 256).alias("left")).distinct()
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    whole = docs.select("doc_id", "row_key", F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    out = whole.join(cut, F.col("row_key") == F.col("doc"), "left")
    return out.select("doc_id", "n_bytes", F.coalesce("gone", F.lit(0)).cast("bigint").alias("n_removed"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_spans"), F.coalesce("left", "whole").alias("kept_sha256"))
