"""Ranked search of documents by the words of short items (BM25 in whole numbers).

An index of the items' words is built in blocks of documents.  Each block is
searched for every item.  Words that few of its documents hold are summed into
one list of accumulators first.  That list then takes part as one more bounded
list while documents are taken in order over the long lists: of these, those
that together can't lift a document into the results are only looked up for
the documents that the others have found, and only while those can still get
there.  The score to beat is carried from block to block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored
from stationlake.llm.textbytes import LOWER_BYTE_VALUES, running_hash, slices, stretch_hash, text_bytes

BLOCK_DOCS = 4096
ITEM_GROUP = 4096            # items searched in one pass over the documents
ITEM_GROUP_BYTES = 8 << 20   # of their text, so that the words sent to each task are bounded
SHORT_SHARE = 16             # lists of up to a 16th of a block's documents are short
FIRST_BLOCKS = 16            # one block in so many is searched first, for the scores to beat

# bytes of a word: digits, letters and everything outside ASCII
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, A-Z taken as a-z."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    word = _IS_WORD[data]
    after = np.concatenate(([True], ~word[:-1]))
    after[offsets[:-1][offsets[:-1] < len(data)]] = True
    before = np.concatenate((~word[1:], [True]))
    before[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(word & after), np.flatnonzero(word & before) + 1
    return np.searchsorted(offsets[1:], starts, side="right"), stretch_hash(running_hash(data, LOWER_BYTE_VALUES), starts, ends)


INDEX = "docs array<bigint>, lengths array<bigint>, terms array<int>, counts array<int>, places binary, times binary"


def _index(docs: DataFrame, vocabulary) -> DataFrame:
    """Blocks of documents with their lengths in words, and the places and
    occurrences of each word of the vocabulary, joined word by word."""
    def build(batches):
        parts, size = [], 0
        for batch in slices(batches, "text"):
            known = vocabulary.value
            row, words = _words(batch.column("text"))
            length = np.bincount(row, minlength=batch.num_rows)
            term = np.searchsorted(known, words).clip(max=max(0, len(known) - 1))
            hit = known[term] == words if len(known) else np.zeros(len(words), bool)
            pairs, times = np.unique(term[hit] * np.int64(1 << 32) + row[hit], return_counts=True)
            parts.append((batch.column("id"), length, pairs >> 32, (pairs & 0xFFFFFFFF) + size, times))
            size += batch.num_rows
            if size >= BLOCK_DOCS:
                yield block(parts)
                parts, size = [], 0
        if parts:
            yield block(parts)

    def block(parts):
        ids = pa.chunked_array([p[0] for p in parts]).combine_chunks()
        length, term, place, times = (np.concatenate([p[k] for p in parts]) for k in range(1, 5))
        order = np.argsort(term, kind="stable")
        terms, counts = np.unique(term, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([length], pa.list_(pa.int64())), pa.array([terms], pa.list_(pa.int32())),
             pa.array([counts], pa.list_(pa.int32())), pa.array([place[order].astype(np.int32).tobytes()]), pa.array([times[order].astype(np.int32).tobytes()])],
            ["docs", "lengths", "terms", "counts", "places", "times"])

    return docs.mapInArrow(build, INDEX)


class _Lists:
    """The scored lists of one block of documents."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_words: int):
        lengths = np.array(row["lengths"], np.int64)
        self.size = len(lengths)
        distinct, where = np.unique(lengths, return_inverse=True)
        damping = np.array([25 + 75 * int(n) * n_docs // max(1, n_words) for n in distinct], np.int64)[where]
        places, times = np.frombuffer(row["places"], np.int32), np.frombuffer(row["times"], np.int32).astype(np.int64)
        terms, counts = np.array(row["terms"], np.int64), np.array(row["counts"], np.int64)
        scores = np.repeat(weights[terms], counts) * ((1_000_000_000 * times) // (1000 * times + 8 * damping[places]))
        ends = np.cumsum(counts)
        self.lists = {t: (places[e - c:e], scores[e - c:e]) for t, c, e in zip(terms.tolist(), counts.tolist(), ends.tolist(), strict=True)}
        most = np.maximum.reduceat(scores, ends - counts) if len(terms) else scores
        self.most = dict(zip(terms.tolist(), most.tolist(), strict=True))

    def search(self, item: list[tuple[int, int]], beat: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that reach ``beat`` and the k-th best score of this block."""
        item = [(t, n) for t, n in item if t in self.lists]
        if sum(self.most[t] * n for t, n in item) < beat:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        short = [(t, n) for t, n in item if SHORT_SHARE * len(self.lists[t][0]) <= self.size]
        long = sorted(((self.most[t] * n, t, n) for t, n in item if SHORT_SHARE * len(self.lists[t][0]) > self.size), reverse=True)

        total = np.zeros(self.size, np.int64)
        for t, n in short:
            places, scores = self.lists[t]
            total[places] += n * scores
        beat = max(beat, self._kth(total, k))

        # the long lists at the end, which alone can't reach the score to beat, find no new documents
        rest = np.concatenate((np.cumsum([most for most, _, _ in long[::-1]], dtype=np.int64)[::-1], [0]))
        finding = next(i for i in range(len(long) + 1) if rest[i] < beat or i == len(long))
        for _, t, n in long[:finding]:
            places, scores = self.lists[t]
            total[places] += n * scores
        beat = max(beat, self._kth(total, k))
        open_docs = np.flatnonzero((total > 0) & (total + rest[finding] >= beat))
        sums = total[open_docs]
        for i, (_, t, n) in enumerate(long[finding:], finding + 1):
            places, scores = self.lists[t]
            at = np.searchsorted(places, open_docs).clip(max=len(places) - 1)
            sums = sums + np.where(places[at] == open_docs, n * scores[at], 0)
            if len(sums) > k:
                beat = max(beat, self._kth(sums, k))
            still = sums + rest[i] >= beat
            open_docs, sums = open_docs[still], sums[still]
        return open_docs, sums

    @staticmethod
    def _kth(scores: np.ndarray, k: int) -> int:
        return max(1, int(np.partition(scores, -k)[-k])) if len(scores) >= k else 1


def _search(blocks: DataFrame, items, weights, n_docs: int, n_words: int, k: int) -> DataFrame:
    """Each task's k best documents for every item."""
    def run(batches):
        asked, beats = items.value
        beats = dict(beats)
        best: dict[int, list] = {}
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                lists = _Lists(row, weights.value, n_docs, n_words)
                for number, item in asked.items():
                    places, scores = lists.search(item, beats.get(number, 1), k)
                    if len(places):
                        found = [(-s, row["docs"][p] is None, row["docs"][p] or 0) for p, s in zip(places.tolist(), scores.tolist(), strict=True)]
                        best[number] = found = sorted(best.get(number, []) + found)[:k]
                        if len(found) == k:
                            beats[number] = max(beats.get(number, 1), -found[-1][0])
        rows = [(number, None if none else doc, -score) for number, found in best.items() for score, none, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["number", "doc", "score"])

    return blocks.mapInArrow(run, "number bigint, doc bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _item_words(items: DataFrame) -> DataFrame:
    def count(batches):
        for batch in slices(batches, "text"):
            row, words = _words(batch.column("text"))
            order = np.lexsort((words, row))
            row, words = row[order], words[order]
            new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (words[1:] != words[:-1])))) if len(row) else row
            yield pa.RecordBatch.from_arrays(
                [batch.column("number").take(pa.array(row[new])), pa.array(words[new].view(np.int64)), pa.array(np.diff(np.append(new, len(row))))], ["number", "word", "times"])

    return items.select("number", "text").mapInArrow(count, "number bigint, word bigint, times bigint")


def _search_group(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k best documents for the items of one group, whose words are bounded in number."""
    spark = docs.sparkSession
    words = _item_words(items).collect()
    vocabulary = np.unique(np.array([w["word"] for w in words], np.int64).view(np.uint64))
    terms = np.searchsorted(vocabulary, np.array([w["word"] for w in words], np.int64).view(np.uint64)).tolist()
    asked: dict[int, list] = {}
    for word, term in zip(words, terms, strict=True):
        asked.setdefault(word["number"], []).append((term, word["times"]))
    index = stored(_index(docs, spark.sparkContext.broadcast(vocabulary)), "search_index")

    total = index.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + (n > 0).cast("bigint"))),
                      F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    n_docs, n_words = total[0] or 0, total[1] or 0
    held = np.zeros(len(vocabulary), np.int64)
    pairs = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts").alias("n"))
    for row in pairs.collect():  # one row for each word of the items at most
        held[row["terms"]] = row["n"]
    weights = spark.sparkContext.broadcast(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64))

    def search(blocks: DataFrame, beats: dict) -> DataFrame:
        return _search(blocks, spark.sparkContext.broadcast((asked, beats)), weights, n_docs, n_words, k)

    early = F.pmod(F.xxhash64("places", "lengths"), F.lit(FIRST_BLOCKS)) == 0
    first = stored(_ranked(search(index.where(early), {}), k), "search_first")
    beats = {r["number"]: r["score"] for r in first.where(F.col("rank") == k).collect()}  # one row for each item at most
    return first.drop("rank").unionByName(search(index.where(~early), beats))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, doc, score): each item's k best documents, best first.

    Words are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased; a word that an item repeats counts each time.  Rare words
    weigh more, and repeats in long documents less.  Only documents with a
    score above 0 are returned, equal scores by ascending id and null ids last.
    Every row is a document or an item of its own, also if it repeats an id.
    Null and empty texts hold no words, so they find nothing and aren't found.
    Items are searched in groups, each with one pass over the documents.
    """
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"), F.monotonically_increasing_id().alias("number"))
    items = stored(items, "search_items")
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    groups = max(1, -(-size[0] // ITEM_GROUP), -(-(size[1] or 0) // ITEM_GROUP_BYTES))
    found = None
    for group in range(groups):
        part = _search_group(docs, items.where(F.pmod(F.xxhash64("number"), F.lit(groups)) == group), k)
        found = part if found is None else found.unionByName(part)
    return _ranked(found, k).join(items.select("number", "item"), "number").select("item", "rank", "doc", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, as candidates for contamination."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = best_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
