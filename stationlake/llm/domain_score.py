"""Score documents by how much more likely a target model finds them than a background model.

Two word bigram models, one of the wanted kind of text and one of the whole
corpus, share one vocabulary and one smoothing, and the corpus's counts are
scaled to the target's size, so a difference between them comes from the text
alone.  A document's score is the mean over its words of the background's loss
minus the target's: above 0, it reads like the target.

Documents are halved by a hash of their text, and each half is scored by models
that counted only the other.  So no document's own words, nor those of its
copies, speak for it, and the score also means something for wanted documents.

Every word and every word pair of the corpus has counts of its own.  Pairs of
two very common words are counted in a small table that all tasks get.  All
other places of the text are dealt out by word (those of common words by pair),
so that each group holds all it needs to count its pairs and weigh them, and
sends back only sums for each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import stored
from stationlake.llm.textbytes import lowered_words, mix, slices

COMMON = 1 << 13            # words whose places are dealt out by pair, as one group can't hold them
PAIRED = 1 << 10            # the most common of them, whose pairs all tasks get
GROUP_WORDS = 1 << 21       # words of the text that are weighed together, on average
SLICE_BYTES = 8 << 20       # of text that one task deals out at a time
SMOOTHING = 50.0            # words' worth of the single-word model mixed into each context
SENT_IDS = 1_000_000        # wanted ids that are sent to all tasks; more are joined
UNIT = 2.0 ** 30            # sums are whole numbers of 1 / UNIT, so their order doesn't matter

# occurrences in all documents and in wanted ones, for each half
SUMS = ["every_0", "every_1", "target_0", "target_1"]
_COUNTS = "key bigint, " + ", ".join(f"{name} bigint" for name in SUMS)


def _by_half(place: np.ndarray, half: np.ndarray, wanted: np.ndarray, places: int) -> np.ndarray:
    """Occurrences of each place as (every or target, half, place)."""
    cell = half * places + place
    return np.stack([np.bincount(cell, weights=w, minlength=2 * places).reshape(2, places) for w in (None, wanted)])


def _summed(key: np.ndarray, half: np.ndarray, wanted: np.ndarray) -> pa.RecordBatch:
    names, place = np.unique(key, return_inverse=True)
    sums = _by_half(place, half, wanted, len(names)).reshape(4, len(names))
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), *(pa.array(x.astype(np.int64)) for x in sums)], ["key", *SUMS])


def _counted(docs: DataFrame, keys) -> DataFrame:
    """How often each key occurs in all documents and in wanted ones of each half.

    ``keys`` turns a text column into rows and keys.  Each task sums its own
    before anything is shuffled.
    """
    def count(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            row, found = keys(batch.column("text"))
            yield _summed(found, *(batch.column(c).to_numpy(zero_copy_only=False)[row].astype(np.int64) for c in ("half", "wanted")))

    return docs.mapInArrow(count, _COUNTS).groupBy("key").agg(*[F.sum(c).alias(c) for c in SUMS])


def text_half(text: Column) -> Column:
    """0 or 1, the same for equal texts."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _marked(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """The documents with ``wanted``, whether their id is among the target's, and their ``half``."""
    ids = target_ids.select(F.col(target_ids.columns[0]).cast("bigint").alias("_id")).where("_id is not null").distinct().withColumn("_wanted", F.lit(True))
    few = ids.count() <= SENT_IDS
    marked = docs.join(F.broadcast(ids) if few else ids, F.col("id") == F.col("_id"), "left").select(
        "id", "text", F.coalesce("_wanted", F.lit(False)).alias("wanted"), text_half(F.col("text")).alias("half"))
    return marked if few else stored(marked, "marked_documents")


def _places(words: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Place of each word in the ordered ``among``, or -1."""
    if not len(among):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(among, words), len(among) - 1)
    return np.where(among[at] == words, at, -1)


def _neighbours(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word is its row's first, and whether another follows it there."""
    first = np.ones(len(row), bool)
    first[1:] = row[1:] != row[:-1]
    return first, ~np.append(first[1:], True)[:len(row)]


class _Weights:
    """What both models make of counts.  ``totals`` has the words of (every or target, half), ``kinds`` the distinct words.

    Each method takes the half that was counted, for each place, and (every, target) counts there.
    """

    def __init__(self, totals: np.ndarray, kinds: int):
        self.scale, self.floor = totals[1] / np.maximum(totals[0], 1), SMOOTHING / (totals[1] + kinds)

    def pair(self, half: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Gain of a word after another, from the counts of the pair and the word."""
        scale, floor = self.scale[half], self.floor[half]
        return np.log(pair[1] + floor * (word[1] + 1)) - np.log(scale * pair[0] + floor * (scale * word[0] + 1))

    def context(self, half: np.ndarray, word: np.ndarray) -> np.ndarray:
        """What is taken off the gain of the word that follows."""
        return np.log(word[1] + SMOOTHING) - np.log(self.scale[half] * word[0] + SMOOTHING)


def _whole(gain: np.ndarray) -> np.ndarray:
    return np.rint(gain * UNIT).astype(np.int64)


def _row_sums(row: np.ndarray, gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of an ordered column, and the sum of each."""
    at = np.flatnonzero(_neighbours(row)[0])
    return row[at], np.add.reduceat(gain, at) if len(at) else gain


def loss_differences(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, words, score) of every row; higher scores are closer to the target.

    ``target_ids`` has one column of ids of documents of the wanted kind.  A
    row without words has score 0, and so has every row if no document is
    wanted.  Rows that repeat an id, or have none, are scored each by itself.
    """
    spark = docs.sparkSession
    marked = _marked(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")), target_ids)
    counts = stored(_counted(marked, lowered_words), "word_counts")
    kinds, *totals = (int(x or 0) for x in counts.agg(F.count("*"), *[F.sum(c) for c in SUMS]).first())
    totals = np.array(totals, float).reshape(2, 2)
    if not totals[1].any():
        def count(batches):
            for batch in slices(batches, "text", SLICE_BYTES):
                words = np.bincount(lowered_words(batch.column("text"))[0].astype(np.int64), minlength=batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words), pa.array(np.zeros(len(words)))], ["id", "words", "score"])

        return marked.mapInArrow(count, "id bigint, words bigint, score double")

    top = counts.orderBy(F.desc(F.col("every_0") + F.col("every_1")), "key").limit(COMMON).toPandas()
    common = top.assign(key=top["key"].to_numpy(np.int64).view(np.uint64), paired=np.arange(len(top)) < PAIRED).sort_values("key")
    paired = common[common.paired]
    size = len(paired)
    known = spark.sparkContext.broadcast([(t["key"].to_numpy(), t[SUMS].to_numpy(float).T.reshape(2, 2, len(t))) for t in (common, paired)])

    last_place = (size + 1) * size

    def table_places(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among the paired ones, and of its pair in the table, or -1; a row's start counts as a paired word."""
        place = _places(words, known.value[1][0])
        before = np.where(first, size, np.concatenate(([-1], place))[:len(place)])
        return place, np.where((place >= 0) & (before >= 0), before * size + place, -1)

    def paired_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Every pair that has a place in the table, and row starts in the table's last place."""
        row, words = lowered_words(column)
        first, _ = _neighbours(row)
        at = table_places(words, first)[1]
        return np.concatenate((row[at >= 0], row[first])), np.concatenate((at[at >= 0], np.full(first.sum(), last_place)))

    found = _counted(marked, paired_keys).toPandas()
    table = np.zeros((2, 2, last_place + 1), np.float32 if totals.max() < 1 << 24 else float)
    table[:, :, found["key"].to_numpy(np.int64)] = found[SUMS].to_numpy(float).T.reshape(2, 2, len(found))
    pairs = spark.sparkContext.broadcast(table)
    weights = _Weights(totals, kinds)
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(totals[0].sum()) // GROUP_WORDS))

    def deal(batches):
        """One row for each slice with its documents, and one for each group with the places it weighs."""
        task = TaskContext.get().partitionId() << 32
        for part, batch in enumerate(slices(batches, "text", SLICE_BYTES), task):
            row, words = lowered_words(batch.column("text"))
            row, (first, followed) = row.astype(np.int64), _neighbours(row)
            wanted = batch.column("wanted").to_numpy(zero_copy_only=False)[row]
            other = 1 - batch.column("half").to_numpy()[row]  # the half whose counts weigh a word
            place, at = table_places(words, first)
            here = at >= 0
            own, pair = known.value[1][1][:, other[here], place[here]], pairs.value[:, other[here], at[here]]
            gain = np.zeros(len(row), np.int64)
            gain[here] = _whole(weights.pair(other[here], pair, own) - followed[here] * weights.context(other[here], own))
            gain[first] += _whole(-weights.context(other[first], pairs.value[:, other[first], -1]))
            sums = np.zeros(batch.num_rows, np.int64)
            rows, summed = _row_sums(row, gain)
            sums[rows] = summed
            count = np.bincount(row, minlength=batch.num_rows)

            rest = np.flatnonzero(~here)
            word = words[rest]
            # a row's first word follows 0, which stands for no word
            last = np.where(first[rest], np.uint64(0), words[rest - 1])
            key = np.where(_places(word, known.value[0][0]) >= 0, mix(word + mix(last)), word)
            group = (mix(key) % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            own, starts = np.unique(group[order], return_index=True)
            ends = np.append(starts, len(order))
            marks = (wanted[rest] + 2 * followed[rest] + 4 * other[rest]).astype(np.uint8)
            packed = []
            for values in (word, last, row[rest].astype(np.uint32), marks):
                values = values[order]
                packed.append(pa.array([None, *(values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True))], pa.binary()))
            none = [None] * len(own)
            lists = [pa.array([x.to_pylist(), *none], pa.list_(pa.int64())) for x in (batch.column("id"), pa.array(count), pa.array(sums))]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(part % groups, own).astype(np.int32)), pa.array(np.full(len(own) + 1, part)), *packed, *lists],
                                             ["group", "part", "word", "last", "row", "marks", "ids", "words", "sums"])

    def weigh(table: pa.Table) -> pa.Table:
        """The slices' documents as they are, and for each slice the sums of the places weighed here."""
        heads = table.filter(pc.is_valid(table["ids"])).select(["part", "row", "ids", "words", "sums"])
        table = table.filter(pc.is_valid(table["word"]))
        if not table.num_rows:
            return heads
        word, last, row, marks = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("word", np.uint64), ("last", np.uint64), ("row", np.uint32), ("marks", np.uint8)))
        wanted, followed, other = marks & 1, marks >> 1 & 1, (marks >> 2).astype(np.int64)

        def counted(key: np.ndarray) -> np.ndarray:
            names, at = np.unique(key, return_inverse=True)
            return _by_half(at, 1 - other, wanted, len(names))[:, other, at]

        own, (common, counts) = counted(word), known.value[0]
        at = _places(word, common)
        if len(common):
            own = np.where(at >= 0, counts[:, other, at], own)
        gain = _whole(weights.pair(other, counted(mix(word + mix(last))), own) - followed * weights.context(other, own))
        ends = np.cumsum([len(x) for x in table["marks"].to_pylist()])
        sums = [_row_sums(row[a:b], gain[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        none = pa.nulls(len(sums), pa.list_(pa.int64()))
        back = pa.table([table["part"], pa.array([r.tobytes() for r, _ in sums], pa.binary()), none, none, pa.array([s for _, s in sums], pa.list_(pa.int64()))], names=heads.column_names)
        return pa.concat_tables([heads, back])

    def gather(table: pa.Table) -> pa.Table:
        """A slice's documents with all their sums."""
        head = table.filter(pc.is_valid(table["ids"]))
        ids, words = (head[name].combine_chunks().flatten() for name in ("ids", "words"))
        total = np.zeros(len(ids), np.int64)
        for rows, sums in zip(table["row"].to_pylist(), table["sums"].combine_chunks(), strict=True):
            at = slice(None) if rows is None else np.frombuffer(rows, np.uint32)
            total[at] += sums.values.to_numpy()
        return pa.table([ids, words, pa.array(total / UNIT / np.maximum(words.to_numpy(), 1))], names=["id", "words", "score"])

    lists = "ids array<bigint>, words array<bigint>, sums array<bigint>"
    dealt = marked.mapInArrow(deal, f"group int, part bigint, word binary, last binary, row binary, marks binary, {lists}")
    weighed = dealt.groupBy("group").applyInArrow(weigh, f"part bigint, row binary, {lists}")
    return weighed.groupBy("part").applyInArrow(gather, "id bigint, words bigint, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = loss_differences(docs, labels.where("quality = 1").select("doc_id"))
    return found.select(F.col("id").alias("doc_id"), F.col("words").alias("n_words"), "score")
