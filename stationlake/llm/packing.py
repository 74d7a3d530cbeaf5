"""Pack tokenized documents into training sequences of fixed length.

Documents are tokenized, ended with a separator and cut into pieces of at most
a sequence's length.  Pieces are dealt at random into groups of bounded size,
and each group is packed by itself, first fit decreasing: the longest piece
first, each into the first sequence with room for it.  A tournament tree over
the sequences' free room finds that place in a logarithmic number of steps.

A text repeats most of its words, so each distinct word of a batch goes to the
tokenizer once and its ids are copied to all its places.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stationlake.llm.textbytes import running_hash, slices, spread, stretch_hash, text_bytes

SEQUENCE = 1_024
GROUP_DOCS = 4_096      # documents that are packed together, on average
LONG_DOC = 16 << 10     # bytes of text; where the average is above, fewer are packed together
SEPARATOR = 0
# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode lists it.  SPLIT takes a run of it back character by character, which
# fails on very long ones, so these are cut out first.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
TEXT_BYTES = 2 << 20    # of text that share their distinct words

# Bytes that surely belong to no white space: printable ASCII, and the lead
# byte of U+00C0 to U+00FF.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_VISIBLE[0xC3] = True


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where the text can be cut without changing its ids.

    The tokenizer joins a space to the word after it and always begins anew at
    the last white space before a word, so cuts lie there and at row starts.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[:-2] = ((data[:-1] == 32) | (data[:-1] == 10)) & _VISIBLE[data[1:]]
    cut[offsets[:-1]] = True
    cut[len(data)] = False
    return np.flatnonzero(cut)


class WordTokenizer:
    """Ids of whole Arrow text columns, each distinct word of a column tokenized once.

    ``path`` is a rank file: a token's bytes in base64 and its id on each line.
    """

    def __init__(self, path: str):
        self.path = path
        ranks = self._ranks()
        # no control tokens, so one that is spelt out in a text is ordinary text
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def _ranks(self) -> dict[bytes, int]:
        with open(self.path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        """For white space alone; made when a text first needs it, as it takes as much memory again."""
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self._ranks(), special_tokens={})

    def _encode(self, data: np.ndarray) -> np.ndarray:
        text, done, ids = data.tobytes().decode(), 0, []
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last one belongs to what follows
            ids += [self._ids(self.encoding, text[done:run.start()]), self._ids(self.spaces, text[run.start():end])]
            done = end
        return np.concatenate([*ids, self._ids(self.encoding, text[done:])])

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
        return np.asarray(encoding.encode_to_numpy(text, disallowed_special=()), np.uint32)

    def _words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after the other, and how many each has."""
        # words that begin as a cut does can be tokenized in one text; those at the start of a row may not
        joined = (ends - starts > 1) & ((data[starts] == 32) | (data[starts] == 10)) & _VISIBLE[data[np.minimum(starts + 1, len(data) - 1)]]
        order = np.argsort(~joined, kind="stable")
        n = int(joined.sum())
        ids = self._encode(data[spread(starts[order[:n]], (ends - starts)[order[:n]])])
        word = np.searchsorted(np.cumsum((ends - starts)[order[:n]]), np.cumsum(self.sizes[ids]), side="left")
        alone = [self._encode(data[starts[i]:ends[i]]) for i in order[n:]]
        counts = np.concatenate((np.bincount(word, minlength=n), np.array([len(x) for x in alone], np.int64))).astype(np.int64)
        ids = np.concatenate((ids, *alone))
        back = np.argsort(order)
        return ids[spread((np.cumsum(counts) - counts)[back], counts[back])], counts[back]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids one after the other, each row ended by the separator, and the rows' lengths."""
        data, offsets = text_bytes(column)
        starts = word_starts(data, offsets)
        rows, word = np.arange(len(column)), np.zeros(0, np.int64)
        ids, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(starts):
            ends = np.append(starts[1:], len(data))
            _, first, word = np.unique(stretch_hash(running_hash(data), starts, ends), return_index=True, return_inverse=True)
            ids, counts = self._words(data, starts[first], ends[first])
            rows = np.concatenate((np.searchsorted(offsets[1:], starts, side="right"), rows))
        ids, counts = np.append(ids, np.uint32(SEPARATOR)), np.append(counts, 1)
        order = np.argsort(rows, kind="stable")
        word = np.concatenate((word, np.full(len(column), len(counts) - 1)))[order]
        lengths = np.bincount(rows[order], weights=counts[word], minlength=len(column)).astype(np.int64)
        return ids[spread((np.cumsum(counts) - counts)[word], counts[word])], lengths


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """(doc, start, length, ids, doc_tokens): every document's ids in pieces of at most ``sequence``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A null or empty text
    is the separator alone.  Repeated and null ids are kept as rows of their own.
    """
    def cut(batches):
        encode = WordTokenizer(tokenizer_path)
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, lengths = encode(batch.column("text"))
            pieces = -(-lengths // sequence)
            row = np.repeat(np.arange(len(lengths)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence
            size = np.minimum(sequence, lengths[row] - start)
            ends = np.concatenate(([0], np.cumsum(size))) * 4
            binary = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(row)), pa.array(start), pa.array(size), binary, pa.array(lengths[row])],
                                             ["doc", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "doc bigint, start bigint, length bigint, ids binary, doc_tokens bigint")


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [room] * (2 * leaves)  # each node has the most room below it
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        sequence[i], offset[i] = node - leaves, room - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return sequence, offset


def pack(pieces: DataFrame, docs: int, sequence: int = SEQUENCE) -> DataFrame:
    """The pieces with their ``sequence_id`` and ``offset`` in it, other columns kept.

    ``docs`` is about how many documents of usual length the pieces are from.  Pieces of a
    sequence follow each other without gaps.
    """
    def place(table: pa.Table) -> pa.Table:
        order = np.lexsort((table.column("start").to_numpy(), table.column("doc").fill_null(-1).to_numpy()))
        table = table.take(pa.array(order))
        own, offset = first_fit_decreasing(table.column("length").to_numpy(), sequence)
        group = table.column("_group").to_numpy()
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array((group << 32) + own)).append_column("offset", pa.array(offset))

    groups = max(1, -(-docs // GROUP_DOCS))
    # pieces without a document id are told apart by all that they hold
    other = F.when(F.col("doc").isNull(), F.xxhash64(*pieces.columns))
    kind = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.withColumn("_group", F.pmod(F.xxhash64("doc", "start", other), F.lit(groups))).groupBy("_group").applyInArrow(place, kind)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return checksums(packed(spark.read.parquet(f"{tables_dir}/documents.parquet")))


def packed(docs: DataFrame) -> DataFrame:
    """Every piece of ``docs`` with its token ids and its place in the packed sequences."""
    count, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return pack(token_pieces(docs, default_tokenizer()), max(count, size // LONG_DOC)).withColumnRenamed("doc", "doc_id")


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum of their ids in the ids' place."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
