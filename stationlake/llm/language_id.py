"""Language identification by compression.

Each language has a dictionary of its own text.  A document is cut into
stretches, each is compressed with every language's dictionary, and the
language whose dictionary leaves the fewest bytes wins: text shares more
letter sequences with its own language.  The whole text counts.  The margin
over the runner-up says how sure that is; a narrow one rejects the document.

Dictionaries are learnt from a bounded sample of labelled text: ``SAMPLE_BYTES``
for each language, less where more than a thousand labels share ``ALL_BYTES``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

SAMPLE_BYTES = 64 << 10   # dictionary text of one language
SAMPLE_DOC_CHARS = 500    # from one document, so that many take part
ALL_BYTES = 64 << 20      # of all languages together; every task holds them
STRETCH = 1 << 10         # bytes that are compressed at a time
LEVEL = 6                 # lower levels miss the short matches that tell languages apart
NARROW = 0.002            # least margin, as a share of the winner's bytes
UNKNOWN = "und"


def language_samples(labelled: DataFrame, text_col: str, lang_col: str) -> dict[str, bytes]:
    """Sample text of each language: one document from each of many equal shares."""
    text = F.substring(F.lower(text_col), 1, SAMPLE_DOC_CHARS)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(F.col(lang_col).alias("lang"), text.alias("text"))
    # one text from each of 256 equal shares of a language, so no group gathers all of it
    rows = rows.withColumn("order", F.xxhash64("text")).withColumn("share", F.pmod("order", F.lit(256)))
    first = stored(rows.groupBy("lang", "share").agg(F.min_by("text", "order").alias("text")), "language_texts")
    size = min(SAMPLE_BYTES, ALL_BYTES // max(1, first.select("lang").distinct().count()))
    samples: dict[str, bytes] = {}
    for row in first.orderBy("lang", "share").toLocalIterator():
        before = samples.get(row["lang"])
        if before is None or len(before) < size:
            samples[row["lang"]] = ((before + b"\n" if before else b"") + row["text"].encode())[:size]
    return samples


def _predict(samples, id_col: str, text_col: str):
    def run(batches):
        langs = sorted(samples.value)
        coders = []
        for lang in langs:
            words = zstandard.ZstdCompressionDict(samples.value[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=STRETCH, dict_size=SAMPLE_BYTES)
            words.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
        for batch in batches:
            found, scores, sure = [], [], []
            for text in batch.column(text_col):
                text = text.as_py()
                if not langs or text is None or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    sure.append(False)
                    continue
                data = text.lower().encode()
                parts = [data[i:i + STRETCH] for i in range(0, len(data), STRETCH)]
                sizes = np.array([sum(len(c.compress(p)) for p in parts) for c in coders], float)
                best, *rest = np.argsort(sizes, kind="stable")
                margin = (sizes[rest[0]] - sizes[best]) / sizes[best] if rest else 1.0
                found.append(langs[best])
                scores.append(float(1 - np.exp(-50 * margin)))
                sure.append(bool(margin >= NARROW))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())], ["id", "lang", "score", "sure"])
    return run


def predict_language(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang, score, sure) of every row, judged by its text alone.

    ``score`` grows from 0 to 1 with the margin, and ``sure`` is false where
    the margin is narrow.  A null text, one without a letter, or any text if
    there are no samples, is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(samples)  # SAMPLE_BYTES for each language
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predict(sent, "id", "text"), "id bigint, lang string, score double, sure boolean")


def _held_out(doc_id):
    """A quarter of the documents never takes part in learning."""
    return F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = language_samples(docs.where(~_held_out(F.col("doc_id"))), "text", "lang")
    found = predict_language(docs, samples)
    return found.select(F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "sure")


def language_known(docs: DataFrame, learnt_from: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents whose language is clear, all columns kept.

    The languages are learnt from the labelled rows of ``learnt_from``.  Rows
    without a letter or with a narrow margin go, and so do rows with a null id.
    """
    found = predict_language(docs, language_samples(learnt_from, text_col, lang_col), id_col, text_col)
    clear = found.where("sure").select(F.col("id").alias("_clear")).distinct()
    return docs.join(clear, F.col(id_col).cast("bigint") == F.col("_clear"), "left_semi")
