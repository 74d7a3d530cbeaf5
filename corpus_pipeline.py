"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that go
on; the last returns their token ids, packed into sequences.  ``run`` writes
what each stage returns below the shared checkpoint folder and reads it back
for the next, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.jaccard_join import keep_one_per_group
from stationlake.llm.language_id import language_known
from stationlake.llm.packing import packed
from stationlake.llm.private_data import masked_documents
from stationlake.llm.source_mix import mixed_documents
from stationlake.llm.storage import stored


def clear_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_known(docs, docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return keep_one_per_group(docs)


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data; the length column follows the text."""
    return masked_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its share."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack what is left."""
    return packed(docs)


STAGES = [
    ("language", clear_language),
    ("near_duplicates", one_of_each),
    ("private_data", without_private_data),
    ("source_mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
