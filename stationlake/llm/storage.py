"""Intermediate tables in the cluster's shared folder, and small joins of proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.sources.sinks import output_dir

# Cells of the id filter below: at most this many longs reach each executor.
FILTER_CELLS = 1 << 19


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then reread files that every executor can reach, so a lost
    executor costs a reread and not a recomputation.
    """
    path = output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_ids(df: DataFrame, id_col: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose id may be among ``wanted`` (one column of ids).

    Ids are hashed to a fixed number of cells, whose set is small enough to
    broadcast whatever the size of ``wanted``.  Every wanted row passes; a few
    others do too, so an exact join must follow.
    """
    cells = wanted.select(_cell(wanted.columns[0]).alias("_cell")).distinct()
    return df.join(F.broadcast(cells), _cell(id_col) == F.col("_cell"), "left_semi")


def _cell(id_col: str):
    return F.pmod(F.xxhash64(id_col), F.lit(FILTER_CELLS))


def row_keys(df: DataFrame, id_col: str, text_col: str, key: str) -> DataFrame:
    """Add a ``key`` (bigint) that tells rows with different ids or texts apart.

    It is the id itself, but for ids that are null or on several rows, and a
    few others, a hash of id and text.  Rows equal in both share their key.
    The ids of such rows are only sought among fixed cells, so no text moves.
    """
    odd = df.groupBy(F.col(id_col).alias("_id")).agg(F.count("*").alias("_n")).where("_id IS NULL OR _n > 1")
    cells = F.broadcast(odd.select(_cell("_id").alias("_cell")).distinct())
    marked = df.join(cells, _cell(id_col) == F.col("_cell"), "left")
    own = F.when(F.col("_cell").isNull(), F.col(id_col).cast("bigint")).otherwise(F.xxhash64(id_col, text_col))
    return marked.withColumn(key, own).drop("_cell")
