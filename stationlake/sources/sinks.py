"""Writers for published tables and a place for intermediate results.

The sinks overwrite the path they are given, so a rerun into the same table
leaves one copy of the data rather than two.  Jobs publish into a new folder
per run (``output_dir``), so they never replace earlier results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.layouts import CSV_TEXT


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite a Parquet table, optionally partitioned (for instance by YEAR)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Overwrite a CSV table, with or without a header line."""
    df.write.mode("overwrite").options(**CSV_TEXT).option("header", header).csv(path)
    return path


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that publish tables or cut lineage write below it, because it is the
    folder every executor can reach.  It must be configured on the session.
    """
    d = None
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for published tables")
    return d.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job's published output, below the shared folder.

    Every call names a folder of its own, so a job never replaces or removes
    files that an earlier run (or another job) wrote.
    """
    return f"{shared_dir(spark)}/stationlake/{name}/{uuid.uuid4().hex}"
