"""Readers for the archive's raw and published tables.

Schemas are always declared; nothing is inferred.  Every reader accepts any
URI Spark can read (local paths, HDFS, object stores).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.functions.columns import cast_field, trimmed_slice
from stationlake.sources.layouts import CSV_TEXT, DAILY_CSV_SCHEMA, RAW_OBSERVATION_SCHEMA

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

# The raw tables of an archive snapshot, one Parquet file or folder each, with
# the schema each is read with.
RAW_TABLES = {
    "observations": RAW_OBSERVATION_SCHEMA,
    "station_lines": LINE_SCHEMA,
    "inventory_lines": LINE_SCHEMA,
    "country_lines": LINE_SCHEMA,
    "state_lines": LINE_SCHEMA,
    "station_snapshots": T.StructType([*LINE_SCHEMA.fields, T.StructField("snapshot_date", T.DateType(), True)]),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a raw table in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table of an archive snapshot with its declared schema."""
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(table_path(tables_dir, name))


def scan_csv(spark: SparkSession, path, schema: T.StructType = DAILY_CSV_SCHEMA, header: bool = False, line_breaks: bool = False) -> DataFrame:
    """Headerless (or headed) CSV, gzip or plain, with a declared schema; empty
    fields become null.

    Several tasks share a large plain file, unless fields may hold
    ``line_breaks``: then each file is read by one task.
    """
    return spark.read.schema(schema).options(**CSV_TEXT, multiLine=line_breaks).option("header", header).option("mode", "PERMISSIVE").csv(path)


def years_glob(root: str, years: Iterable[int] | None = None, suffix: str = ".csv.gz",
               folder_per_year: bool = False) -> str:
    """Glob over yearly files: ``<root>/<year><suffix>`` as the archive delivers
    them, or ``<root>/year=<year>/*<suffix>`` as Spark writes a table
    partitioned by year; all years when ``years`` is None.

    A ``{2010,2011}`` brace glob skips a missing year instead of failing.
    """
    root = root.rstrip("/")
    pick = "*" if years is None else "{" + ",".join(str(y) for y in sorted({int(y) for y in years})) + "}"
    if folder_per_year:
        return f"{root}/year={pick}/*{suffix}"
    return f"{root}/{pick}{suffix}"


def scan_csv_years(spark: SparkSession, root: str, years: Iterable[int] | None = None,
                   schema: T.StructType = DAILY_CSV_SCHEMA, suffix: str = ".csv.gz",
                   folder_per_year: bool = False) -> DataFrame:
    """Read a range of yearly CSV files (or all of them) as one table."""
    # a gzip file is one task anyway
    return scan_csv(spark, years_glob(root, years, suffix, folder_per_year), schema, line_breaks=suffix.endswith(".gz"))


def scan_text(spark: SparkSession, path) -> DataFrame:
    """Lines of text files as one ``value`` column."""
    return spark.read.text(path)


def scan_fixed_width(lines: DataFrame, layout, line_col: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """Turn fixed-width lines into a typed table.

    ``layout`` lists (column, 1-based start, length, type).  Each field is
    trimmed; blank or missing text is null and numbers that do not parse are
    null.  The whole projection is one ``select``, so it stays in one
    code-generated stage.  Columns named in ``keep`` follow the fields.
    """
    cols = [cast_field(trimmed_slice(line_col, start, length), typ).alias(name)
            for name, start, length, typ in layout]
    return lines.select(*cols, *keep)


def scan_parquet(spark: SparkSession, path) -> DataFrame:
    """Reload a published Parquet table (for instance the station catalogue)."""
    return spark.read.parquet(path)


def scan_csv_parts(spark: SparkSession, path, schema: T.StructType) -> DataFrame:
    """Read a folder of CSV part files written with a header."""
    return spark.read.schema(schema).options(**CSV_TEXT, multiLine=True).option("header", True).csv(path)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def text_lines(frame: DataFrame) -> DataFrame:
    """Normalise a text table to a single ``line`` column (``read.text`` names it ``value``)."""
    if "line" in frame.columns:
        return frame.select("line")
    return frame.select(F.col("value").alias("line"))
