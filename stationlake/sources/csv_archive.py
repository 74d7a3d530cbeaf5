"""The archive's delivery format: headerless gzip CSV, one set of files per year.

``export_yearly_csv`` writes observation rows in that format (eight fields,
no arrival time) and ``read_yearly_csv`` reads some or all years back with the
declared schema, so jobs that receive the archive as yearly CSV files share
the typed form of the Parquet snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.columns import observation_year, parse_integer
from stationlake.operators.parts import gather_years
from stationlake.sources.archive import rows_by_year
from stationlake.sources.layouts import CSV_TEXT, OBSERVATION_FIELDS
from stationlake.sources.readers import read_table, scan_csv_years, scan_text, text_lines
from stationlake.sources.sinks import output_dir

CSV_FIELDS = ["id", "date", "element", "value", "measurement_flag", "quality_flag", "source_flag", "observation_time"]


def export_yearly_csv(raw: DataFrame, root: str, years: Iterable[int] | None = None) -> str:
    """Write raw rows, of some or all years, as headerless gzip CSV in one folder per year (overwriting)."""
    rows = raw.select(*CSV_FIELDS, observation_year("date").alias("year"))
    if years is not None:
        rows = rows.where(rows["year"].isin(sorted(years)))
    sizes = rows_by_year(rows, "date")
    if sizes:  # tasks of equal size, each with rows of few years
        rows = gather_years(rows, "year", ["id", "date"], sizes, "_part").drop("_part")
    (rows.write.mode("overwrite").partitionBy("year")
     .options(**CSV_TEXT).option("compression", "gzip").option("header", False).csv(root))
    return root


def read_yearly_csv(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """The eight observation fields of the chosen years, VALUE parsed as an integer."""
    df = scan_csv_years(spark, root, years, folder_per_year=True)
    return df.withColumn("VALUE", parse_integer("VALUE")).select(*OBSERVATION_FIELDS)


def observations_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the observation table as yearly gzip CSV and ingest all of it back."""
    root = export_yearly_csv(read_table(spark, tables_dir, "observations"), output_dir(spark, "yearly_csv"))
    return read_yearly_csv(spark, root)


def observations_2010_2015_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the observation table as yearly gzip CSV and ingest only 2010-2015."""
    root = export_yearly_csv(read_table(spark, tables_dir, "observations"), output_dir(spark, "yearly_csv"), range(2010, 2016))
    return read_yearly_csv(spark, root, range(2010, 2016))


def station_lines_from_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the station lines as a text file and parse them from text."""
    from stationlake.sources.metadata import load_stations

    path = output_dir(spark, "station_lines_text")
    text_lines(read_table(spark, tables_dir, "station_lines")).write.mode("overwrite").text(path)
    return load_stations(scan_text(spark, path))


CSV_FIELDS_SQL = """
SELECT id AS ID, date AS DATE, element AS ELEMENT,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END AS VALUE,
       measurement_flag AS MEASUREMENT_FLAG, quality_flag AS QUALITY_FLAG, source_flag AS SOURCE_FLAG,
       observation_time AS OBSERVATION_TIME
FROM observations"""

# Rows whose year (characters 1-4 of the date) is 2010 to 2015.
CSV_FIELDS_2010_2015_SQL = CSV_FIELDS_SQL + """
WHERE regexp_full_match(substr(date, 1, 4), '[0-9]+') AND CAST(substr(date, 1, 4) AS INTEGER) BETWEEN 2010 AND 2015"""
