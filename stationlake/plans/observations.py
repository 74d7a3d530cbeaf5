"""Questions about the observation archive itself: sizes, element counts,
station-days missing a maximum temperature, quality flags and repeated keys.

These scan the largest table.  Each one projects the few columns it needs
(so the Parquet scan reads only those), filters before any shuffle and
aggregates with map-side combining, which also absorbs a station or element
holding a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import observation_year
from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.relational import (
    count_rows,
    derive_column,
    distinct_values,
    filter_in,
    filter_null,
    group_count,
    group_count_values,
    limit_rows,
    pivot_count,
    sort_rows,
)
from stationlake.plans.inputs import Archive
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.layouts import CORE_ELEMENTS, RAW_OBSERVATION_COLUMNS

KEY_TEXT = ["id", "date", "element"]


def observation_count(typed: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Rows in the given years (all rows, null years included, by default).

    On the year-partitioned archive the YEAR filter prunes whole partitions.
    """
    df = typed if years is None else filter_in(typed, "YEAR", [int(y) for y in years])
    return count_rows(df)


def observations_per_year(typed: DataFrame) -> DataFrame:
    """Rows per YEAR of the date text, null years as one group."""
    return group_count(typed, ["YEAR"], "ROW_COUNT")


def core_element_counts(fields: DataFrame) -> DataFrame:
    """Observation rows per core element, most frequent first."""
    counts = group_count(filter_in(fields, "ELEMENT", CORE_ELEMENTS), ["ELEMENT"], "ELEMENT_COUNT")
    return sort_rows(counts, ["ELEMENT_COUNT", "ELEMENT"], [False, True])


def temperature_presence(fields: DataFrame) -> DataFrame:
    """Per (ID, DATE): TMAX and TMIN row counts, null when zero.

    One aggregate with conditional counts over only three columns; the
    station-day shuffle is the expensive step, so nothing wider is carried.
    """
    t = filter_in(fields, "ELEMENT", ["TMAX", "TMIN"]).select("ID", "DATE", "ELEMENT")
    return pivot_count(t, ["ID", "DATE"], "ELEMENT", ["TMAX", "TMIN"])


def tmin_without_tmax(presence: DataFrame) -> DataFrame:
    """Station-days with a TMIN row and no TMAX row."""
    return presence.where(F.col("TMIN").isNotNull() & F.col("TMAX").isNull())


def tmin_without_tmax_stations(presence: DataFrame) -> DataFrame:
    """Distinct stations with at least one minimum-only day."""
    return distinct_values(tmin_without_tmax(presence), ["ID"])


def tmin_without_tmax_networks(station_ids: DataFrame, catalogue: DataFrame,
                               catalogue_rows: int | None = None) -> DataFrame:
    """How many of the given stations are in GSN, HCN and CRN (one row).

    Catalogue rows are first reduced to one row per ID so that a station with
    several station lines counts once.
    """
    flags = catalogue.groupBy("ID").agg(
        F.max(F.col("GSN_FLAG").isNotNull()).alias("_GSN"),
        F.max(F.col("HCN_CRN_FLAG") == "HCN").alias("_HCN"),
        F.max(F.col("HCN_CRN_FLAG") == "CRN").alias("_CRN"),
    )
    j = station_ids.join(bounded_broadcast(flags, catalogue_rows), "ID", "inner")
    return j.agg(
        F.count_if(F.col("_GSN")).alias("GSN"),
        F.count_if(F.col("_HCN")).alias("HCN"),
        F.count_if(F.col("_CRN")).alias("CRN"),
    )


def element_value_counts(fields: DataFrame) -> DataFrame:
    """Per element: all rows and the rows whose value parses as an integer."""
    return group_count_values(fields, ["ELEMENT"], "VALUE", "VALUE_COUNT", rows_name="ROWS").select(
        "ELEMENT", "ROWS", "VALUE_COUNT")


def flagged_observations(raw: DataFrame) -> DataFrame:
    """Raw rows that carry a quality flag, unchanged."""
    return raw.where(F.col("quality_flag").isNotNull()).select(*RAW_OBSERVATION_COLUMNS)


def quality_flag_counts(raw: DataFrame) -> DataFrame:
    """Rows per quality flag, most frequent first."""
    flagged = filter_null(raw, "quality_flag", is_null=False).select(F.col("quality_flag").alias("QUALITY_FLAG"))
    return sort_rows(group_count(flagged, ["QUALITY_FLAG"]), ["count", "QUALITY_FLAG"], [False, True])


def daily_preview(raw: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` raw rows, as a quick look (the row limit is the feature)."""
    return limit_rows(raw.select(*RAW_OBSERVATION_COLUMNS), n)


def duplicate_observation_keys(raw: DataFrame) -> DataFrame:
    """Keys (id, date, element) delivered more than once, with how they differ.

    First collapse copies (rows equal in key and arrival), then count per key:
    total rows, distinct rows and distinct non-null values.
    """
    distinct_rows = raw.groupBy(*KEY_TEXT, "loaded_at").agg(F.count(F.lit(1)).alias("_N"), F.max("value").alias("value"))
    per_key = distinct_rows.groupBy(*KEY_TEXT).agg(
        F.sum("_N").alias("ROWS"),
        F.count(F.lit(1)).alias("DISTINCT_ROWS"),
        F.count_distinct("value").alias("DISTINCT_VALUES"),
    )
    return per_key.where(F.col("ROWS") > 1).select(
        F.col("id").alias("ID"), F.col("date").alias("DATE"), F.col("element").alias("ELEMENT"),
        "ROWS", "DISTINCT_ROWS", "DISTINCT_VALUES")


# --- jobs -----------------------------------------------------------------------


def observation_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_count(Archive(spark, tables_dir).observations.select(observation_year("date").alias("YEAR")))


def observations_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Archive(spark, tables_dir).observations
    return observations_per_year(derive_column(raw, "YEAR", observation_year("date")))


def element_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return element_value_counts(Archive(spark, tables_dir).fields)


def core_element_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_element_counts(Archive(spark, tables_dir).fields)


def temperature_presence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_presence(Archive(spark, tables_dir).fields)


def tmin_without_tmax_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tmin_without_tmax(temperature_presence(Archive(spark, tables_dir).fields))


def tmin_without_tmax_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tmin_without_tmax_stations(temperature_presence(Archive(spark, tables_dir).fields))


def tmin_without_tmax_networks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    ids = tmin_without_tmax_stations(temperature_presence(a.fields))
    return tmin_without_tmax_networks(ids, a.catalogue, a.station_rows)


def flagged_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_observations(Archive(spark, tables_dir).observations)


def quality_flag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_flag_counts(Archive(spark, tables_dir).observations)


def daily_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_preview(Archive(spark, tables_dir).observations)


def duplicate_observation_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_observation_keys(Archive(spark, tables_dir).observations)


# --- expected results as DuckDB SQL ----------------------------------------------

OBSERVATION_COUNT_SQL = "SELECT count(*) AS ROW_COUNT FROM observations"
OBSERVATIONS_PER_YEAR_SQL = with_ctes(
    "SELECT YEAR, count(*) AS ROW_COUNT FROM obs GROUP BY YEAR", metadata=False, observations=True)
CORE_ELEMENT_COUNTS_SQL = """
SELECT element AS ELEMENT, count(*) AS ELEMENT_COUNT FROM observations
WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY element ORDER BY ELEMENT_COUNT DESC, ELEMENT"""
_PRESENCE = """presence AS (
  SELECT id AS ID, date AS DATE,
         nullif(count(*) FILTER (WHERE element = 'TMAX'), 0) AS TMAX,
         nullif(count(*) FILTER (WHERE element = 'TMIN'), 0) AS TMIN
  FROM observations WHERE element IN ('TMAX', 'TMIN') GROUP BY id, date)"""
TEMPERATURE_PRESENCE_SQL = f"WITH {_PRESENCE} SELECT * FROM presence"
TMIN_WITHOUT_TMAX_SQL = f"WITH {_PRESENCE} SELECT * FROM presence WHERE TMIN IS NOT NULL AND TMAX IS NULL"
TMIN_WITHOUT_TMAX_STATIONS_SQL = (
    f"WITH {_PRESENCE} SELECT DISTINCT ID FROM presence WHERE TMIN IS NOT NULL AND TMAX IS NULL")
TMIN_WITHOUT_TMAX_NETWORKS_SQL = with_ctes(f""", {_PRESENCE},
ids AS (SELECT DISTINCT ID FROM presence WHERE TMIN IS NOT NULL AND TMAX IS NULL),
flags AS (SELECT ID, bool_or(GSN_FLAG IS NOT NULL) AS g, bool_or(coalesce(HCN_CRN_FLAG = 'HCN', false)) AS h,
                 bool_or(coalesce(HCN_CRN_FLAG = 'CRN', false)) AS c FROM catalogue GROUP BY ID)
SELECT count(*) FILTER (WHERE g) AS GSN, count(*) FILTER (WHERE h) AS HCN, count(*) FILTER (WHERE c) AS CRN
FROM ids JOIN flags USING (ID)""")
ELEMENT_VALUE_COUNTS_SQL = with_ctes(
    "SELECT ELEMENT, count(*) AS ROWS, count(VALUE) AS VALUE_COUNT FROM obs GROUP BY ELEMENT",
    metadata=False, observations=True)
FLAGGED_OBSERVATIONS_SQL = "SELECT * FROM observations WHERE quality_flag IS NOT NULL"
QUALITY_FLAG_COUNTS_SQL = """
SELECT quality_flag AS QUALITY_FLAG, count(*) AS "count" FROM observations WHERE quality_flag IS NOT NULL
GROUP BY quality_flag ORDER BY "count" DESC, QUALITY_FLAG"""
DUPLICATE_OBSERVATION_KEYS_SQL = """
SELECT id AS ID, date AS DATE, element AS ELEMENT, CAST(sum(n) AS BIGINT) AS ROWS, count(*) AS DISTINCT_ROWS,
       count(DISTINCT value) AS DISTINCT_VALUES
FROM (SELECT id, date, element, value, measurement_flag, quality_flag, source_flag, observation_time, loaded_at,
             count(*) AS n
      FROM observations GROUP BY ALL) d
GROUP BY id, date, element HAVING sum(n) > 1"""
