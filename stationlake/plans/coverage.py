"""Coverage of the non-core elements in time and across latitude zones.

The zone is computed once per catalogue station, never per observation;
observations are counted per (ID, ELEMENT) before they meet the catalogue, so
the join input is one row per station and element, not one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import latitude_zone, year_span
from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.relational import filter_not_in, group_extent, top_k
from stationlake.plans.inputs import Archive
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.layouts import CORE_ELEMENTS, ZONE_NAMES


def non_core(typed: DataFrame) -> DataFrame:
    """Rows whose element is known and not one of the five core elements."""
    return filter_not_in(typed, "ELEMENT", CORE_ELEMENTS)


def element_year_coverage(typed: DataFrame) -> DataFrame:
    """Per non-core element: first year, last year and the span between them."""
    cov = group_extent(non_core(typed), ["ELEMENT"], "YEAR", "YEAR", names=("FIRSTYEAR", "LASTYEAR"))
    return cov.withColumn("COVEREDYEAR", year_span("LASTYEAR", "FIRSTYEAR"))


def longest_recorded_elements(coverage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` elements with the longest span (top-k report)."""
    return top_k(coverage, ["COVEREDYEAR", "ELEMENT"], k, [False, True])


def earliest_recorded_element(coverage: DataFrame) -> DataFrame:
    """The element first observed earliest; ties by element name."""
    return coverage.where(F.col("FIRSTYEAR").isNotNull()).orderBy(F.asc("FIRSTYEAR"), F.asc("ELEMENT")).limit(1)


def discontinued_elements(coverage: DataFrame, before: int = 2010) -> DataFrame:
    """Elements last observed strictly before ``before``."""
    return coverage.where(F.col("LASTYEAR") < before)


def station_zones(catalogue: DataFrame) -> DataFrame:
    """(ID, ZONE) for catalogue stations that have a zone, once however many lines a station has."""
    return (catalogue.select("ID", latitude_zone("LATITUDE").alias("ZONE"))
            .where(F.col("ZONE").isNotNull()).distinct())


def zone_element_counts(typed: DataFrame, catalogue: DataFrame, catalogue_rows: int | None = None) -> DataFrame:
    """Counted non-core rows per (ZONE, ELEMENT) for stations that have a zone."""
    per_station = non_core(typed).groupBy("ID", "ELEMENT").agg(F.count(F.lit(1)).alias("_N"))
    zones = station_zones(catalogue).withColumnRenamed("ID", "_Z_ID")
    j = per_station.join(bounded_broadcast(zones, catalogue_rows), F.col("ID") == F.col("_Z_ID"), "inner")
    return j.groupBy("ZONE", "ELEMENT").agg(F.sum("_N").alias("OBSERVATIONS"))


def element_zone_matrix(counts: DataFrame) -> DataFrame:
    """ELEMENT by zone cross-tab of counts, null where an element was not seen.

    Conditional sums over a fixed zone list keep the schema stable and avoid
    the extra discovery job of an open ``pivot``.
    """
    return counts.groupBy("ELEMENT").agg(
        *[F.sum(F.when(F.col("ZONE") == z, F.col("OBSERVATIONS"))).alias(z) for z in ZONE_NAMES])


def top_elements_per_zone(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most observed elements in each zone, ranked from 1."""
    w = Window.partitionBy("ZONE").orderBy(F.desc("OBSERVATIONS"), F.asc("ELEMENT"))
    return (counts.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= k)
            .select("ZONE", "ELEMENT", "OBSERVATIONS", "RANK"))


def element_count_per_zone(matrix: DataFrame) -> DataFrame:
    """Elements seen per zone; all six zones (0 when none) unless nothing was counted."""
    stacked = matrix.unpivot("ELEMENT", ZONE_NAMES, "ZONE", "N")
    return stacked.groupBy("ZONE").agg(F.count("N").alias("ELEMENT_NUM"))


def elements_in_zone(matrix: DataFrame, zone: str = "SOUTHERN TEMPERATE ZONE") -> DataFrame:
    """Matrix rows of elements seen in one zone."""
    return matrix.where(F.col(f"`{zone}`").isNotNull())


# --- jobs -----------------------------------------------------------------------


def _coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return element_year_coverage(Archive(spark, tables_dir).typed)


def element_year_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _coverage(spark, tables_dir)


def longest_recorded_elements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_recorded_elements(_coverage(spark, tables_dir))


def earliest_recorded_element_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earliest_recorded_element(_coverage(spark, tables_dir))


def discontinued_elements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discontinued_elements(_coverage(spark, tables_dir))


def _zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return zone_element_counts(a.typed, a.catalogue, a.station_rows)


def top_elements_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_elements_per_zone(_zone_counts(spark, tables_dir))


def element_count_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return element_count_per_zone(element_zone_matrix(_zone_counts(spark, tables_dir)))


def element_zone_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return element_zone_matrix(_zone_counts(spark, tables_dir))


def elements_in_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elements_in_zone(element_zone_matrix(_zone_counts(spark, tables_dir)))


# --- expected results as DuckDB SQL ----------------------------------------------

_COVERAGE = """, cov AS (
  SELECT ELEMENT, min(YEAR) AS FIRSTYEAR, max(YEAR) AS LASTYEAR, max(YEAR) - min(YEAR) + 1 AS COVEREDYEAR
  FROM obs WHERE ELEMENT IS NOT NULL AND ELEMENT NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
  GROUP BY ELEMENT)
"""
ELEMENT_YEAR_COVERAGE_SQL = with_ctes(_COVERAGE + "SELECT * FROM cov", metadata=False, observations=True)
LONGEST_RECORDED_ELEMENTS_SQL = with_ctes(
    _COVERAGE + "SELECT * FROM cov ORDER BY COVEREDYEAR DESC NULLS LAST, ELEMENT LIMIT 10",
    metadata=False, observations=True)
EARLIEST_RECORDED_ELEMENT_SQL = with_ctes(
    _COVERAGE + "SELECT * FROM cov WHERE FIRSTYEAR IS NOT NULL ORDER BY FIRSTYEAR, ELEMENT LIMIT 1",
    metadata=False, observations=True)
DISCONTINUED_ELEMENTS_SQL = with_ctes(_COVERAGE + "SELECT * FROM cov WHERE LASTYEAR < 2010",
                                      metadata=False, observations=True)
_ZONES = """, zoned AS (
  SELECT ID, CASE WHEN LATITUDE >= 66 AND LATITUDE <= 90 THEN 'ARCTIC CIRCLE'
                  WHEN LATITUDE >= 23 AND LATITUDE < 66 THEN 'NORTHERN TEMPERATE ZONE'
                  WHEN LATITUDE >= 0 AND LATITUDE < 23 THEN 'NORTHERN TROPICS'
                  WHEN LATITUDE >= -23 AND LATITUDE < 0 THEN 'SOUTHERN TROPICS'
                  WHEN LATITUDE >= -66 AND LATITUDE < -23 THEN 'SOUTHERN TEMPERATE ZONE'
                  WHEN LATITUDE >= -90 AND LATITUDE < -66 THEN 'ANTARCTIC CIRCLE' END AS ZONE
  FROM catalogue),
zc AS (
  SELECT z.ZONE, o.ELEMENT, count(*) AS OBSERVATIONS
  FROM obs o JOIN zoned z ON o.ID = z.ID
  WHERE z.ZONE IS NOT NULL AND o.ELEMENT IS NOT NULL AND o.ELEMENT NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
  GROUP BY z.ZONE, o.ELEMENT)
"""
TOP_ELEMENTS_PER_ZONE_SQL = with_ctes(_ZONES + """
SELECT ZONE, ELEMENT, OBSERVATIONS, RANK FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ZONE ORDER BY OBSERVATIONS DESC, ELEMENT) AS INTEGER) AS RANK
  FROM zc) t WHERE RANK <= 5""", observations=True)
_MATRIX = ", ".join(
    f"CAST(sum(OBSERVATIONS) FILTER (WHERE ZONE = '{z}') AS BIGINT) AS \"{z}\"" for z in ZONE_NAMES)
ELEMENT_ZONE_MATRIX_SQL = with_ctes(_ZONES + f"SELECT ELEMENT, {_MATRIX} FROM zc GROUP BY ELEMENT",
                                    observations=True)
ELEMENTS_IN_ZONE_SQL = with_ctes(_ZONES + f"""SELECT * FROM (SELECT ELEMENT, {_MATRIX} FROM zc GROUP BY ELEMENT) m
WHERE "SOUTHERN TEMPERATE ZONE" IS NOT NULL""", observations=True)
ELEMENT_COUNT_PER_ZONE_SQL = with_ctes(_ZONES + """
SELECT z.ZONE, count(zc.ELEMENT) AS ELEMENT_NUM
FROM (VALUES ('ARCTIC CIRCLE'), ('NORTHERN TEMPERATE ZONE'), ('NORTHERN TROPICS'), ('SOUTHERN TROPICS'),
             ('SOUTHERN TEMPERATE ZONE'), ('ANTARCTIC CIRCLE')) z(ZONE)
LEFT JOIN zc ON z.ZONE = zc.ZONE
WHERE EXISTS (SELECT 1 FROM zc)
GROUP BY z.ZONE""", observations=True)
