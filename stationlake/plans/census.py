"""Station census over the catalogue: networks, hemispheres, countries,
states and territories.

All of these read only the published catalogue, which has one row per station
line, so they are small jobs; the groupings still run as partial-then-final aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.joins import join_lookup
from stationlake.operators.relational import (
    filter_all,
    filter_compare,
    filter_contains,
    filter_null,
    group_count,
    project,
    rename_columns,
)
from stationlake.plans.inputs import Archive
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.readers import scan_parquet
from stationlake.sources.sinks import output_dir, sink_parquet


def stations_in_year(catalogue: DataFrame, year: int = 2017, rule: str = "started") -> DataFrame:
    """Stations that started recording in ``year`` (``rule="started"``), or whose
    years of record include it (``rule="active"``)."""
    if rule == "started":
        return catalogue.where(F.col("FIRSTYEAR") == year)
    if rule == "active":
        return catalogue.where((F.col("FIRSTYEAR") <= year) & (F.col("LASTYEAR") >= year))
    raise ValueError(f"unknown rule {rule!r}")


def gsn_stations(catalogue: DataFrame) -> DataFrame:
    """Stations in the global surface network."""
    return filter_null(catalogue, "GSN_FLAG", is_null=False)


def hcn_crn_counts(catalogue: DataFrame) -> DataFrame:
    """Stations per climate-network flag; stations with none form the null group."""
    return group_count(catalogue, ["HCN_CRN_FLAG"])


def multi_network_stations(catalogue: DataFrame) -> DataFrame:
    """Stations in both the surface network and a climate reference network."""
    return filter_all(catalogue, F.col("GSN_FLAG").isNotNull(), F.col("HCN_CRN_FLAG").isNotNull())


def southern_stations(catalogue: DataFrame) -> DataFrame:
    """Stations strictly south of the equator."""
    return filter_compare(catalogue, "LATITUDE", "<", 0)


def _count_with_names(catalogue: DataFrame, names: DataFrame, key: str, count_name: str,
                      lookup_rows: int | None) -> DataFrame:
    counts = rename_columns(group_count(catalogue, [key], count_name), {key: "CODE"})
    lookup = rename_columns(project(names, ["CODE", "NAME"]), {"CODE": "_CODE"})
    return join_lookup(counts, lookup, "CODE", "_CODE", "left", lookup_rows).select("CODE", count_name, "NAME")


def stations_per_country(catalogue: DataFrame, countries: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """CODE, COUNTRY_STATION_NUM and NAME; countries without stations are absent."""
    return _count_with_names(catalogue, countries, "COUNTRY_CODE", "COUNTRY_STATION_NUM", lookup_rows)


def stations_per_state(catalogue: DataFrame, states: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """CODE, STATE_STATION_NUM and NAME; stations with no state form one null row."""
    return _count_with_names(catalogue, states, "STATE", "STATE_STATION_NUM", lookup_rows)


def territory_station_counts(catalogue: DataFrame, name: str = "United States") -> DataFrame:
    """Stations per country whose name contains ``name``, plus a total row
    (COUNTRY_NAME null).  Names are matched as plain substrings."""
    matched = filter_contains(catalogue, "COUNTRY_NAME", name)
    return matched.rollup("COUNTRY_NAME").agg(F.count(F.lit(1)).alias("count"))


def country_stations(catalogue: DataFrame, country: str = "NZ") -> DataFrame:
    """ID, STATION_NAME, LATITUDE and LONGITUDE of one country's stations."""
    return project(filter_compare(catalogue, "COUNTRY_CODE", "==", country),
                   ["ID", "STATION_NAME", "LATITUDE", "LONGITUDE"])


# --- jobs -----------------------------------------------------------------------


def stations_in_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations_in_year(Archive(spark, tables_dir).published_catalogue)


def stations_active_in_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations_in_year(Archive(spark, tables_dir).published_catalogue, rule="active")


def gsn_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gsn_stations(Archive(spark, tables_dir).published_catalogue)


def hcn_crn_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hcn_crn_counts(Archive(spark, tables_dir).published_catalogue)


def multi_network_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_network_stations(Archive(spark, tables_dir).published_catalogue)


def southern_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return southern_stations(Archive(spark, tables_dir).published_catalogue)


def stations_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count stations per country, publish the table as Parquet and reload it."""
    a = Archive(spark, tables_dir)
    path = sink_parquet(stations_per_country(a.published_catalogue, a.countries, a.lookup_rows),
                        output_dir(spark, "stations_per_country"))
    return scan_parquet(spark, path)


def stations_per_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count stations per state, publish the table as Parquet and reload it."""
    a = Archive(spark, tables_dir)
    path = sink_parquet(stations_per_state(a.published_catalogue, a.states, a.lookup_rows),
                        output_dir(spark, "stations_per_state"))
    return scan_parquet(spark, path)


def territory_station_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return territory_station_counts(Archive(spark, tables_dir).published_catalogue)


def country_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_stations(Archive(spark, tables_dir).published_catalogue)


# --- expected results as DuckDB SQL ----------------------------------------------

STATIONS_IN_YEAR_SQL = with_ctes("SELECT * FROM catalogue WHERE FIRSTYEAR = 2017")
STATIONS_ACTIVE_IN_YEAR_SQL = with_ctes("SELECT * FROM catalogue WHERE FIRSTYEAR <= 2017 AND LASTYEAR >= 2017")
GSN_STATIONS_SQL = with_ctes("SELECT * FROM catalogue WHERE GSN_FLAG IS NOT NULL")
HCN_CRN_COUNTS_SQL = with_ctes('SELECT HCN_CRN_FLAG, count(*) AS "count" FROM catalogue GROUP BY HCN_CRN_FLAG')
MULTI_NETWORK_STATIONS_SQL = with_ctes(
    "SELECT * FROM catalogue WHERE GSN_FLAG IS NOT NULL AND HCN_CRN_FLAG IS NOT NULL")
SOUTHERN_STATIONS_SQL = with_ctes("SELECT * FROM catalogue WHERE LATITUDE < 0")
STATIONS_PER_COUNTRY_SQL = with_ctes("""
SELECT k.CODE, k.COUNTRY_STATION_NUM, c.NAME
FROM (SELECT COUNTRY_CODE AS CODE, count(*) AS COUNTRY_STATION_NUM FROM catalogue GROUP BY COUNTRY_CODE) k
LEFT JOIN countries c ON k.CODE = c.CODE""")
STATIONS_PER_STATE_SQL = with_ctes("""
SELECT k.CODE, k.STATE_STATION_NUM, s.NAME
FROM (SELECT STATE AS CODE, count(*) AS STATE_STATION_NUM FROM catalogue GROUP BY STATE) k
LEFT JOIN states s ON k.CODE = s.CODE""")
TERRITORY_STATION_COUNTS_SQL = with_ctes("""
SELECT COUNTRY_NAME, count(*) AS "count" FROM catalogue WHERE contains(COUNTRY_NAME, 'United States')
GROUP BY ROLLUP (COUNTRY_NAME)
HAVING count(*) > 0""")
COUNTRY_STATIONS_SQL = with_ctes(
    "SELECT ID, STATION_NAME, LATITUDE, LONGITUDE FROM catalogue WHERE COUNTRY_CODE = 'NZ'")
