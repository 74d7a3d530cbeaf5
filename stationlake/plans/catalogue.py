"""Station catalogue: parsed metadata, inventory summaries, enrichment and
referential checks between observations and stations.

The catalogue is the one dimension every observation query joins to.  It is
built from small tables (one row per station line) and kept narrow, so joins
to the observation archive broadcast it when its checked size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import country_code
from stationlake.operators.joins import join_dimension, join_lookup, join_unmatched
from stationlake.operators.relational import (
    count_rows,
    distinct_values,
    except_distinct,
    fill_nulls,
    filter_in,
    filter_null,
    group_count,
    join_summaries,
    sort_rows,
    union_all,
)
from stationlake.plans.inputs import Archive
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.layouts import CATALOGUE_COLUMNS, CORE_ELEMENTS, OBSERVATION_FIELDS
from stationlake.sources.releases import release_dir
from stationlake.sources.sinks import output_dir, sink_csv

PROFILE_COUNT_COLUMNS = CORE_ELEMENTS + ["OTHER"]


# --- DataFrame functions -------------------------------------------------------


def table_counts(stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows per parsed metadata table, one row per table."""
    return union_all(
        count_rows(df).select(F.lit(name).alias("TABLE_NAME"), "ROW_COUNT")
        for name, df in [("stations", stations), ("countries", countries), ("states", states), ("inventory", inventory)]
    )


def stations_without_wmo(stations: DataFrame) -> DataFrame:
    """Stations whose WMO_ID is blank."""
    return filter_null(stations, "WMO_ID")


def stations_located(stations: DataFrame, countries: DataFrame, states: DataFrame,
                     lookup_rows: int | None = None) -> DataFrame:
    """Stations with COUNTRY_CODE, COUNTRY_NAME (null if unknown) and STATE_NAME ('' if unknown)."""
    c = countries.select(F.col("CODE").alias("_C_CODE"), F.col("NAME").alias("COUNTRY_NAME"))
    s = states.select(F.col("CODE").alias("_S_CODE"), F.col("NAME").alias("_S_NAME"))
    out = stations.withColumn("COUNTRY_CODE", country_code("ID"))
    out = join_lookup(out, c, "COUNTRY_CODE", "_C_CODE", "left", lookup_rows)
    out = join_lookup(out, s, "STATE", "_S_CODE", "left", lookup_rows)
    out = out.select(*stations.columns, "COUNTRY_CODE", "COUNTRY_NAME", F.col("_S_NAME").alias("STATE_NAME"))
    return fill_nulls(out, {"STATE_NAME": ""})


def station_activity(inventory: DataFrame) -> DataFrame:
    """Per inventory ID: first year, last year and number of inventory rows."""
    return inventory.groupBy("ID").agg(
        F.min("FIRSTYEAR").alias("FIRSTYEAR"),
        F.max("LASTYEAR").alias("LASTYEAR"),
        F.count(F.lit(1)).alias("ELEMENT_COUNT"),
    )


def station_element_profile(inventory: DataFrame) -> DataFrame:
    """Station activity plus inventory rows per core element and OTHER, zero-filled.

    One aggregate with conditional counts: no pivot discovery job, no joins.
    """
    core = F.col("ELEMENT").isin(CORE_ELEMENTS)
    counts = [F.count_if(F.col("ELEMENT") == e).alias(e) for e in CORE_ELEMENTS]
    other = F.count_if(F.col("ELEMENT").isNotNull() & ~core).alias("OTHER")
    return inventory.groupBy("ID").agg(
        F.min("FIRSTYEAR").alias("FIRSTYEAR"),
        F.max("LASTYEAR").alias("LASTYEAR"),
        F.count(F.lit(1)).alias("ELEMENT_COUNT"),
        *counts,
        other,
    )


def stations_all_core(profile: DataFrame) -> DataFrame:
    """Stations whose inventory lists all five core elements."""
    cond = None
    for e in CORE_ELEMENTS:
        c = F.col(e) > 0
        cond = c if cond is None else cond & c
    return profile.where(cond)


def stations_only_element(profile: DataFrame, element: str = "PRCP") -> DataFrame:
    """Stations whose inventory lists only ``element`` (a core element)."""
    return profile.where((F.col(element) != 0) & (F.col("ELEMENT_COUNT") == F.col(element)))


def core_element_station_counts(inventory: DataFrame) -> DataFrame:
    """Inventory rows per core element, most common first."""
    counts = group_count(filter_in(inventory, "ELEMENT", CORE_ELEMENTS), ["ELEMENT"], "ELEMENT_COUNT")
    return sort_rows(counts, ["ELEMENT_COUNT", "ELEMENT"], [False, True])


def station_catalogue(located: DataFrame, profile: DataFrame) -> DataFrame:
    """Located stations with their inventory profile: 21 columns, one row per station line.

    Stations with no inventory keep null years and counts (zero-filling happens
    inside the profile, before this join).
    """
    return join_summaries(located, [profile], "ID").select(*CATALOGUE_COLUMNS)


def daily_enriched(fields: DataFrame, catalogue: DataFrame, catalogue_rows: int | None = None) -> DataFrame:
    """Every observation with the catalogue's 20 other columns (null when unknown)."""
    cat = catalogue.select(*CATALOGUE_COLUMNS)
    return join_dimension(fields, cat, "ID", "left", catalogue_rows).select(
        *OBSERVATION_FIELDS, *[c for c in CATALOGUE_COLUMNS if c != "ID"])


def orphan_observations(fields: DataFrame, stations: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Observation rows whose ID is in no station line (repeats each kept)."""
    return join_unmatched(fields, distinct_values(stations, ["ID"]), "ID", station_rows)


def orphan_station_ids(fields: DataFrame, stations: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Distinct observation IDs that are in no station line.

    Distinct first: partial aggregation shrinks the archive to one row per
    station per task before anything is shuffled.
    """
    return join_unmatched(distinct_values(fields, ["ID"]), distinct_values(stations, ["ID"]), "ID", station_rows)


def orphan_station_ids_by_difference(fields: DataFrame, stations: DataFrame) -> DataFrame:
    """The same IDs as ``orphan_station_ids``, reached as a distinct set
    difference (observation IDs minus station IDs); the two must agree."""
    return except_distinct(fields.select("ID"), stations.select("ID"))


def inventory_observed_mismatch(typed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Station-element pairs whose inventory years differ from the observed years.

    A pair present on one side only counts as differing.  Keys are matched
    null-safely so a null element pairs with a null element.
    """
    inv = inventory.groupBy("ID", "ELEMENT").agg(
        F.min("FIRSTYEAR").alias("INV_FIRSTYEAR"), F.max("LASTYEAR").alias("INV_LASTYEAR"),
        F.lit(True).alias("_INV"))
    obs = (typed.where(F.col("YEAR").isNotNull())
           .groupBy(F.col("ID").alias("_O_ID"), F.col("ELEMENT").alias("_O_ELEMENT"))
           .agg(F.min("YEAR").alias("OBS_FIRSTYEAR"), F.max("YEAR").alias("OBS_LASTYEAR"), F.lit(True).alias("_OBS")))
    cond = inv["ID"].eqNullSafe(obs["_O_ID"]) & inv["ELEMENT"].eqNullSafe(obs["_O_ELEMENT"])
    j = inv.join(obs, cond, "full_outer")
    differs = (F.col("_INV").isNull() | F.col("_OBS").isNull()
               | ~F.col("INV_FIRSTYEAR").eqNullSafe(F.col("OBS_FIRSTYEAR"))
               | ~F.col("INV_LASTYEAR").eqNullSafe(F.col("OBS_LASTYEAR")))
    return j.where(differs).select(
        F.coalesce(F.col("ID"), F.col("_O_ID")).alias("ID"),
        F.when(F.col("_INV").isNotNull(), F.col("ELEMENT")).otherwise(F.col("_O_ELEMENT")).alias("ELEMENT"),
        "INV_FIRSTYEAR", "INV_LASTYEAR", "OBS_FIRSTYEAR", "OBS_LASTYEAR")


# --- jobs over a snapshot folder ------------------------------------------------


def table_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return table_counts(a.stations, a.countries, a.states, a.inventory)


def stations_without_wmo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations_without_wmo(Archive(spark, tables_dir).stations)


def stations_located_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Archive(spark, tables_dir).located


def station_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_activity(Archive(spark, tables_dir).inventory)


def station_element_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_element_profile(Archive(spark, tables_dir).inventory)


def stations_all_core_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations_all_core(station_element_profile(Archive(spark, tables_dir).inventory))


def stations_only_element_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations_only_element(station_element_profile(Archive(spark, tables_dir).inventory))


def core_element_station_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_element_station_counts(Archive(spark, tables_dir).inventory)


def station_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the catalogue for later jobs, write it as CSV too, and return what was published."""
    published = Archive(spark, tables_dir).published_catalogue
    sink_csv(published, f"{output_dir(spark, 'station_catalogue')}/csv", header=True)
    return published.select(*CATALOGUE_COLUMNS)


def daily_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return daily_enriched(a.fields, a.catalogue, a.station_rows)


def orphan_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return orphan_observations(a.fields, a.stations, a.station_rows)


def orphan_station_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return orphan_station_ids(a.fields, a.stations, a.station_rows)


def orphan_station_ids_by_difference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return orphan_station_ids_by_difference(a.fields, a.stations)


def inventory_observed_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return inventory_observed_mismatch(a.typed, a.inventory)


def load_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed, year-partitioned archive and read it back."""
    from stationlake.sources.archive import load_daily, read_daily

    path = load_daily(Archive(spark, tables_dir).observations, release_dir(spark, "daily", tables_dir))
    return read_daily(spark, path)


def merge_daily_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole observation table, as one load, into the current archive of these tables."""
    from stationlake.sources.archive import archive_dir, merge_revisions, read_current

    path = archive_dir(spark, tables_dir)
    merge_revisions(spark, Archive(spark, tables_dir).observations, path)
    return read_current(spark, path)


def quarantine_bad_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable rows, merge the clean ones into the archive, return the quarantine table."""
    from stationlake.sources.archive import archive_dir, quarantine

    a = Archive(spark, tables_dir)
    path = quarantine(a.observations, a.stations, output_dir(spark, "quarantine"), archive_dir(spark, tables_dir), a.station_rows)
    return spark.read.parquet(path)


# --- expected results as DuckDB SQL ----------------------------------------------

TABLE_COUNTS_SQL = with_ctes("""
SELECT 'stations' AS TABLE_NAME, count(*) AS ROW_COUNT FROM stations
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'states', count(*) FROM states
UNION ALL SELECT 'inventory', count(*) FROM inventory""")

LOAD_STATIONS_SQL = with_ctes("SELECT * FROM stations")
LOAD_COUNTRIES_SQL = with_ctes("SELECT * FROM countries")
LOAD_STATES_SQL = with_ctes("SELECT * FROM states")
LOAD_INVENTORY_SQL = with_ctes("SELECT * FROM inventory")
STATIONS_WITHOUT_WMO_SQL = with_ctes("SELECT * FROM stations WHERE WMO_ID IS NULL")
STATIONS_LOCATED_SQL = with_ctes("SELECT * FROM located")
STATION_ACTIVITY_SQL = with_ctes(
    "SELECT ID, min(FIRSTYEAR) AS FIRSTYEAR, max(LASTYEAR) AS LASTYEAR, count(*) AS ELEMENT_COUNT FROM inventory GROUP BY ID")
STATION_ELEMENT_PROFILE_SQL = with_ctes("SELECT * FROM profile")
STATIONS_ALL_CORE_SQL = with_ctes(
    "SELECT * FROM profile WHERE PRCP > 0 AND SNOW > 0 AND SNWD > 0 AND TMAX > 0 AND TMIN > 0")
STATIONS_ONLY_ELEMENT_SQL = with_ctes("SELECT * FROM profile WHERE PRCP <> 0 AND ELEMENT_COUNT = PRCP")
CORE_ELEMENT_STATION_COUNTS_SQL = with_ctes("""
SELECT ELEMENT, count(*) AS ELEMENT_COUNT FROM inventory
WHERE ELEMENT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY ELEMENT ORDER BY ELEMENT_COUNT DESC, ELEMENT""")
STATION_CATALOGUE_SQL = with_ctes("SELECT * FROM catalogue")
DAILY_ENRICHED_SQL = with_ctes("""
SELECT o.ID, o.DATE, o.ELEMENT, o.VALUE, o.MEASUREMENT_FLAG, o.QUALITY_FLAG, o.SOURCE_FLAG, o.OBSERVATION_TIME,
       c.LATITUDE, c.LONGITUDE, c.ELEVATION, c.STATE, c.STATION_NAME, c.GSN_FLAG, c.HCN_CRN_FLAG, c.WMO_ID,
       c.COUNTRY_CODE, c.COUNTRY_NAME, c.STATE_NAME, c.FIRSTYEAR, c.LASTYEAR, c.ELEMENT_COUNT,
       c.PRCP, c.SNOW, c.SNWD, c.TMAX, c.TMIN, c.OTHER
FROM obs o LEFT JOIN catalogue c ON o.ID = c.ID""", observations=True)
ORPHAN_OBSERVATIONS_SQL = with_ctes("""
SELECT ID, DATE, ELEMENT, VALUE, MEASUREMENT_FLAG, QUALITY_FLAG, SOURCE_FLAG, OBSERVATION_TIME
FROM obs WHERE ID NOT IN (SELECT ID FROM stations WHERE ID IS NOT NULL)""", observations=True)
ORPHAN_STATION_IDS_SQL = with_ctes("""
SELECT DISTINCT ID FROM obs WHERE ID NOT IN (SELECT ID FROM stations WHERE ID IS NOT NULL)""", observations=True)
INVENTORY_OBSERVED_MISMATCH_SQL = with_ctes("""
SELECT coalesce(i.ID, o.ID) AS ID, CASE WHEN i.present THEN i.ELEMENT ELSE o.ELEMENT END AS ELEMENT,
       i.INV_FIRSTYEAR, i.INV_LASTYEAR, o.OBS_FIRSTYEAR, o.OBS_LASTYEAR
FROM (SELECT ID, ELEMENT, min(FIRSTYEAR) AS INV_FIRSTYEAR, max(LASTYEAR) AS INV_LASTYEAR, true AS present
      FROM inventory GROUP BY ID, ELEMENT) i
FULL OUTER JOIN (SELECT ID, ELEMENT, min(YEAR) AS OBS_FIRSTYEAR, max(YEAR) AS OBS_LASTYEAR, true AS present
      FROM obs WHERE YEAR IS NOT NULL GROUP BY ID, ELEMENT) o
  ON i.ID IS NOT DISTINCT FROM o.ID AND i.ELEMENT IS NOT DISTINCT FROM o.ELEMENT
WHERE i.present IS NULL OR o.present IS NULL
   OR i.INV_FIRSTYEAR IS DISTINCT FROM o.OBS_FIRSTYEAR OR i.INV_LASTYEAR IS DISTINCT FROM o.OBS_LASTYEAR""",
                                            observations=True)
LOAD_DAILY_SQL = with_ctes("""
SELECT ID, DATE, ELEMENT, VALUE, MEASUREMENT_FLAG, QUALITY_FLAG, SOURCE_FLAG, OBSERVATION_TIME, LOADED_AT, YEAR, OBS_DATE
FROM obs""", metadata=False, observations=True)
MERGE_DAILY_REVISIONS_SQL = with_ctes("""
SELECT ID, DATE, ELEMENT, arg_max_null(VALUE, LOADED_AT) AS VALUE,
       arg_max_null(MEASUREMENT_FLAG, LOADED_AT) AS MEASUREMENT_FLAG, arg_max_null(QUALITY_FLAG, LOADED_AT) AS QUALITY_FLAG,
       arg_max_null(SOURCE_FLAG, LOADED_AT) AS SOURCE_FLAG, arg_max_null(OBSERVATION_TIME, LOADED_AT) AS OBSERVATION_TIME,
       any_value(YEAR) AS YEAR, max(LOADED_AT) AS LOADED_AT, count(DISTINCT LOADED_AT) AS VERSIONS
FROM obs GROUP BY ID, DATE, ELEMENT""", metadata=False, observations=True)
QUARANTINE_BAD_OBSERVATIONS_SQL = with_ctes("""
SELECT o.*, CASE WHEN try_strptime(o.date, '%Y%m%d') IS NULL THEN 'bad_date'
                 WHEN NOT coalesce(regexp_full_match(trim(o.value), '[+-]?[0-9]+'), false)
                      OR TRY_CAST(trim(o.value) AS INTEGER) IS NULL THEN 'bad_value'
                 WHEN o.id NOT IN (SELECT ID FROM stations WHERE ID IS NOT NULL) THEN 'unknown_station' END AS REASON
FROM observations o
WHERE try_strptime(o.date, '%Y%m%d') IS NULL
   OR NOT coalesce(regexp_full_match(trim(o.value), '[+-]?[0-9]+'), false)
   OR TRY_CAST(trim(o.value) AS INTEGER) IS NULL
   OR o.id NOT IN (SELECT ID FROM stations WHERE ID IS NOT NULL)""")
