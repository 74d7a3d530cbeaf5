"""The typed observation archive: parsing, year-partitioned storage, revisions
and validation.

Raw observation rows arrive as text.  ``typed_observations`` gives them their
typed, upper-case form; ``load_daily`` publishes that by YEAR so later jobs
prune whole years; ``merge_revisions`` keeps one current row
per station, date and element in a persistent table that can be updated load by
load; ``quarantine`` sets aside rows that cannot be used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import observation_date, observation_year, parse_integer
from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.parts import gather_years
from stationlake.sources.layouts import OBSERVATION_FIELDS, RAW_OBSERVATION_SCHEMA
from stationlake.sources.releases import publish, published_parts, read_published, release_dir, switch, write_part, year_part

KEY = ["ID", "DATE", "ELEMENT"]

# Typed archive columns in published order.
DAILY_COLUMNS = OBSERVATION_FIELDS + ["LOADED_AT", "YEAR", "OBS_DATE"]

# Current-archive columns in published order; ARRIVALS is kept in storage only.
CURRENT_COLUMNS = OBSERVATION_FIELDS + ["YEAR", "LOADED_AT", "VERSIONS"]


def observation_fields(raw: DataFrame) -> DataFrame:
    """The eight observation fields, upper-case, VALUE parsed as an integer."""
    return raw.select(
        F.col("id").alias("ID"),
        F.col("date").alias("DATE"),
        F.col("element").alias("ELEMENT"),
        parse_integer("value").alias("VALUE"),
        F.col("measurement_flag").alias("MEASUREMENT_FLAG"),
        F.col("quality_flag").alias("QUALITY_FLAG"),
        F.col("source_flag").alias("SOURCE_FLAG"),
        F.col("observation_time").alias("OBSERVATION_TIME"),
    )


def typed_observations(raw: DataFrame) -> DataFrame:
    """Every raw row, typed: VALUE int, YEAR from the date text, OBS_DATE parsed."""
    return raw.select(
        F.col("id").alias("ID"),
        F.col("date").alias("DATE"),
        F.col("element").alias("ELEMENT"),
        parse_integer("value").alias("VALUE"),
        F.col("measurement_flag").alias("MEASUREMENT_FLAG"),
        F.col("quality_flag").alias("QUALITY_FLAG"),
        F.col("source_flag").alias("SOURCE_FLAG"),
        F.col("observation_time").alias("OBSERVATION_TIME"),
        F.col("loaded_at").alias("LOADED_AT"),
        observation_year("date").alias("YEAR"),
        observation_date("date").alias("OBS_DATE"),
    )


DAILY, CURRENT = "daily", "current"  # names of the published tables


def load_daily(raw: DataFrame, path: str) -> str:
    """Publish every raw row, typed and split by YEAR, in place of what was there."""
    publish(raw.sparkSession, path, {DAILY: typed_observations(raw)}, by_year=[DAILY])
    return path


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read the year-partitioned archive back in published column order."""
    schema = typed_observations(spark.createDataFrame([], RAW_OBSERVATION_SCHEMA)).schema
    return read_published(spark, path, DAILY, schema).select(*DAILY_COLUMNS)


def latest_values(typed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Current VALUE per (ID, DATE, ELEMENT): the one of the latest arrival.

    Rows equal in key and arrival are equal, so the choice is deterministic.
    The aggregate buffers are fixed-width, so Spark uses a hash aggregate.
    Columns that follow from the key can be kept.
    """
    return typed.groupBy(*keep, *KEY).agg(F.max_by("VALUE", "LOADED_AT").alias("VALUE"))


_PAYLOAD = ["VALUE", "MEASUREMENT_FLAG", "QUALITY_FLAG", "SOURCE_FLAG", "OBSERVATION_TIME"]


def revision_state(typed: DataFrame, sizes: dict[int | None, int] | None = None) -> DataFrame:
    """Reduce typed rows to one current row per key plus the arrivals seen.

    One window by key finds the latest arrival's row and the set of arrival
    times, so its cost grows in line with the deliveries of a key.  ARRIVALS
    (not just a count) is what makes merging idempotent: replaying a load adds
    no new arrival.  ``sizes`` (``rows_by_year``) keeps the tasks of a large
    table small.
    """
    return _latest_per_key(typed, F.collect_set("LOADED_AT"), F.sort_array("_SEEN"), sizes)


SLOTS = 8  # parts of a year that different tasks may work on


def rows_by_year(rows: DataFrame, date: str = "DATE") -> dict[int | None, int]:
    """Rows of each year; at most one entry for each calendar year."""
    return {r["YEAR"]: r["count"] for r in rows.groupBy(observation_year(date).alias("YEAR")).count().collect()}


def gather_by_year(rows: DataFrame, sizes: dict[int | None, int] | None = None) -> DataFrame:
    """Bring the rows of each key together, and those of a year into a few tasks, as YEAR and _SLOT.

    Grouping by these two and the key, and writing files by year, then need no
    further shuffle.  With the ``sizes`` of all years, every task gets about
    as many rows as the others, few enough to sort them in memory.
    """
    dated = rows.withColumn("YEAR", observation_year("DATE"))
    if sizes:
        return gather_years(dated, "YEAR", ["ID", "DATE"], sizes, "_SLOT")
    return dated.withColumn("_SLOT", F.pmod(F.xxhash64("ID", "DATE"), F.lit(SLOTS))).repartition("YEAR", "_SLOT")


def _latest_per_key(rows: DataFrame, seen: Column, arrivals: Column, sizes: dict[int | None, int] | None) -> DataFrame:
    # one sort serves the choice of the latest row, the arrivals and the files by year
    latest_first = Window.partitionBy("YEAR", "_SLOT", *KEY).orderBy(F.desc("LOADED_AT"))
    whole_key = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = gather_by_year(rows, sizes).withColumns({"_NTH": F.row_number().over(latest_first), "_SEEN": seen.over(whole_key)})
    newest = ranked.where("_NTH = 1").select(*KEY, *_PAYLOAD, "YEAR", "LOADED_AT", arrivals.alias("ARRIVALS"))
    return newest.select(
        *KEY, *_PAYLOAD,
        "YEAR",
        "LOADED_AT",
        F.size("ARRIVALS").cast("bigint").alias("VERSIONS"),
        "ARRIVALS",
    )


def combine_states(a: DataFrame, b: DataFrame, sizes: dict[int | None, int] | None = None) -> DataFrame:
    """Merge two revision states key by key (commutative and idempotent)."""
    cols = [*KEY, "LOADED_AT", *_PAYLOAD, "ARRIVALS"]
    return _latest_per_key(a.select(*cols).unionByName(b.select(*cols)), F.collect_list("ARRIVALS"),
                           F.sort_array(F.array_distinct(F.flatten("_SEEN"))), sizes)


def current_archive(raw: DataFrame) -> DataFrame:
    """One current row per (ID, DATE, ELEMENT) of the raw rows, with VERSIONS."""
    return revision_state(typed_observations(raw)).select(*CURRENT_COLUMNS)


def _state_schema(spark: SparkSession):
    return revision_state(typed_observations(spark.createDataFrame([], RAW_OBSERVATION_SCHEMA))).schema


def archive_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the one current archive of these raw tables lives.  Every job that adds rows merges them into it."""
    return release_dir(spark, "current_archive", tables_dir)


def merge_revisions(spark: SparkSession, batch_raw: DataFrame, archive_path: str) -> None:
    """Upsert one load of raw rows into the persistent current archive.

    The years that the load touches are read, merged and written once into a
    new data folder; a new manifest then puts them in place of the old ones.  A
    stop at any point leaves the archive as it was or as it should be.  Merging
    loads in any order, in any batches, or the same load twice gives the same table.
    """
    parts = published_parts(spark, archive_path)
    sizes = rows_by_year(batch_raw, "date")
    touched = {(CURRENT, year_part(year)) for year in sizes}
    if not touched:
        return
    typed = typed_observations(batch_raw)
    before = {key: load for key, load in parts.items() if key in touched}
    if before:  # each new row is a state of one arrival, so old and new rows are merged at once
        stored = read_published(spark, archive_path, CURRENT, _state_schema(spark), before)
        for row in stored.groupBy("YEAR").count().collect():
            sizes[row["YEAR"]] += row["count"]
        merged = combine_states(stored, typed.withColumn("ARRIVALS", F.array("LOADED_AT")), sizes)
    else:
        merged = revision_state(typed, sizes)
    load = write_part(merged, archive_path, CURRENT, by_year=True, gathered=True)
    switch(spark, archive_path, parts | {key: load for key in touched})


def read_current(spark: SparkSession, archive_path: str) -> DataFrame:
    """The current archive in published column order."""
    return read_published(spark, archive_path, CURRENT, _state_schema(spark)).select(*CURRENT_COLUMNS)


def quarantine_reasons(raw: DataFrame, station_ids: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Every raw row with REASON: the first failing check, or null when it passes.

    Checks in order: ``bad_date`` (no real yyyyMMdd date), ``bad_value`` (no
    integer after trimming spaces), ``unknown_station`` (ID in no station line).
    """
    known = station_ids.select(F.col("ID").alias("_KNOWN_ID")).distinct()
    joined = raw.join(bounded_broadcast(known, station_rows), raw["id"] == F.col("_KNOWN_ID"), "left")
    reason = (F.when(observation_date("date").isNull(), F.lit("bad_date"))
              .when(parse_integer("value").isNull(), F.lit("bad_value"))
              .when(F.col("_KNOWN_ID").isNull(), F.lit("unknown_station")))
    return joined.withColumn("REASON", reason).drop("_KNOWN_ID")


def quarantine(raw: DataFrame, station_ids: DataFrame, quarantine_path: str, archive_path: str,
               station_rows: int | None = None) -> str:
    """Write failing rows (nine raw columns and REASON) to their own table and
    merge the passing rows into the current archive."""
    checked = quarantine_reasons(raw, station_ids, station_rows)
    checked.where(F.col("REASON").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    clean = checked.where(F.col("REASON").isNull()).drop("REASON")
    merge_revisions(raw.sparkSession, clean, archive_path)
    return quarantine_path
