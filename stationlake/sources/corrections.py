"""An archive that takes corrections in numbered loads, each as a whole or not at all.

A load comes in parts, in any order.  Parts of incomplete loads wait in a table
of their own.  Per station, date and element the archive keeps the last change
of the greatest load, a deletion included, so loads that are completed late,
out of order or twice lead to the same table.  Readings without a correction
come from the observations, where the latest arrival counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import parse_integer
from stationlake.sources.archive import KEY, gather_by_year, rows_by_year, typed_observations
from stationlake.sources.layouts import OBSERVATION_FIELDS
from stationlake.sources.releases import WHOLE, published_parts, read_published, switch, write_part, year_part

CORRECTED, WAITING, APPLIED = "corrected", "waiting", "applied"  # names of the published tables

_TEXT = ["id", "date", "element", "action", "value", "measurement_flag", "quality_flag", "source_flag", "observation_time"]
LOAD_PARTS = f"load_id bigint, part_no int, part_count int, changes array<struct<{', '.join(f'{c}: string' for c in _TEXT)}>>"

_PAYLOAD = [c for c in OBSERVATION_FIELDS if c not in KEY] + ["DELETED"]
_ORDER = ["LOAD_ID", "PART_NO", "PLACE", "LOADED_AT"]  # nulls come first, so any correction is later than an arrival
_STATE = (", ".join(f"{c} {'int' if c == 'VALUE' else 'string'}" for c in OBSERVATION_FIELDS)
          + ", DELETED boolean, LOAD_ID bigint, PART_NO int, PLACE int, LOADED_AT timestamp_ntz, YEAR int")


def _last_changes(rows: DataFrame, sizes: dict[int | None, int] | None = None) -> DataFrame:
    order = F.struct(*_ORDER)
    last = gather_by_year(rows, sizes).groupBy("YEAR", "_SLOT", *KEY).agg(F.max_by(F.struct(*_PAYLOAD), order).alias("_P"), F.max(order).alias("_O"))
    return last.select(*KEY, "_P.*", "_O.*", "YEAR")


def _arrivals(raw: DataFrame) -> DataFrame:
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("LOAD_ID", "bigint"), ("PART_NO", "int"), ("PLACE", "int"))]
    return typed_observations(raw).select(*OBSERVATION_FIELDS, F.lit(False).alias("DELETED"), *none, "LOADED_AT")


def _changes(parts: DataFrame) -> DataFrame:
    """One row for each ``set`` and ``delete`` of these parts; other actions and null changes do nothing."""
    c = parts.select("load_id", "part_no", F.posexplode("changes").alias("PLACE", "_C")).where(F.col("_C.action").isin("set", "delete"))
    fields = [parse_integer("_C.value").alias("VALUE") if name == "VALUE" else F.col(f"_C.{name.lower()}").alias(name) for name in OBSERVATION_FIELDS]
    return c.select(*fields, (F.col("_C.action") == "delete").alias("DELETED"), F.col("load_id").alias("LOAD_ID"),
                    F.col("part_no").alias("PART_NO"), "PLACE", F.lit(None).cast("timestamp_ntz").alias("LOADED_AT"))


def complete_loads(parts: DataFrame) -> DataFrame:
    """(load_id) of the loads whose parts are exactly 1 to their greatest ``part_count``."""
    seen = parts.groupBy("load_id", "part_no").agg(F.max("part_count").alias("n")).groupBy("load_id").agg(
        F.count("*").alias("parts"), F.min("part_no").alias("first"), F.max("part_no").alias("last"), F.max("n").alias("n"))
    return seen.where("first = 1 AND last = n AND parts = n").select("load_id")


def update_corrected(spark: SparkSession, root: str, parts: DataFrame, raw: DataFrame | None = None) -> None:
    """Bring the archive in ``root`` up to date with parts of correction loads and, if given, raw observations.

    The years that change are written anew, then one manifest puts them, the
    waiting parts and the list of applied loads in place together.  So readers
    see all of a load or nothing, and an update that stops changes nothing.
    """
    published = published_parts(spark, root)
    applied = read_published(spark, root, APPLIED, "load_id bigint", published)
    held = read_published(spark, root, WAITING, LOAD_PARTS, published).unionByName(parts.select("load_id", "part_no", "part_count", "changes"))
    held = held.join(applied, "load_id", "left_anti").groupBy("load_id", "part_no").agg(
        F.max("part_count").alias("part_count"), F.max_by("changes", "part_count").alias("changes")).checkpoint()
    complete = complete_loads(held)
    rows = _changes(held.join(complete, "load_id"))
    if raw is not None:
        rows = rows.unionByName(_arrivals(raw))
    sizes = rows_by_year(rows)
    touched = {(CORRECTED, year_part(year)) for year in sizes}
    new = {(WAITING, WHOLE): write_part(held.join(complete, "load_id", "left_anti").select("load_id", "part_no", "part_count", "changes"), root, WAITING),
           (APPLIED, WHOLE): write_part(applied.unionByName(complete), root, APPLIED)}
    if touched:
        before = {key: load for key, load in published.items() if key in touched}
        stored = read_published(spark, root, CORRECTED, _STATE, before)
        for row in stored.groupBy("YEAR").count().collect():
            sizes[row["YEAR"]] += row["count"]
        rows = rows.unionByName(stored.select(*rows.columns))
        new |= dict.fromkeys(touched, write_part(_last_changes(rows, sizes), root, CORRECTED, by_year=True, gathered=True))
    switch(spark, root, published | new)


def read_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The archive as corrected: one row per key that isn't deleted, with the load that last set it."""
    return read_published(spark, root, CORRECTED, _STATE).where("NOT DELETED").select(*OBSERVATION_FIELDS, "LOAD_ID")


def read_waiting(spark: SparkSession, root: str) -> DataFrame:
    """The parts of loads that are not complete yet."""
    return read_published(spark, root, WAITING, LOAD_PARTS)
