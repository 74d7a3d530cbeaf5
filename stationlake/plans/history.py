"""What changed over time: readings between two moments, and station metadata from delivery to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import trimmed_slice
from stationlake.plans.inputs import Archive
from stationlake.plans.sql_common import station_fields_sql, with_ctes
from stationlake.sources.archive import KEY, typed_observations
from stationlake.sources.layouts import OBSERVATION_FIELDS, STATION_LAYOUT
from stationlake.sources.readers import scan_fixed_width
from stationlake.sources.releases import publish, published_parts, read_published, release_dir

PAYLOAD = [c for c in OBSERVATION_FIELDS if c not in KEY]


def archive_changes(typed: DataFrame, since: str = "2017-01-01", until: str = "2018-01-01") -> DataFrame:
    """The rows that turn the current archive of one moment (UTC) into that of a later one.

    Both states of a key come from one aggregate over the arrivals up to
    ``until``.  CHANGE is ``insert`` or ``update``; keys that arrived again
    unchanged, or were changed back in between, are absent.
    """
    start, end = (F.to_timestamp_ntz(F.lit(t)) for t in (since, until))
    early = F.when(F.col("LOADED_AT") <= start, F.col("LOADED_AT"))
    states = typed.where(F.col("LOADED_AT") <= end).groupBy(*KEY).agg(
        F.max_by(F.struct(*PAYLOAD), "LOADED_AT").alias("_NEW"), F.max_by(F.struct(*PAYLOAD), early).alias("_OLD"), F.max(early).alias("_SINCE"), F.max("LOADED_AT").alias("_UNTIL"))
    added = F.col("_SINCE").isNull()
    changed = states.where(added | ((F.col("_UNTIL") > F.col("_SINCE")) & ~F.col("_NEW").eqNullSafe(F.col("_OLD"))))
    return changed.select(*KEY, F.when(added, "insert").otherwise("update").alias("CHANGE"), "_NEW.*", F.when(~added, F.col("_OLD.VALUE")).alias("OLD_VALUE"))


# --- station metadata ------------------------------------------------------------

HISTORY, DELIVERIES = "history", "deliveries"
FIELDS = [name for name, *_ in STATION_LAYOUT]
HISTORY_SCHEMA = ", ".join([f"{name} {kind}" for name, _, _, kind in STATION_LAYOUT] + ["VALID_FROM date", "VALID_TO date"])


def _versions(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Unbroken runs of equal fields per ID over successive deliveries.

    ``rows`` has one row per ID and delivery with VALID_FROM, which is earlier
    than the delivery where a run goes on from an earlier update.
    """
    # one row for each delivery of the file
    order = Window.orderBy("snapshot_date")
    numbered = deliveries.select("snapshot_date", F.row_number().over(order).alias("_N"), F.lead("snapshot_date").over(order).alias("_NEXT"))
    station = Window.partitionBy("ID").orderBy("_N")
    values = F.struct(*FIELDS)
    goes_on = (F.lag("_N").over(station) == F.col("_N") - 1) & F.lag(values).over(station).eqNullSafe(values)
    runs = rows.join(numbered, "snapshot_date").withColumn("_NEW", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = runs.withColumn("_RUN", F.sum("_NEW").over(station.rowsBetween(Window.unboundedPreceding, 0)))
    ends = runs.groupBy("ID", "_RUN").agg(F.max_by(values, "_N").alias("_V"), F.min("VALID_FROM").alias("VALID_FROM"), F.max_by("_NEXT", "_N").alias("VALID_TO"))
    return ends.select("_V.*", "VALID_FROM", "VALID_TO")


def apply_deliveries(spark: SparkSession, root: str, snapshots: DataFrame) -> None:
    """Bring the station history in ``root`` up to date with deliveries of the stations file.

    ``snapshots`` has the lines of one or more whole deliveries with their
    ``snapshot_date``.  Deliveries up to the last one applied are left out, so
    applying one again changes nothing.  Only versions that were still valid
    take part; closed ones are copied.  Where an ID has several lines in a
    delivery, the greatest in text order counts; lines without an ID don't.
    """
    parts = published_parts(spark, root)
    history = read_published(spark, root, HISTORY, HISTORY_SCHEMA, parts)
    applied = read_published(spark, root, DELIVERIES, "snapshot_date date", parts)
    last = applied.agg(F.max("snapshot_date")).first()[0]
    if last is not None:
        snapshots = snapshots.where(F.col("snapshot_date") > F.lit(last))
    deliveries = snapshots.select("snapshot_date").distinct()
    if deliveries.isEmpty():
        return
    lines = snapshots.groupBy(trimmed_slice("line", 1, 11).alias("_ID"), "snapshot_date").agg(F.max("line").alias("line")).where("_ID IS NOT NULL")
    rows = scan_fixed_width(lines, STATION_LAYOUT, keep=["snapshot_date"]).withColumn("VALID_FROM", F.col("snapshot_date"))
    closed = history.where("VALID_TO IS NOT NULL")
    if last is not None:
        rows = rows.unionByName(history.where("VALID_TO IS NULL").select(*FIELDS, F.lit(last).alias("snapshot_date"), "VALID_FROM"))
    known = deliveries if last is None else deliveries.unionByName(spark.createDataFrame([(last,)], "snapshot_date date"))
    publish(spark, root, {HISTORY: closed.unionByName(_versions(rows, known)), DELIVERIES: applied.unionByName(deliveries)})


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, HISTORY, HISTORY_SCHEMA)


# --- jobs -----------------------------------------------------------------------


def archive_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_changes(typed_observations(Archive(spark, tables_dir).observations))


def station_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all deliveries at hand to the history of these tables' stations."""
    root = release_dir(spark, "station_history", tables_dir)
    apply_deliveries(spark, root, Archive(spark, tables_dir).raw("station_snapshots"))
    return read_history(spark, root)


# --- expected results as DuckDB SQL ----------------------------------------------

_STATE = """SELECT ID, DATE, ELEMENT, VALUE, MEASUREMENT_FLAG, QUALITY_FLAG, SOURCE_FLAG, OBSERVATION_TIME, true AS present
  FROM obs WHERE LOADED_AT <= TIMESTAMP '{}' QUALIFY row_number() OVER (PARTITION BY ID, DATE, ELEMENT ORDER BY LOADED_AT DESC) = 1"""
ARCHIVE_CHANGES_SQL = with_ctes(f"""
SELECT n.ID, n.DATE, n.ELEMENT, CASE WHEN o.present THEN 'update' ELSE 'insert' END AS CHANGE, n.VALUE, n.MEASUREMENT_FLAG,
       n.QUALITY_FLAG, n.SOURCE_FLAG, n.OBSERVATION_TIME, o.VALUE AS OLD_VALUE
FROM ({_STATE.format('2018-01-01')}) n LEFT JOIN ({_STATE.format('2017-01-01')}) o
  ON n.ID IS NOT DISTINCT FROM o.ID AND n.DATE IS NOT DISTINCT FROM o.DATE AND n.ELEMENT IS NOT DISTINCT FROM o.ELEMENT
WHERE o.present IS NULL OR n.VALUE IS DISTINCT FROM o.VALUE OR n.MEASUREMENT_FLAG IS DISTINCT FROM o.MEASUREMENT_FLAG
   OR n.QUALITY_FLAG IS DISTINCT FROM o.QUALITY_FLAG OR n.SOURCE_FLAG IS DISTINCT FROM o.SOURCE_FLAG
   OR n.OBSERVATION_TIME IS DISTINCT FROM o.OBSERVATION_TIME""", metadata=False, observations=True)

STATION_HISTORY_SQL = f"""
WITH deliveries AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next
  FROM (SELECT DISTINCT snapshot_date FROM station_snapshots)),
lines AS (SELECT trim(substr(line, 1, 11)) AS station, snapshot_date, max(line) AS line FROM station_snapshots GROUP BY 1, 2 HAVING station <> ''),
stations AS (SELECT {station_fields_sql()}, snapshot_date FROM lines),
runs AS (SELECT s.*, n, next, n - row_number() OVER (PARTITION BY {', '.join(FIELDS)} ORDER BY n) AS run FROM stations s JOIN deliveries USING (snapshot_date))
SELECT {', '.join(FIELDS)}, min(snapshot_date) AS VALID_FROM, arg_max_null(next, n) AS VALID_TO
FROM runs GROUP BY {', '.join(FIELDS)}, run"""
