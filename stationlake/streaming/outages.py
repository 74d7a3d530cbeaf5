"""Stations that fall silent, found while their observations arrive.

The state is a small table of spells: for each station, the times from first to
last arrival without a silence in between.  A batch's arrivals are merged into
it by joining spells that lie close enough.  That gives the same spells for any
order and size of batches, and for a batch that is read again after a stop.
Outages are the gaps between a station's spells, and the time since the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.plans.sql_common import with_ctes
from stationlake.sources.readers import table_path
from stationlake.sources.releases import publish, read_published
from stationlake.sources.sinks import output_dir
from stationlake.streaming.streams import observation_stream

SPELLS = "spells"
SPELLS_SCHEMA = "ID string, FIRST_ARRIVAL timestamp_ntz, LAST_ARRIVAL timestamp_ntz"


def _silent(before: Column, after: Column, silence_days: int) -> Column:
    """Whether more than ``silence_days`` times 24 hours lie between two UTC times."""
    return after > before + F.make_dt_interval(F.lit(silence_days))


def merged_spells(spells: DataFrame, silence_days: int = 30) -> DataFrame:
    """Spells per station with those joined that no silence parts."""
    order = Window.partitionBy("ID").orderBy("FIRST_ARRIVAL", "LAST_ARRIVAL")
    heard = F.max("LAST_ARRIVAL").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(_silent(heard, F.col("FIRST_ARRIVAL"), silence_days), F.lit(True)).cast("int")
    numbered = spells.withColumn("_NEW", begins).withColumn("_SPELL", F.sum("_NEW").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("ID", "_SPELL").agg(F.min("FIRST_ARRIVAL").alias("FIRST_ARRIVAL"), F.max("LAST_ARRIVAL").alias("LAST_ARRIVAL")).drop("_SPELL")


def outage_stream(stream: DataFrame, root: str, checkpoint: str, silence_days: int = 30) -> StreamingQuery:
    """Merge the arrivals of each micro-batch into the spells published in ``root``.

    The number of spells follows the stations and their outages, not the
    observations, so the table is replaced whole.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # distinct first: a busy station sends many rows at a time, but few times
        arrivals = batch.select(F.col("id").alias("ID"), F.col("loaded_at").alias("FIRST_ARRIVAL")).distinct().withColumn("LAST_ARRIVAL", F.col("FIRST_ARRIVAL"))
        known = read_published(spark, root, SPELLS, SPELLS_SCHEMA)
        publish(spark, root, {SPELLS: merged_spells(known.unionByName(arrivals), silence_days)})

    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def station_outages(spells: DataFrame, silence_days: int = 30) -> DataFrame:
    """(ID, LAST_ARRIVAL, NEXT_ARRIVAL) per outage; NEXT_ARRIVAL is null while it lasts.

    A station's present silence is measured up to the latest arrival of any.
    """
    now = spells.agg(F.max("LAST_ARRIVAL").alias("_NOW"))  # one row
    after = F.lead("FIRST_ARRIVAL").over(Window.partitionBy("ID").orderBy("FIRST_ARRIVAL"))
    gaps = spells.withColumn("NEXT_ARRIVAL", after).join(F.broadcast(now))
    return gaps.where(F.col("NEXT_ARRIVAL").isNotNull() | _silent(F.col("LAST_ARRIVAL"), F.col("_NOW"), silence_days)).select("ID", "LAST_ARRIVAL", "NEXT_ARRIVAL")


def read_outages(spark: SparkSession, root: str, silence_days: int = 30) -> DataFrame:
    return station_outages(read_published(spark, root, SPELLS, SPELLS_SCHEMA), silence_days)


def stream_station_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole observation table once and return the outages as they then stand."""
    out = output_dir(spark, "station_outages")
    outage_stream(observation_stream(spark, table_path(tables_dir, "observations")), out, f"{out}/checkpoint").awaitTermination()
    return read_outages(spark, out)


STREAM_STATION_OUTAGES_SQL = with_ctes("""
SELECT ID, LOADED_AT AS LAST_ARRIVAL, next AS NEXT_ARRIVAL
FROM (SELECT ID, LOADED_AT, lead(LOADED_AT) OVER (PARTITION BY ID ORDER BY LOADED_AT) AS next FROM (SELECT DISTINCT ID, LOADED_AT FROM obs))
WHERE coalesce(next, (SELECT max(LOADED_AT) FROM obs)) > LOADED_AT + INTERVAL 30 DAY""", metadata=False, observations=True)
