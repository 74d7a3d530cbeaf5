"""Structured Streaming versions of the ingest and the running summaries.

* ``ingest_stream``: each micro-batch is merged into the persistent current
  archive with the same idempotent merge the batch job uses, so a batch
  replayed after a restart changes nothing.
* ``rainfall_stream`` and ``flag_count_stream``: streaming aggregates whose
  state lives in the query's checkpoint; every micro-batch rewrites the small
  result table whole, so a replay overwrites rather than adds.
* ``late_stream``: routes rows that arrive long after their date to a late
  table, where each micro-batch writes into a folder named by its batch id, so
  a replay rewrites its own folder only.  The rest is merged into the archive.

All queries read with a declared schema and keep progress in a checkpoint
folder, which must be on storage the whole cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.columns import observation_date, observation_year, parse_integer
from stationlake.operators.joins import bounded_broadcast
from stationlake.plans.inputs import Archive
from stationlake.sources.archive import archive_dir, merge_revisions, read_current
from stationlake.sources.layouts import RAW_OBSERVATION_COLUMNS, RAW_OBSERVATION_SCHEMA
from stationlake.sources.readers import table_path
from stationlake.sources.sinks import output_dir


def observation_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw observation rows from Parquet files.

    ``path`` is a folder that receives new files, or a single Parquet file
    (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(RAW_OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(RAW_OBSERVATION_SCHEMA).parquet(path).inputFiles()
    is_single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if is_single_file:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- continuous ingest ----------------------------------------------------------


def ingest_stream(stream: DataFrame, archive_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Merge each micro-batch of raw rows into the current archive at ``archive_path``."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_revisions(spark, batch, archive_path)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


# --- running aggregates ---------------------------------------------------------


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def rainfall_stream(stream: DataFrame, located: DataFrame, result_path: str, checkpoint: str,
                    station_rows: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Keep mean PRCP per (YEAR, COUNTRY_CODE, COUNTRY_NAME) up to date.

    The station dimension is a static table joined to each micro-batch
    (broadcast when its checked size allows); the sum and count per group are
    the checkpointed state.
    """
    p = stream.where(F.col("element") == "PRCP").select(
        F.col("id").alias("ID"), observation_year("date").alias("YEAR"), parse_integer("value").alias("VALUE"))
    names = located.select(F.col("ID").alias("_L_ID"), "COUNTRY_CODE", "COUNTRY_NAME")
    j = p.join(bounded_broadcast(names, station_rows), F.col("ID") == F.col("_L_ID"), "left")
    agg = j.groupBy("YEAR", "COUNTRY_CODE", "COUNTRY_NAME").agg(F.avg("VALUE").alias("AVERAGE_RAINFALL"))
    writer = (agg.select("COUNTRY_NAME", "YEAR", "AVERAGE_RAINFALL", "COUNTRY_CODE").writeStream
              .outputMode("complete").foreachBatch(_overwrite_table(result_path))
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger_once)


def flag_count_stream(stream: DataFrame, result_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running count of rows per non-null quality flag."""
    agg = (stream.where(F.col("quality_flag").isNotNull())
           .groupBy(F.col("quality_flag").alias("QUALITY_FLAG")).agg(F.count(F.lit(1)).alias("count")))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite_table(result_path))
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger_once)


# --- late-arrival router --------------------------------------------------------


def lateness(rows: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Raw rows with LAG_DAYS and IS_LATE.

    A row is late when it arrived at or after midnight UTC of its date plus
    ``lateness_days``; rows without a real date are never late.  Arrival
    times are UTC wall-clock values, so no session time zone is involved.
    """
    day = observation_date("date")
    due = F.to_timestamp_ntz(F.date_add(day, lateness_days).cast("string"))
    return rows.select(
        *RAW_OBSERVATION_COLUMNS,
        F.datediff(F.to_date("loaded_at"), day).alias("LAG_DAYS"),
        F.coalesce(F.col("loaded_at") >= due, F.lit(False)).alias("IS_LATE"),
    )


def late_stream(stream: DataFrame, late_path: str, archive_path: str, checkpoint: str,
                lateness_days: int = 30, trigger_once: bool = True) -> StreamingQuery:
    """Write late rows (nine raw columns and LAG_DAYS) to ``late_path``, one
    folder per micro-batch, and merge the other rows into the current archive."""
    spark = stream.sparkSession

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = lateness(batch, lateness_days)
        (tagged.where("IS_LATE").drop("IS_LATE").write.mode("overwrite")
         .parquet(f"{late_path}/batch={batch_id}"))
        merge_revisions(spark, tagged.where(~F.col("IS_LATE")).select(*RAW_OBSERVATION_COLUMNS), archive_path)

    writer = stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def read_late(spark: SparkSession, late_path: str) -> DataFrame:
    """The late table without its batch folders."""
    return spark.read.parquet(late_path).select(*RAW_OBSERVATION_COLUMNS, "LAG_DAYS")


# --- jobs: stream the whole observation table once ------------------------------


def _stream_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_stream(spark, table_path(tables_dir, "observations"))


def stream_daily_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = archive_dir(spark, tables_dir)
    q = ingest_stream(_stream_of(spark, tables_dir), path, f"{output_dir(spark, 'stream_daily_ingest')}/checkpoint")
    q.awaitTermination()
    return read_current(spark, path)


def stream_rainfall_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    out = output_dir(spark, "stream_rainfall")
    # The station dimension is joined to every micro-batch: materialise it once
    # (it is one row per station line) instead of re-parsing the lines each time.
    located = a.station_countries.checkpoint(eager=True)
    q = rainfall_stream(_stream_of(spark, tables_dir), located, f"{out}/result", f"{out}/checkpoint",
                        a.station_rows)
    q.awaitTermination()
    return (spark.read.parquet(f"{out}/result")
            .orderBy(F.desc_nulls_last("AVERAGE_RAINFALL"), F.asc_nulls_last("YEAR"),
                     F.asc_nulls_last("COUNTRY_CODE"), F.asc_nulls_last("COUNTRY_NAME")))


def stream_quality_flag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "stream_flags")
    q = flag_count_stream(_stream_of(spark, tables_dir), f"{out}/result", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/result").orderBy(F.desc("count"), F.asc("QUALITY_FLAG"))


def stream_late_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "stream_late")
    q = late_stream(_stream_of(spark, tables_dir), f"{out}/late", archive_dir(spark, tables_dir), f"{out}/checkpoint")
    q.awaitTermination()
    return read_late(spark, f"{out}/late")


# --- expected results as DuckDB SQL ----------------------------------------------

STREAM_LATE_OBSERVATIONS_SQL = """
SELECT id, date, element, value, measurement_flag, quality_flag, source_flag, observation_time, loaded_at,
       CAST(datediff('day', CAST(try_strptime(date, '%Y%m%d') AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS LAG_DAYS
FROM observations
WHERE try_strptime(date, '%Y%m%d') IS NOT NULL
  AND loaded_at >= CAST(CAST(try_strptime(date, '%Y%m%d') AS DATE) + INTERVAL 30 DAY AS TIMESTAMP)"""
