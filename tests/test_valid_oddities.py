"""Valid but unusual input: constant series, moved stations, points past a pole, text that CSV could change."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from stationlake.plans import climate, coverage, estimates, series
from stationlake.sources import archive
from stationlake.sources.layouts import RAW_OBSERVATION_SCHEMA
from stationlake.sources.readers import scan_csv_parts
from stationlake.sources.sinks import sink_csv

STATION = "ID string, STATION_NAME string, LATITUDE double, LONGITUDE double"


def test_a_constant_series_has_no_line_and_no_deviation(spark):
    days = spark.range(196, numPartitions=4).select(F.lit("A").alias("ID"), F.date_add(F.lit("2001-01-01").cast("date"), F.col("id").cast("int")).alias("DAY"),
                                                    F.lit(0.1).alias("TMIN"), (F.col("id") % 7).cast("double").alias("TMAX"))
    assert estimates.tmax_from_tmin_model(days).count() == 0
    current = spark.range(196, numPartitions=4).select(F.lit("A").alias("ID"), F.lit("2001-01-05").cast("date").alias("DAY"), F.lit("TMAX").alias("ELEMENT"), F.lit(1).alias("VALUE"))
    assert {r["Z"] for r in series.daily_temperature_anomalies(current).collect()} == {None}


def test_a_reading_of_a_station_with_two_lines_counts_once(spark):
    typed = spark.createDataFrame([("NZ1", "20010101", e, 5, None, None, None, None, 2001) for e in ("TMAX", "PRCP", "TAVG")],
                                  "ID string, DATE string, ELEMENT string, VALUE int, MEASUREMENT_FLAG string, QUALITY_FLAG string, SOURCE_FLAG string, OBSERVATION_TIME string, YEAR int")
    lines = spark.createDataFrame([("NZ1", "NZ", "New Zealand", "OLD", -40.0), ("NZ1", "NZ", "New Zealand", "NEW", -40.1)],
                                  "ID string, COUNTRY_CODE string, COUNTRY_NAME string, STATION_NAME string, LATITUDE double")
    assert [r["N"] for r in estimates.approx_temperature_percentiles(typed, lines).collect()] == [1]
    assert [r["OBSERVATIONS"] for r in coverage.zone_element_counts(typed, lines).collect()] == [1]
    assert [r["STATION_NAME"] for r in climate.country_temperatures(typed, lines).collect()] == ["NEW"]


def test_text_survives_csv(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate([" 0700", "x ", "", None, 'say "so"', "a,b", "two\nlines", "back\\slash", '\\"'])]
    table = spark.createDataFrame(rows, "n int, t string")
    back = scan_csv_parts(spark, sink_csv(table, str(tmp_path / "text")), table.schema)
    assert sorted((r["n"], r["t"]) for r in back.collect()) == rows


def test_an_empty_archive_loads(spark, tmp_path):
    path = archive.load_daily(spark.createDataFrame([], RAW_OBSERVATION_SCHEMA), str(tmp_path / "none"))
    assert archive.read_daily(spark, path).count() == 0


def test_revisions_of_one_key_cost_in_line_with_their_number(spark):
    def state(copies: int) -> float:
        raw = spark.range(copies).select(F.lit("A").alias("ID"), F.lit("20010101").alias("DATE"), F.lit("TMAX").alias("ELEMENT"), F.col("id").cast("int").alias("VALUE"),
                                         *[F.lit(None).cast("string").alias(c) for c in ("MEASUREMENT_FLAG", "QUALITY_FLAG", "SOURCE_FLAG", "OBSERVATION_TIME")],
                                         F.timestamp_seconds("id").cast("timestamp_ntz").alias("LOADED_AT"))
        began = time.time()
        row = archive.revision_state(raw).first()
        assert (row["VALUE"], row["VERSIONS"]) == (copies - 1, copies)
        return time.time() - began

    state(1_000)
    assert state(40_000) < 8 * max(0.5, state(10_000))
