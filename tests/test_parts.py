"""Parts of equal size, whatever the number of rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from builders import obs, observations
from stationlake.operators import parts
from stationlake.operators.joins import join_dimension
from stationlake.plans import series
from stationlake.plans.catalogue import daily_enriched
from stationlake.sources import archive, csv_archive
from stationlake.sources.layouts import CATALOGUE_COLUMNS
from stationlake.streaming import streams


def _sizes(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_part_count_follows_the_rows():
    assert [parts.part_count(n) for n in (0, 1, 250_001, 100_000_000, 2_000_000_000)] == [1, 1, 2, 200, 500]


def test_a_busy_year_is_spread_evenly_and_small_years_share_a_part(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 1000)
    # made-up rows: 9,000 in 2017, 100 in each of ten years, 50 without a year
    years = F.when(F.col("id") < 9000, 2017).when(F.col("id") < 10_000, (F.col("id") % 10 + 1900).cast("int"))
    df = spark.range(10_050).select("id", years.alias("y"))
    counts = {r["y"]: r["count"] for r in df.groupBy("y").count().collect()}
    dealt = parts.gather_years(df, "y", ["id"], counts, "part")
    sizes = _sizes(dealt)
    assert sum(sizes) == 10_050 and len(sizes) == 11 and max(sizes) < 1200
    assert dealt.where("y < 1910").select("part").distinct().count() <= 2


def test_a_merge_of_many_rows_sorts_them_once(spark):
    rows = [obs("NZ000000001", "20170101", "PRCP", str(n), loaded=dt.datetime(2017, 2, n)) for n in range(1, 5)]
    raw = observations(spark, rows)
    merged = archive.revision_state(archive.typed_observations(raw), archive.rows_by_year(raw, "date"))
    plan = _plan(merged)
    assert plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan
    assert [(r["VALUE"], r["VERSIONS"]) for r in merged.collect()] == [(4, 4)]


def test_a_merge_deals_out_what_is_stored_and_what_arrives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 2)
    loads = [[obs(f"NZ{k:09d}", f"{year}0101", "PRCP", "1", loaded=dt.datetime(2017, 2, n)) for k in range(5) for year in (1999, 2017)] for n in (1, 2)]
    root = str(tmp_path / "archive")
    for load in loads:
        archive.merge_revisions(spark, observations(spark, load), root)
    assert [(r["VERSIONS"], r["count"]) for r in archive.read_current(spark, root).groupBy("VERSIONS").count().collect()] == [(2, 10)]


def test_yearly_csv_is_written_in_parts_sized_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 100)
    rows = [obs(f"NZ{k:09d}", "20170101", "PRCP", "1", loaded=dt.datetime(2017, 2, 1)) for k in range(1000)]
    root = csv_archive.export_yearly_csv(observations(spark, rows), str(tmp_path / "csv"), [2016, 2017])
    back = csv_archive.read_yearly_csv(spark, root, [2017])
    per_file = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 1000 and len(per_file) == 10 and max(per_file) < 200


def test_station_years_are_shuffled_once_in_parts_sized_by_rows(spark):
    typed = archive.typed_observations(observations(spark, [obs("NZ000000001", "20170101", "PRCP", "0", loaded=dt.datetime(2017, 2, 1))]))
    plan = _plan(series.longest_dry_spell(series.current_readings(typed, ["PRCP"], 10_000_000)))
    assert plan.count("Exchange") == 1 and re.search(r"hashpartitioning\(ID#\d+, YEAR#\d+, 40\)", plan)


def test_completeness_counts_days_in_parts_sized_by_rows(spark):
    typed = archive.typed_observations(observations(spark, [obs("NZ000000001", "20170101", "PRCP", "0", loaded=dt.datetime(2017, 2, 1))]))
    plan = _plan(series.station_year_completeness(typed, 10_000_000))
    assert plan.count("Exchange") == 1 and re.search(r"hashpartitioning\(ID#\d+, YEAR#\d+, 40\)", plan)


def test_a_dimension_too_large_to_broadcast_is_joined_without_sorting_the_facts(spark):
    facts = spark.createDataFrame([("A", 1), ("B", 2)], "ID string, V int")
    names = spark.createDataFrame([("A", "ALPHA")], "ID string, NAME string")
    joined = join_dimension(facts, names, "ID", "left", dim_rows=1000, limit=100)
    assert "ShuffledHashJoin" in _plan(joined) and "Sort [" not in _plan(joined)
    assert sorted(map(tuple, joined.collect())) == [("A", 1, "ALPHA"), ("B", 2, None)]


def test_observations_are_not_sorted_to_attach_a_large_catalogue(spark):
    fields = archive.observation_fields(observations(spark, [obs("NZ000000001", "20170101", "PRCP", "0", loaded=dt.datetime(2017, 2, 1))]))
    columns = ", ".join(f"{name} string" for name in CATALOGUE_COLUMNS)
    enriched = daily_enriched(fields, spark.createDataFrame([("NZ000000001",) * len(CATALOGUE_COLUMNS)], columns), 1_000_000)
    assert "ShuffledHashJoin" in _plan(enriched) and "Sort [" not in _plan(enriched)
    assert enriched.count() == 1


def _one_busy_year(spark):
    return observations(spark, [obs(f"NZ{k:09d}", "20170101", "PRCP", "1", loaded=dt.datetime(2017, 1, 2)) for k in range(1000)])


def test_rows_on_time_are_merged_in_parts_sized_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 50)
    _one_busy_year(spark).write.parquet(str(tmp_path / "in"))
    stream = streams.observation_stream(spark, str(tmp_path / "in"))
    streams.late_stream(stream, str(tmp_path / "late"), str(tmp_path / "archive"), str(tmp_path / "progress")).awaitTermination()
    current = archive.read_current(spark, str(tmp_path / "archive"))
    assert current.count() == 1000 and len(current.inputFiles()) == 20


def test_clean_rows_are_merged_in_parts_sized_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 50)
    raw, root = _one_busy_year(spark), str(tmp_path / "archive")
    archive.quarantine(raw, raw.select(F.col("id").alias("ID")).where("ID > 'NZ000000009'"), str(tmp_path / "bad"), root)
    current = archive.read_current(spark, root)
    assert current.count() == 990 and len(current.inputFiles()) == 20
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 10
