"""Typed archive, revision merges and the streaming jobs, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import code_line, lines, obs, observations, station_line
from stationlake.plans.catalogue import stations_located
from stationlake.plans.climate import rainfall_by_country_year
from stationlake.sources import archive, corrections
from stationlake.sources.metadata import load_countries, load_states, load_stations
from stationlake.streaming import streams

T0 = dt.datetime(2017, 1, 5)
T1 = dt.datetime(2017, 3, 1)
T2 = dt.datetime(2018, 1, 1)

LOAD_A = [
    obs("NZ000000001", "20170101", "PRCP", "1", loaded=T0),
    obs("NZ000000001", "20170101", "PRCP", "1", loaded=T0),  # same load delivered twice
    obs("NZ000000001", "20170102", "TMAX", "250", loaded=T0),
    obs("US000000002", "19991231", "PRCP", "7", loaded=T0),
]
LOAD_B = [
    obs("NZ000000001", "20170101", "PRCP", "4", qflag=None, loaded=T1),  # a revision
    obs("NZ000000001", "20170103", "PRCP", " 9", loaded=T1),
    obs("US000000002", "19991231", "PRCP", "", loaded=T1),  # revised to no value
]
LOAD_C = [
    obs("NZ000000001", "20170102", "TMAX", "251", qflag="I", loaded=T2),
    obs("XX000000009", "20170230", "PRCP", "3", loaded=T2),
]


def _table(df):
    return {(r["ID"], r["DATE"], r["ELEMENT"]): (r["VALUE"], r["QUALITY_FLAG"], r["LOADED_AT"], r["VERSIONS"])
            for r in df.collect()}


def _merge_all(spark, tmp_path, loads, name):
    path = str(tmp_path / name)
    for load in loads:
        archive.merge_revisions(spark, observations(spark, load), path)
    return _table(archive.read_current(spark, path))


def test_merge_any_order_and_replay_gives_one_table(spark, tmp_path):
    want = _table(archive.current_archive(observations(spark, LOAD_A + LOAD_B + LOAD_C)))
    assert want[("NZ000000001", "20170101", "PRCP")] == (4, None, T1, 2)
    assert want[("US000000002", "19991231", "PRCP")] == (None, None, T1, 2)
    assert want[("NZ000000001", "20170102", "TMAX")] == (251, "I", T2, 2)
    assert len(want) == 5
    assert _merge_all(spark, tmp_path, [LOAD_A, LOAD_B, LOAD_C], "abc") == want
    assert _merge_all(spark, tmp_path, [LOAD_C, LOAD_A, LOAD_B], "cab") == want
    assert _merge_all(spark, tmp_path, [LOAD_A + LOAD_C, LOAD_B, LOAD_A, LOAD_B], "replay") == want


@pytest.mark.parametrize("merged", [lambda raw: archive.revision_state(archive.typed_observations(raw)), lambda raw: corrections._last_changes(corrections._arrivals(raw))],
                         ids=["revisions", "corrections"])
def test_one_shuffle_serves_the_merge_and_the_files_by_year(spark, merged):
    plan = merged(observations(spark, LOAD_A + LOAD_B))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Exchange hashpartitioning(YEAR" in plan


def test_load_daily_round_trip_keeps_every_row(spark, tmp_path):
    raw = observations(spark, LOAD_A + LOAD_B + LOAD_C)
    path = archive.load_daily(raw, str(tmp_path / "daily"))
    back = archive.read_daily(spark, path)
    assert back.columns == archive.DAILY_COLUMNS
    assert back.count() == raw.count()
    bad = back.where(F.col("DATE") == "20170230").first()
    assert bad["YEAR"] == 2017 and bad["OBS_DATE"] is None
    archive.load_daily(raw, path)  # a rerun overwrites
    assert archive.read_daily(spark, path).count() == raw.count()
    assert sorted(r["YEAR"] for r in archive.read_daily(spark, path).select("YEAR").distinct().collect()) == [1999, 2017]


def test_year_filter_prunes_partitions_of_the_typed_archive(spark, tmp_path):
    from stationlake.plans.observations import observation_count

    path = archive.load_daily(observations(spark, LOAD_A + LOAD_B + LOAD_C), str(tmp_path / "daily"))
    counted = observation_count(archive.read_daily(spark, path), [2017])
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(YEAR" in plan and "YEAR#" in plan
    assert counted.first()["ROW_COUNT"] == 7


def test_quarantine_reasons_in_order(spark, tmp_path):
    rows = [
        obs("NZ000000001", "20170230", "PRCP", "x"),  # bad date wins over bad value
        obs("NZ000000001", "20170101", "PRCP", "1e3"),
        obs("XX000000009", "20170101", "PRCP", "5"),
        obs("NZ000000001", "20170101", "PRCP", "-5"),
        obs("NZ000000001", None, "PRCP", "5"),
    ]
    stations = load_stations(lines(spark, [station_line("NZ000000001", -41.0, 174.0, 1.0, None, "A")]))
    q = str(tmp_path / "q")
    clean = str(tmp_path / "archive")
    archive.merge_revisions(spark, observations(spark, [obs("NZ000000001", "20170102", "PRCP", "7")]), clean)
    archive.quarantine(observations(spark, rows), stations, q, clean, 1)
    got = sorted((r["id"], r["date"] or "", r["REASON"]) for r in spark.read.parquet(q).collect())
    assert got == sorted([("NZ000000001", "20170230", "bad_date"), ("NZ000000001", "20170101", "bad_value"),
                          ("XX000000009", "20170101", "unknown_station"), ("NZ000000001", "", "bad_date")])
    assert {(r["DATE"], r["VALUE"]) for r in archive.read_current(spark, clean).collect()} == {("20170101", -5), ("20170102", 7)}


def _land(spark, folder, i, load):
    observations(spark, load).coalesce(1).write.parquet(str(folder / f"part{i}"))


def test_stream_ingest_survives_restart(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    out, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    _land(spark, landing, 0, LOAD_A)
    streams.ingest_stream(streams.observation_stream(spark, str(landing) + "/*"), out, ckpt).awaitTermination()
    _land(spark, landing, 1, LOAD_B)
    _land(spark, landing, 2, LOAD_C)
    # a restart from the same checkpoint picks up only the new loads
    streams.ingest_stream(streams.observation_stream(spark, str(landing) + "/*", max_files_per_trigger=1),
                          out, ckpt).awaitTermination()
    want = _table(archive.current_archive(observations(spark, LOAD_A + LOAD_B + LOAD_C)))
    assert _table(archive.read_current(spark, out)) == want


def test_stream_aggregates_equal_batch_results(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    stations = load_stations(lines(spark, [station_line("NZ000000001", -41.0, 174.0, 1.0, None, "A"),
                                           station_line("US000000002", 40.0, -100.0, 1.0, None, "B")]))
    located = stations_located(stations, load_countries(lines(spark, [code_line("NZ", "New Zealand")])),
                               load_states(lines(spark, [code_line("SA", "SOUTH")])), 10)
    rain_out, rain_ckpt = str(tmp_path / "rain"), str(tmp_path / "rain_ckpt")
    flag_out, flag_ckpt = str(tmp_path / "flags"), str(tmp_path / "flag_ckpt")
    for i, load in enumerate([LOAD_A, LOAD_B, LOAD_C]):
        _land(spark, landing, i, load)
        src = streams.observation_stream(spark, str(landing) + "/*")
        streams.rainfall_stream(src, located, rain_out, rain_ckpt, 10).awaitTermination()
        streams.flag_count_stream(streams.observation_stream(spark, str(landing) + "/*"),
                                  flag_out, flag_ckpt).awaitTermination()
    everything = observations(spark, LOAD_A + LOAD_B + LOAD_C)
    batch = {(r["YEAR"], r["COUNTRY_CODE"]): r["AVERAGE_RAINFALL"]
             for r in rainfall_by_country_year(archive.typed_observations(everything), located, 10).collect()}
    streamed = {(r["YEAR"], r["COUNTRY_CODE"]): r["AVERAGE_RAINFALL"] for r in spark.read.parquet(rain_out).collect()}
    assert streamed == batch
    assert {r["QUALITY_FLAG"]: r["count"] for r in spark.read.parquet(flag_out).collect()} == {"I": 1}


def test_late_rows_depend_only_on_the_row(spark, tmp_path):
    rows = [
        obs("A", "20170101", "PRCP", "1", loaded=dt.datetime(2017, 1, 31, 0, 0, 0)),  # exactly 30 days: late
        obs("A", "20170102", "PRCP", "1", loaded=dt.datetime(2017, 1, 31, 23, 59, 59)),  # 29 days: on time
        obs("A", "20170230", "PRCP", "1", loaded=dt.datetime(2018, 1, 1)),  # no real date: never late
        obs("A", "20100101", "PRCP", "1", loaded=dt.datetime(2012, 6, 1, 12)),
    ]
    tagged = {r["date"]: (r["IS_LATE"], r["LAG_DAYS"]) for r in streams.lateness(observations(spark, rows)).collect()}
    assert tagged["20170101"] == (True, 30)
    assert tagged["20170102"] == (False, 29)
    assert tagged["20170230"][0] is False
    assert tagged["20100101"] == (True, 882)
    landing = tmp_path / "in"
    landing.mkdir()
    _land(spark, landing, 0, rows[:2])
    late, on_time, ckpt = str(tmp_path / "late"), str(tmp_path / "ok"), str(tmp_path / "ckpt")
    streams.late_stream(streams.observation_stream(spark, str(landing) + "/*"), late, on_time, ckpt).awaitTermination()
    _land(spark, landing, 1, rows[2:])
    streams.late_stream(streams.observation_stream(spark, str(landing) + "/*"), late, on_time, ckpt).awaitTermination()
    got = sorted((r["date"], r["LAG_DAYS"]) for r in streams.read_late(spark, late).collect())
    assert got == [("20100101", 882), ("20170101", 30)]
    assert {r["DATE"] for r in archive.read_current(spark, on_time).collect()} == {"20170102", "20170230"}


def test_a_merge_that_stops_before_the_switch_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "archive")
    archive.merge_revisions(spark, observations(spark, LOAD_A), path)
    before = _table(archive.read_current(spark, path))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(archive, "switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            archive.merge_revisions(spark, observations(spark, LOAD_B), path)
    assert _table(archive.read_current(spark, path)) == before
    archive.merge_revisions(spark, observations(spark, LOAD_B), path)
    assert _table(archive.read_current(spark, path)) == _table(archive.current_archive(observations(spark, LOAD_A + LOAD_B)))


def test_readers_of_an_earlier_release_keep_their_rows(spark, tmp_path):
    path = str(tmp_path / "archive")
    archive.merge_revisions(spark, observations(spark, LOAD_A), path)
    early = archive.read_current(spark, path)
    want = _table(early)
    archive.merge_revisions(spark, observations(spark, [*LOAD_B, obs("A", "x", "PRCP", "1")]), path)
    assert _table(early) == want
    assert ("A", "x", "PRCP") in _table(archive.read_current(spark, path))
