"""Histories, outages and comparisons with neighbours, on rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from builders import obs, observations, station_line
from stationlake.plans import history, neighbours, publishing
from stationlake.sources.archive import current_archive, read_current, typed_observations
from stationlake.sources.releases import published_parts, read_published
from stationlake.streaming import outages
from stationlake.streaming.streams import observation_stream


def _day(month: int, day: int = 1) -> dt.date:
    return dt.date(2018, month, day)


# --- station history -------------------------------------------------------------

DELIVERIES = {
    1: [station_line("A", 1.0, 2.0, 3.0, None, "OLD NAME"), station_line("B", 5.0, 5.0), station_line("C", 1.0, 1.0)],
    2: [station_line("A", 1.0, 2.0, 3.0, None, "OLD NAME") + "   ", station_line("B", 5.0, 5.0), station_line("B", 5.0, 6.0), ""],
    3: [station_line("A", 1.0, 2.0, 3.0, None, "NEW NAME"), station_line("B", 5.0, 6.0), station_line("C", 1.0, 1.0)],
    5: [station_line("A", 1.0, 2.0, 3.0, None, "OLD NAME"), station_line("C", 1.0, 1.0), station_line("C", 1.0, 1.0)],
}
# (ID, LONGITUDE, STATION_NAME, VALID_FROM, VALID_TO); the greatest line counts where B has two
VERSIONS = {
    ("A", 2.0, "OLD NAME", _day(1), _day(3)), ("A", 2.0, "NEW NAME", _day(3), _day(5)), ("A", 2.0, "OLD NAME", _day(5), None),
    ("B", 5.0, None, _day(1), _day(2)), ("B", 6.0, None, _day(2), _day(5)), ("C", 1.0, None, _day(1), _day(2)), ("C", 1.0, None, _day(3), None),
}


@pytest.mark.parametrize("steps", [[[1, 2, 3, 5]], [[1], [2], [3], [5]], [[1, 2], [2], [1, 2, 3], [5], [5]]], ids=["at once", "one by one", "some again"])
def test_station_versions(spark, tmp_path, steps):
    root = str(tmp_path / "history")
    for months in steps:
        rows = [(line, _day(m)) for m in months for line in DELIVERIES[m]]
        history.apply_deliveries(spark, root, spark.createDataFrame(rows, "line string, snapshot_date date"))
    found = history.read_history(spark, root).collect()
    assert {(r["ID"], r["LONGITUDE"], r["STATION_NAME"], r["VALID_FROM"], r["VALID_TO"]) for r in found} == VERSIONS
    assert len(found) == len(VERSIONS)


# --- changes between two moments --------------------------------------------------


def test_changes_turn_the_old_archive_into_the_new(spark):
    early, middle, late = dt.datetime(2016, 5, 1), dt.datetime(2017, 5, 1), dt.datetime(2017, 9, 1)
    rows = [obs("A", "20160101", "TMAX", "1", loaded=early), obs("A", "20160101", "TMAX", "2", loaded=middle),                                        # updated
            obs("B", "20160101", "TMAX", "1", loaded=early), obs("B", "20160101", "TMAX", " 1", loaded=middle),                                       # same value
            obs("C", "20160101", "TMAX", "1", loaded=early), obs("C", "20160101", "TMAX", "9", loaded=middle), obs("C", "20160101", "TMAX", "1", loaded=late),  # and back
            obs("D", None, None, "x", loaded=late), obs("E", "20160101", "TMAX", "5", "I", loaded=early), obs("E", "20160101", "TMAX", "5", loaded=late),
            obs("F", "20160101", "TMAX", "1", loaded=dt.datetime(2018, 1, 1)), obs("G", "20160101", "TMAX", "1", loaded=dt.datetime(2018, 1, 1, 0, 0, 1))]
    found = {(r["ID"], r["CHANGE"], r["VALUE"], r["OLD_VALUE"]) for r in history.archive_changes(typed_observations(observations(spark, rows))).collect()}
    assert found == {("A", "update", 2, 1), ("D", "insert", None, None), ("E", "update", 5, 5), ("F", "insert", 1, None)}


# --- releases --------------------------------------------------------------------


def test_release_is_replaced_whole(spark, tmp_path):
    root = str(tmp_path / "release")
    rows = [obs("NZ1", "20160101", "TMAX", "1"), obs("NZ1", "20160102", "TMAX", "x", "I"), obs("XX9", "20160101", "TMAX", "1"), obs("NZ1", "bad", "TMAX", "1")]
    stations = spark.createDataFrame([("NZ1", "NZ", "old"), ("NZ1", "NZ", "other line")], "ID string, COUNTRY_CODE string, STATION_NAME string")

    def report():
        return {tuple(r) for r in publishing.release_report(read_current(spark, root), read_published(spark, root, "catalogue", stations.schema)).collect()}

    for _ in range(2):
        publishing.publish_release(observations(spark, rows), stations, root)
        assert report() == {(2016, 3, 1, 1, 2, 1, 1), (None, 1, 0, 0, 1, 1, 1)}
    publishing.publish_release(observations(spark, rows[:1]), stations.where("false"), root)
    assert report() == {(2016, 1, 0, 0, 1, 0, 0)}
    assert {part for _, part in published_parts(spark, root)} == {"YEAR=2016", ""}


def test_one_year_of_the_release_is_read_alone(spark, tmp_path):
    root = str(tmp_path / "release")
    rows = [obs("A", f"{year}0101", "TMAX", "1") for year in range(2000, 2010)]
    publishing.publish_release(observations(spark, rows), spark.createDataFrame([("A", "A")], "ID string, COUNTRY_CODE string"), root)
    year = read_current(spark, root).where("YEAR = 2004")
    assert year.select("ID", F.col("_metadata.file_path")).distinct().count() == 1
    assert "PartitionFilters: [isnotnull(YEAR" in year._jdf.queryExecution().executedPlan().toString()
    assert read_current(spark, root).count() == current_archive(observations(spark, rows)).count() == 10


# --- outages ---------------------------------------------------------------------


def test_outages_do_not_depend_on_batches(spark, tmp_path):
    start = dt.datetime(2018, 1, 1)
    days = {"A": [0, 30, 61, 61, 200], "B": [0, 29, 58, 87, 116, 145, 174], "C": [199], "D": [100, 0]}
    rows = [obs(sid, "20180101", "TMAX", "1", loaded=start + dt.timedelta(days=d)) for sid, when in days.items() for d in when]
    want = {("A", 30, 61), ("A", 61, 200), ("D", 0, 100), ("D", 100, None)}  # B's last arrival is 26 days old
    random.Random(4).shuffle(rows)
    landing, root, checkpoint = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    landing.mkdir()
    for i in range(0, len(rows), 5):
        observations(spark, rows[i:i + 5]).coalesce(1).write.parquet(str(landing / f"part{i}"))
        # each run goes on from the checkpoint of the one before
        outages.outage_stream(observation_stream(spark, f"{landing}/*", 1), root, checkpoint).awaitTermination()
    found = {(r["ID"], (r["LAST_ARRIVAL"] - start).days, r["NEXT_ARRIVAL"] and (r["NEXT_ARRIVAL"] - start).days) for r in outages.read_outages(spark, root).collect()}
    assert found == want


# --- neighbours ------------------------------------------------------------------


def test_neighbours_at_the_edge_and_across_the_date_line(spark):
    degree = 6371 * 3.141592653589793 / 180
    places = {1: (0.0, 179.9), 2: (0.0, -179.9), 3: (74.9 / degree, 179.9), 4: (75.1 / degree, 179.9), 5: (0.0, 179.9)}
    # two days in June each, the second 20 degrees warmer for station 1 only
    rows = [(s, _day(6, d), lat, lon, 100 + (200 if s == 1 and d == 10 else 0)) for s, (lat, lon) in places.items() for d in (9, 10)]
    rows += [rows[0], (6, _day(6, 9), None, 0.0, 5), (7, _day(6, 9), 0.0, 179.9, None), (8, _day(6, 12), 0.0, 179.9, 0)]
    table = spark.createDataFrame(rows, "station_id bigint, day date, latitude double, longitude double, tmax int")
    found = {(r["STATION_ID"], r["DAY"].day): (r["ANOMALY"], r["NEIGHBOURS"], r["DIFFERENCE"], r["SUSPECT"]) for r in neighbours.neighbour_check(table, limit=99.0).collect()}
    assert found[1, 9] == (-100.0, 3, 100.0, True)
    assert found[1, 10] == (100.0, 3, 100.0, True)
    assert found[2, 9] == (0.0, 2, 0.0, False)  # 22 km from 1 and 5 over the date line, 78 km from 3
    assert found[3, 9] == (0.0, 3, 0.0, False)
    assert found[4, 9] == (0.0, 1, 0.0, False)  # 75.1 km from 1 and 5
    assert found[8, 12] == (0.0, 0, None, False)
    assert len(found) == 11


def _km(a, b) -> float:
    (la, lo), (lb, lp) = ([math.radians(x) for x in place] for place in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def _scattered(draw: random.Random, n: int) -> list[tuple[float, float]]:
    """A crowded town, and places around the date line and the north pole."""
    return ([(51 + draw.random() / 2, draw.random() / 2) for _ in range(n)] + [(draw.uniform(-3, 3), draw.choice([-180, 176]) + draw.uniform(0, 4)) for _ in range(n)]
            + [(draw.uniform(86, 90), draw.uniform(-180, 180)) for _ in range(n)])


def test_crowded_readings_are_checked_without_joining_pairs(spark):
    draw = random.Random(5)
    places = dict(enumerate(_scattered(draw, 25)))
    rows = []
    for s, place in places.items():
        for d in range(-4, 5):
            if draw.random() < 0.7:  # some stations move to another's place on the way
                lat, lon = places[s - 1] if s % 7 == 1 and d > 0 else place
                rows.append((s, _day(7) + dt.timedelta(days=d), lat, lon, draw.randrange(100, 400)))
    months: dict = {}
    for s, day, *_, tmax in rows:
        months.setdefault((s, day.month), []).append(tmax)
    anomaly = {(s, day): tmax - sum(months[s, day.month]) / len(months[s, day.month]) for s, day, *_, tmax in rows}
    want = {}
    for s, day, lat, lon, _ in rows:
        near = [(t, abs(anomaly[s, day] - anomaly[t, other])) for t, other, la, lo, _ in rows if t != s and abs((other - day).days) <= 1 and _km((lat, lon), (la, lo)) <= 75]
        want[s, day] = (len({t for t, _ in near}), round(min((x for _, x in near), default=-1), 6))
    checked = neighbours.neighbour_check(spark.createDataFrame(rows + rows[:9], "station_id bigint, day date, latitude double, longitude double, tmax int"))
    found = checked.collect()
    assert {(r["STATION_ID"], r["DAY"]): (r["NEIGHBOURS"], round(-1 if r["DIFFERENCE"] is None else r["DIFFERENCE"], 6)) for r in found} == want
    assert len(found) == len(want)
    assert "Join" not in checked._jdf.queryExecution().executedPlan().toString()


def _current(spark, rows):
    return spark.createDataFrame(rows, "ID string, ELEMENT string, VALUE int, DAY date, YEAR int")


def test_planted_shift_is_found_in_its_year(spark):
    draw = random.Random(1)
    rows = [(sid, "TMAX", 200 + draw.randrange(-3, 4) + year % 7 + (15 if sid == "S" and year > 1995 else 0), dt.date(year, 7, 1), year) for sid in "STUVW" for year in range(1985, 2010)]
    positions = spark.createDataFrame([(sid, 50.0 + i / 10, 10.0) for i, sid in enumerate("STUVW")] + [("FAR", 0.0, 0.0)], "ID string, LATITUDE double, LONGITUDE double")
    found = {r["ID"]: r for r in neighbours.station_breakpoints(_current(spark, rows), positions).collect()}
    assert found["S"]["LAST_YEAR"] == 1995
    assert found["S"]["YEARS"] == 25
    assert 12 < found["S"]["SHIFT"] < 18
    assert found["S"]["STATISTIC"] == max(r["STATISTIC"] for r in found.values())


def test_shifts_are_measured_against_all_neighbours_without_joining_pairs(spark):
    draw = random.Random(6)
    places = {f"S{i}": place for i, place in enumerate(_scattered(draw, 8))}
    values = {(sid, year): draw.randrange(100, 300) for sid in places for year in range(2000, 2014) if draw.random() < 0.9}
    means = {sid: statistics.mean(v for (s, _), v in values.items() if s == sid) for sid in places}
    want = {}
    for sid, place in places.items():
        near = [t for t in places if t != sid and _km(place, places[t]) <= 300]
        d = {}
        for year in range(2000, 2014):
            theirs = [values[t, year] - means[t] for t in near if (t, year) in values]
            if theirs and (sid, year) in values:
                d[year] = values[sid, year] - means[sid] - statistics.mean(theirs)
        if len(d) >= 10:
            z = [(x - statistics.mean(d.values())) / statistics.pstdev(d.values()) for x in d.values()]
            t, k = max((k * statistics.mean(z[:k]) ** 2 + (len(z) - k) * statistics.mean(z[k:]) ** 2, k) for k in range(1, len(z)))
            want[sid] = (len(d), list(d)[k - 1], round(t, 6))
    positions = spark.createDataFrame([(sid, *place) for sid, place in places.items()], "ID string, LATITUDE double, LONGITUDE double")
    tested = neighbours.station_breakpoints(_current(spark, [(sid, "TMAX", v, dt.date(year, 7, 1), year) for (sid, year), v in values.items()]), positions)
    assert {r["ID"]: (r["YEARS"], r["LAST_YEAR"], round(r["STATISTIC"], 6)) for r in tested.collect()} == want
    assert len(want) > 15
    assert tested._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # stations get their positions


def test_copies_of_a_station_do_not_outweigh_other_cells(spark):
    def world(copies: int) -> tuple:
        ids = ["SOUTH", *[f"NORTH{i}" for i in range(copies)]]
        rows = [(sid, "TMAX", base + (30 if year == 2012 and sid != "SOUTH" else 0), dt.date(year, 1, 5), year) for sid in ids for base in [100] for year in (1990, 2012)]
        positions = spark.createDataFrame([(sid, -2.0 if sid == "SOUTH" else 62.0, 0.0) for sid in ids], "ID string, LATITUDE double, LONGITUDE double")
        return {r["YEAR"]: (round(r["ANOMALY"], 9), r["MONTHS"], r["STATIONS"]) for r in neighbours.global_temperature_anomaly(_current(spark, rows), positions).collect()}

    few, many = world(1), world(8)
    assert few[2012][0] == many[2012][0]
    assert 0 < few[2012][0] < 15  # the northern cell is the smaller one
    assert many[2012][1:] == (1, 9)
    assert few[1990][0] == 0
