"""Yearly station figures on rows built here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import lines, obs, observations, station_line
from stationlake.plans import indices
from stationlake.plans.series import current_readings
from stationlake.sources.archive import typed_observations


def _current(spark, rows):
    return current_readings(typed_observations(observations(spark, rows)))


def test_days_count_once_whatever_their_revisions(spark):
    rows = [obs("S", "20170105", "PRCP", "1"), obs("S", "20170105", "PRCP", "2", loaded=dt.datetime(2019, 1, 1)),
            obs("S", "20170301", "PRCP", " 3 "), obs("S", "20170302", "PRCP", ""), obs("S", "20170230", "PRCP", "4"),
            obs("S", "20170303", None, "5")]
    got = indices.station_year_element_days(typed_observations(observations(spark, rows))).collect()
    assert [tuple(r) for r in got] == [("S", 2017, "PRCP", 2, dt.date(2017, 1, 5), dt.date(2017, 3, 1))]


def test_wettest_day_is_the_earliest_of_equals_and_follows_revisions(spark):
    rows = [obs("S", "20170105", "PRCP", "90"), obs("S", "20170105", "PRCP", "", loaded=dt.datetime(2019, 1, 1)),
            obs("S", "20170108", "PRCP", "40"), obs("S", "20170107", "PRCP", "40"),
            obs("S", "20180302", "PRCP", "0"), obs("S", "20180301", "PRCP", "0")]
    got = {r["YEAR"]: (r["MAX_PRCP"], r["MAX_DAY"]) for r in indices.annual_max_precipitation(_current(spark, rows)).collect()}
    assert got == {2017: (40, dt.date(2017, 1, 7)), 2018: (0, dt.date(2018, 3, 1))}


def test_return_levels_of_equal_and_rising_maxima(spark):
    maxima = [("SAME", 2000 + i, 7) for i in range(10)] + [("RISES", 2000 + i, 10 * i) for i in range(10)] + [("FEW", 2000 + i, i) for i in range(9)]
    got = {r["ID"]: r for r in indices.precipitation_return_levels(spark.createDataFrame(maxima, "ID string, YEAR int, MAX_PRCP int")).collect()}
    assert set(got) == {"SAME", "RISES"}
    assert tuple(got["SAME"])[1:] == (10, 7.0, 0.0, 7.0, 7.0, 7.0)
    # mean 45, second moment 2850 / 90, so the scale is (190 / 3 - 45) / ln 2
    assert got["RISES"]["SCALE"] == pytest.approx(26.4494, abs=1e-3)
    assert got["RISES"]["LEVEL_10"] > got["RISES"]["LOCATION"] > 0


def test_indices_of_a_year_with_gaps(spark):
    rain = {"20170101": "20", "20170102": "30", "20170104": "150", "20170105": "10", "20170106": "10", "20170107": "9"}
    rows = [obs("S", d, "PRCP", v) for d, v in rain.items()] + [obs("S", "20170101", "TMIN", "-1"), obs("S", "20170102", "TMIN", "0")]
    rows += [obs("S", "20180101", "TMAX", "251")]
    got = {r["YEAR"]: tuple(r)[2:] for r in indices.climate_indices(_current(spark, rows)).collect()}
    # wettest: 1 to 5 January, 20 + 30 + 150 + 10
    assert got[2017] == (1, None, None, 0, 1, 210, 3)
    assert got[2018] == (None, 0, 1, None, None, None, None)


def test_snow_seasons_follow_the_hemisphere(spark):
    stations = lines(spark, [station_line("N", 50.0, 1.0), station_line("S", -50.0, 1.0), station_line("X")])
    rows = [obs(s, d, "SNWD", "5") for s in ("N", "S", "X") for d in ("20161231", "20170101", "20170103")]
    got = sorted(tuple(r) for r in indices.snow_season_extent_by_hemisphere(_current(spark, rows), indices.station_latitudes(stations)).collect())
    day = dt.date
    assert got == [("N", day(2016, 7, 1), day(2016, 12, 31), day(2017, 1, 3), 3, 2),
                   ("S", day(2016, 1, 1), day(2016, 12, 31), day(2016, 12, 31), 1, 1),
                   ("S", day(2017, 1, 1), day(2017, 1, 1), day(2017, 1, 3), 2, 1)]
