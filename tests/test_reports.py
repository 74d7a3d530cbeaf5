"""Edge cases of the further reports on rows built here."""

from __future__ import annotations

import datetime as dt

from builders import obs, observations
from stationlake.plans import reports, series
from stationlake.sources.archive import typed_observations


def test_reporting_changes_mark_gaps_and_single_years(spark):
    rows = [obs("S", f"{y}0601", "WT01", "1") for y in (1990, 1991, 1995)]
    rows += [obs("S", "20000101", "TAVG", "5"), obs("S", "20010101", "TAVG", "")]  # 2001 has no value
    got = sorted((r["ELEMENT"], r["YEAR"], r["CHANGE"], r["GAP_YEARS"])
                 for r in reports.element_reporting_changes(typed_observations(observations(spark, rows))).collect())
    assert got == sorted([("WT01", 1990, "started", None), ("WT01", 1991, "paused", 3),
                          ("WT01", 1995, "resumed", 3), ("WT01", 1995, "stopped", None),
                          ("TAVG", 2000, "started", None), ("TAVG", 2000, "stopped", None)])


def test_snow_season_spans_the_new_year(spark):
    days = [("20161230", "0"), ("20161231", "5"), ("20170101", "7"), ("20170102", "3"), ("20170104", "2"),
            ("20170630", "1"), ("20170701", "4")]
    rows = [obs("S", d, "SNWD", v) for d, v in days]
    cur = series.current_readings(typed_observations(observations(spark, rows)), ["SNWD"])
    got = {r["SEASON"]: r for r in reports.snow_season_extent(cur).collect()}
    s16 = got[2016]
    assert (s16["FIRST_SNOW_DAY"], s16["LAST_SNOW_DAY"], s16["SNOW_DAYS"]) == (
        dt.date(2016, 12, 31), dt.date(2017, 6, 30), 5)
    assert (s16["LONGEST_COVER"], s16["LONGEST_COVER_START"]) == (3, dt.date(2016, 12, 31))
    assert got[2017]["SNOW_DAYS"] == 1


def test_outliers_and_coverage(spark):
    rows = [obs("S", f"2016{m:02d}01", "TMAX", "100") for m in (1,)]
    rows += [obs("S", f"20{y:02d}0115", "TMAX", "100") for y in range(0, 16)]
    rows.append(obs("S", "20170115", "TMAX", "900", qflag="X"))  # made-up spike with a flag
    typed = typed_observations(observations(spark, rows))
    out = reports.value_outliers(typed).collect()
    assert [(r["DATE"], r["QUALITY_FLAG"]) for r in out] == [("20170115", "X")]
    located = spark.createDataFrame([("S", "SS", "Somewhere"), ("T", "SS", "Somewhere")],
                                    "ID string, COUNTRY_CODE string, COUNTRY_NAME string")
    cov = reports.country_year_coverage(typed, located, 2).where("YEAR = 2017").first()
    assert (cov["STATIONS"], cov["COUNTRY_STATIONS"], cov["SHARE"]) == (1, 2, 0.5)
