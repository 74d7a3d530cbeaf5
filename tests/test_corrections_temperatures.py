"""Correction loads, contradicting readings and temperature trends, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import obs, observations
from stationlake.plans import temperatures
from stationlake.sources import corrections
from stationlake.sources.archive import typed_observations

DAY = "20170101"


def _change(sid, action, value=None, date=DAY):
    return (sid, date, "PRCP", action, value, None, None, "N", None)


# loads 1 and 3 are complete, load 2 lacks its second part until the end
PARTS = {
    "1a": (1, 1, 2, [_change("A", "set", " 10"), _change("B", "delete"), _change("C", "set", "5")]),
    "1b": (1, 2, 2, [_change("C", "delete"), _change("D", "set", "x", date="20160101"), None, _change("A", "merge", "99")]),
    "2a": (2, 1, 2, [_change("A", "set", "20"), _change("E", "set", "7")]),
    "2b": (2, 2, 2, [_change("B", "set", "21"), _change("F", "delete")]),
    "3a": (3, 1, 1, [_change("E", "delete"), _change("B", "set", "30")]),
}
BASE = [obs("A", DAY, "PRCP", "1"), obs("B", DAY, "PRCP", "2"), obs("F", DAY, "PRCP", "6"), obs("G", None, "PRCP", "8")]
WITHOUT_2 = {("A", 10, 1), ("B", 30, 3), ("D", None, 1), ("F", 6, None), ("G", 8, None)}
WITH_2 = {("A", 20, 2), ("B", 30, 3), ("D", None, 1), ("G", 8, None)}


def _parts(spark, names):
    return spark.createDataFrame([PARTS[n] for n in names], corrections.LOAD_PARTS)


def _archive(spark, root):
    return {(r["ID"], r["VALUE"], r["LOAD_ID"]) for r in corrections.read_corrected(spark, root).collect()}


def test_loads_apply_whole_whatever_the_order_of_their_parts(spark, tmp_path):
    root = str(tmp_path / "corrected")
    corrections.update_corrected(spark, root, _parts(spark, ["3a", "1b", "2a"]), observations(spark, BASE))
    assert _archive(spark, root) == {("A", 1, None), ("B", 30, 3), ("F", 6, None), ("G", 8, None)}
    corrections.update_corrected(spark, root, _parts(spark, ["1a", "2a"]))
    assert _archive(spark, root) == WITHOUT_2
    assert {(r["load_id"], r["part_no"]) for r in corrections.read_waiting(spark, root).collect()} == {(2, 1)}
    corrections.update_corrected(spark, root, _parts(spark, ["2b", "1a"]), observations(spark, BASE))
    assert _archive(spark, root) == WITH_2
    assert corrections.read_waiting(spark, root).count() == 0


def test_a_stop_before_the_switch_leaves_no_half_load(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "corrected")
    corrections.update_corrected(spark, root, _parts(spark, ["1a", "1b", "3a"]), observations(spark, BASE))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(corrections, "switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.update_corrected(spark, root, _parts(spark, ["2a", "2b"]))
    assert _archive(spark, root) == WITHOUT_2
    corrections.update_corrected(spark, root, _parts(spark, ["2a", "2b"]))
    assert _archive(spark, root) == WITH_2


def test_contradicting_readings(spark):
    rows = [obs("A", "20170101", "TMAX", "10"), obs("A", "20170101", "TMIN", "20", "I"),  # crossed
            obs("A", "20170102", "TMAX", "260"), obs("A", "20170103", "TMAX", "5"),       # exactly 250 above the day before
            obs("B", "20170102", "TMAX", "900"), obs("B", "20170103", "TMAX", "5")]       # no reading the day before
    rows += [obs("C", f"201701{d:02}", "TMIN", "7") for d in range(1, 31) if d not in (4, 5)][:20] + [obs("C", "20170201", "TMIN", "8")]
    rows += [obs("D", f"201701{d:02}", "TMIN", "7") for d in range(1, 20)]  # one too few
    found = temperatures.quality_recheck(temperatures.flagged_readings(typed_observations(observations(spark, rows)))).collect()
    other = {(r["ID"], r["DAY"].day, r["ELEMENT"], r["FAILED_CHECK"], r["QUALITY_FLAG"]) for r in found if r["FAILED_CHECK"] != "streak"}
    assert other == {("A", 1, "TMAX", "crossed", None), ("A", 1, "TMIN", "crossed", "I"), ("A", 2, "TMAX", "spike", None)}
    assert [r["ID"] for r in found if r["FAILED_CHECK"] == "streak"] == ["C"] * 20


def test_a_trend_survives_gaps_and_an_outlier(spark):
    rows = [("A", "TMAX", 100 * m + 3 * (y - 2000) + (5000 if (y, m) == (2004, 1) else 0), dt.date(y, m, 1), y)
            for y in range(2000, 2012) if y != 2007 for m in (1, 7)]
    rows += [("B", "TMIN", 50, dt.date(y, 1, 1), y) for y in range(2000, 2010)] + [("C", "TMIN", y, dt.date(y, 1, 1), y) for y in range(2000, 2009)]
    current = spark.createDataFrame(rows, "ID string, ELEMENT string, VALUE int, DAY date, YEAR int")
    found = {r["ID"]: r for r in temperatures.station_temperature_trends(current).collect()}
    assert set(found) == {"A", "B"}  # nine years are too few
    assert found["A"]["YEARS"] == 11 and found["A"]["SLOPE"] == pytest.approx(3) and found["A"]["SIGNIFICANT"]
    assert (found["B"]["SLOPE"], found["B"]["Z"], found["B"]["SIGNIFICANT"]) == (0, 0, False)
