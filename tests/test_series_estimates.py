"""Station series and fitted models against brute-force Python over rows
built here (including revisions and impossible dates)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from builders import lines, obs, observations, station_line
from stationlake.plans import estimates, series
from stationlake.plans.catalogue import stations_located
from stationlake.sources.archive import typed_observations
from stationlake.sources.metadata import load_countries, load_states, load_stations


def _prcp_rows(seed: int):
    rnd = random.Random(seed)
    rows, current = [], {}
    start = dt.date(2015, 11, 20)
    for sid in ("A0000000001", "B0000000002"):
        for k in range(500):
            if rnd.random() < 0.25:
                continue  # a missing day
            day = start + dt.timedelta(days=k)
            v = 0 if rnd.random() < 0.6 else rnd.randint(1, 50)
            t = dt.datetime(2018, 1, 1)
            rows.append(obs(sid, day.strftime("%Y%m%d"), "PRCP", str(v), loaded=t))
            current[(sid, day)] = v
            if rnd.random() < 0.1:  # a later revision of the same day
                v2 = rnd.randint(0, 5)
                rows.append(obs(sid, day.strftime("%Y%m%d"), "PRCP", str(v2), loaded=t + dt.timedelta(days=3)))
                current[(sid, day)] = v2
    rows.append(obs("A0000000001", "20160230", "PRCP", "5"))  # no such day
    return rows, current


@pytest.fixture(scope="module")
def prcp(spark):
    rows, current = _prcp_rows(5)
    return series.current_readings(typed_observations(observations(spark, rows)), ["PRCP"]), current


def test_rolling_30_days_matches_brute_force(prcp):
    cur, current = prcp
    got = {(r["ID"], r["DAY"]): (r["TOTAL_30D"], r["DAYS_30D"]) for r in series.rolling_precipitation_30d(cur).collect()}
    want = {}
    for (sid, day), _ in current.items():
        window = [v for (s, d), v in current.items() if s == sid and 0 <= (day - d).days <= 29]
        want[(sid, day)] = (sum(window), len(window))
    assert got == want


def test_longest_dry_spell_matches_brute_force(prcp):
    cur, current = prcp
    got = {(r["ID"], r["YEAR"]): (r["LONGEST"], r["START_DAY"]) for r in series.longest_dry_spell(cur).collect()}
    by_year = defaultdict(dict)
    for (sid, day), v in current.items():
        by_year[(sid, day.year)][day] = v
    want = {}
    for key, days in by_year.items():
        best, best_start, run, run_start = 0, None, 0, None
        for day in sorted(days):
            if days[day] == 0 and run and (day - prev).days == 1:
                run += 1
            elif days[day] == 0:
                run, run_start = 1, day
            else:
                run = 0
            if run > best:
                best, best_start = run, run_start
            prev = day
        want[key] = (best, best_start)
    assert got == want


def test_year_precipitation_uses_current_rows(prcp):
    cur, current = prcp
    got = {(r["ID"], r["YEAR"]): (r["TOTAL"], r["DAYS"], r["WET_DAYS"])
           for r in series.station_year_precipitation(cur).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for (sid, day), v in current.items():
        w = want[(sid, day.year)]
        w[0] += v
        w[1] += 1
        w[2] += v > 0
    assert got == {k: tuple(v) for k, v in want.items()}


def test_extremes_take_earliest_day(spark):
    rows = [obs("S", "20170101", "TMAX", "30"), obs("S", "20170105", "TMAX", "30"),
            obs("S", "20170103", "TMAX", "-2147483648"), obs("S", "20170104", "TMAX", "-2147483648"),
            obs("S", "20170102", "TMAX", "99", loaded=dt.datetime(2017, 1, 1)),
            obs("S", "20170102", "TMAX", "", loaded=dt.datetime(2017, 2, 1))]  # revised away
    cur = series.current_readings(typed_observations(observations(spark, rows)))
    r = series.station_record_extremes(cur).first()
    assert (r["MAX_VALUE"], r["MAX_DAY"], r["MIN_VALUE"], r["MIN_DAY"]) == (
        30, dt.date(2017, 1, 1), -2147483648, dt.date(2017, 1, 3))


def test_completeness_and_anomalies(spark):
    rows = [obs("S", "20160101", "TMAX", "10", loaded=dt.datetime(2017, 1, 1)), obs("S", "20160101", "TMAX", "12"),
            obs("S", "20160102", "TMAX", "20"), obs("S", "20170101", "TMAX", "30"),
            obs("S", "20170102", "PRCP", "")]
    typed = typed_observations(observations(spark, rows))
    comp = {(r["ELEMENT"], r["YEAR"]): (r["DAYS_REPORTED"], r["DAYS_IN_YEAR"])
            for r in series.station_year_completeness(typed).collect()}
    assert comp == {("TMAX", 2016): (2, 366), ("TMAX", 2017): (1, 365)}
    anomalies = {r["DAY"]: (r["VALUE"], r["ANOMALY"], r["Z"])
                 for r in series.daily_temperature_anomalies(series.current_readings(typed)).collect()}
    values = [12, 20, 30]  # January readings once the revision of 2016-01-01 replaces 10
    assert set(anomalies) == {dt.date(2016, 1, 1), dt.date(2016, 1, 2), dt.date(2017, 1, 1)}
    mu, sd = float(np.mean(values)), float(np.std(values))
    for day, (v, a, z) in anomalies.items():
        assert a == pytest.approx(v - mu) and z == pytest.approx((v - mu) / sd)


def test_regression_and_imputation(spark):
    rnd = random.Random(2)
    rows = []
    for k in range(60):
        day = (dt.date(2010, 1, 1) + dt.timedelta(days=k)).strftime("%Y%m%d")
        tmin = rnd.randint(-50, 150)
        rows.append(obs("LINE", day, "TMIN", str(tmin)))
        if k % 5:
            rows.append(obs("LINE", day, "TMAX", str(2 * tmin + 40)))  # an exact line
        rows.append(obs("NOISY", day, "TMIN", str(tmin)))
        rows.append(obs("NOISY", day, "TMAX", str(tmin + 100 + rnd.randint(-9, 9))))
    rows.append(obs("FLAT", "20100101", "TMIN", "5"))
    rows.append(obs("FLAT", "20100101", "TMAX", "15"))
    rows.append(obs("FLAT", "20100102", "TMIN", "7"))
    daily = estimates.daily_min_max(typed_observations(observations(spark, rows)))
    fit = {r["ID"]: r for r in estimates.tmax_from_tmin_model(daily).collect()}
    assert set(fit) == {"LINE", "NOISY"}  # FLAT has one pair only
    assert fit["LINE"]["SLOPE"] == pytest.approx(2.0) and fit["LINE"]["INTERCEPT"] == pytest.approx(40.0)
    assert fit["LINE"]["RMSE"] == pytest.approx(0.0, abs=1e-6)
    xs = [int(r[3]) for r in rows if r[0] == "NOISY" and r[2] == "TMIN"]
    ys = [int(r[3]) for r in rows if r[0] == "NOISY" and r[2] == "TMAX"]
    slope, intercept = np.polyfit(xs, ys, 1)
    assert fit["NOISY"]["SLOPE"] == pytest.approx(slope) and fit["NOISY"]["INTERCEPT"] == pytest.approx(intercept)
    resid = np.array(ys) - (slope * np.array(xs) + intercept)
    assert fit["NOISY"]["RMSE"] == pytest.approx(float(np.sqrt(np.mean(resid ** 2))))
    filled = {(r["ID"], r["DAY"]): r for r in estimates.missing_tmax_imputation(daily).collect()}
    line_gaps = [r for (sid, _), r in filled.items() if sid == "LINE"]
    assert len(line_gaps) == 12
    for r in line_gaps:  # held-out days of an exact line are recovered exactly
        assert r["METHOD"] == "station_line" and r["TMAX_ESTIMATE"] == pytest.approx(2 * r["TMIN"] + 40)
    flat = filled[("FLAT", dt.date(2010, 1, 2))]
    assert flat["METHOD"] == "station_range" and flat["TMAX_ESTIMATE"] == 17.0


def test_approximate_counts_and_percentiles(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(3000):
        rows.append(obs(f"US{i:09d}", "20170101", "PRCP", "1"))
    for i in range(40):
        rows.append(obs(f"NZ{i:09d}", "20170101", "PRCP", "1"))
        rows.append(obs(f"NZ{i:09d}", "20170102", "PRCP", "1"))
    temps = [rnd.randint(-100, 400) for _ in range(5000)]
    rows += [obs("NZ000000001", f"2016{1 + k % 12:02d}{1 + k % 28:02d}", "TMAX", str(v)) for k, v in enumerate(temps)]
    typed = typed_observations(observations(spark, rows))
    counts = {(r["ELEMENT"], r["YEAR"]): r["STATIONS"]
              for r in estimates.approx_stations_per_element_year(typed).collect()}
    assert abs(counts[("PRCP", 2017)] - 3040) <= 0.05 * 3040
    assert counts[("TMAX", 2016)] == 1  # small groups are exact
    stations = load_stations(lines(spark, [station_line("NZ000000001", -41.0, 174.0, 1.0, None, "A")]))
    located = stations_located(stations, load_countries(lines(spark, ["NZ New Zealand"])),
                               load_states(lines(spark, ["SA SOUTH"])), 10)
    p = estimates.approx_temperature_percentiles(typed, located, 1).collect()
    nz = [r for r in p if r["COUNTRY_CODE"] == "NZ"][0]
    ordered = sorted(temps)
    n = len(ordered)
    assert nz["N"] == n
    for q, col in ((0.1, "P10"), (0.5, "P50"), (0.9, "P90")):
        rank = int(np.ceil(q * n))
        lo, hi = ordered[max(rank - 1 - n // 100, 0)], ordered[min(rank - 1 + n // 100, n - 1)]
        assert lo <= nz[col] <= hi


def test_quality_classifier_learns_a_planted_signal(spark):
    rnd = random.Random(4)
    rows = []
    for k in range(4000):
        day = (dt.date(2000, 1, 1) + dt.timedelta(days=k % 3000)).strftime("%Y%m%d")
        extreme = rnd.random() < 0.05
        v = rnd.randint(900, 1000) if extreme else rnd.randint(-50, 300)
        flag = "X" if extreme and rnd.random() < 0.9 else None
        rows.append(obs(f"S{k % 20:010d}", day, "TMAX", str(v), qflag=flag))
    typed = typed_observations(observations(spark, rows))
    cat = spark.createDataFrame([], "ID string, LATITUDE double, ELEVATION double")
    _, report = estimates.quality_flag_classifier(estimates.quality_features(typed, cat, 0))
    r = report.first()
    assert r["ROWS"] > 500 and r["FLAGGED"] > 5
    assert r["AUC_ROC"] > 0.9


def test_quality_classifier_scores_held_out_rows_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(estimates, "output_dir", lambda _, name: str(tmp_path / name))
    rows = [obs(f"S{k % 20:010d}", f"2017{k % 12 + 1:02d}01", "TMAX", str(k), qflag="X" if k % 5 == 0 else None) for k in range(400)]
    cat = spark.createDataFrame([], "ID string, LATITUDE double, ELEVATION double")
    model, report = estimates.quality_flag_classifier(estimates.quality_features(typed_observations(observations(spark, rows)), cat, 0))
    stored = tmp_path / "quality_flag_training"
    scores = spark.read.parquet(str(stored / "scores"))
    assert scores.columns == ["LABEL", "SCORE"]
    assert (scores.count(), scores.where("LABEL = 1").count()) == (report.first()["ROWS"], report.first()["FLAGGED"])
    # the model reads the features as they are, in one vector
    features = spark.read.parquet(str(stored / "features"))
    assert features.count() == 400 and not {"ID", "DATE"} & set(features.columns)
    assert [type(stage).__name__ for stage in model.stages].count("VectorAssembler") == 1
