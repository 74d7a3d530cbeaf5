"""A skewed archive built here: one station holds a third of all rows, one
key arrives hundreds of times with many revisions, and one day is delivered
by every load.  Queries must give the same rows as their DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import duckdb
import pytest

from builders import code_line, inventory_line, obs, observations, station_line, write_snapshot
from stationlake.plans import catalogue, climate, observations as obsplans, series

RAW = ["observations", "station_lines", "inventory_lines", "country_lines", "state_lines"]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rnd = random.Random(13)
    stations = [station_line(f"NZ{i:09d}", -40.0 - i * 0.01, 170.0 + i * 0.01, 5.0, None, f"SITE {i}")
                for i in range(30)]
    inventory = [inventory_line(f"NZ{i:09d}", "PRCP", 2000, 2017) for i in range(30)]
    rows = []
    base = dt.datetime(2012, 1, 1)
    for k in range(6000):  # the busy station: a third of the rows
        day = dt.date(2010, 1, 1) + dt.timedelta(days=k % 900)
        rows.append(obs("NZ000000000", day.strftime("%Y%m%d"), rnd.choice(["PRCP", "TMAX", "TMIN"]),
                        str(rnd.randint(0, 30)), loaded=base + dt.timedelta(minutes=k)))
    for k in range(300):  # one key delivered 300 times by 60 loads (exact copies within a load)
        rows.append(obs("NZ000000001", "20150101", "PRCP", str(k // 5), loaded=base + dt.timedelta(days=k // 5)))
    for k in range(12000):  # everyone else
        sid = f"NZ{rnd.randint(2, 29):09d}"
        day = dt.date(2010, 1, 1) + dt.timedelta(days=rnd.randint(0, 900))
        rows.append(obs(sid, day.strftime("%Y%m%d"), rnd.choice(["PRCP", "TMAX", "TMIN", "WT01"]),
                        str(rnd.randint(-5, 40)), loaded=base + dt.timedelta(seconds=k)))
    folder = tmp_path_factory.mktemp("skewed")
    return write_snapshot(spark, folder, observations(spark, rows), stations, inventory,
                          [code_line("NZ", "New Zealand")], [code_line("SA", "SOUTH")])


def _duck(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in con.execute(sql).fetchall())


def _spark(df) -> Counter:
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("job,sql", [
    (catalogue.merge_daily_revisions_job, catalogue.MERGE_DAILY_REVISIONS_SQL),
    (obsplans.duplicate_observation_keys_job, obsplans.DUPLICATE_OBSERVATION_KEYS_SQL),
    (climate.rainfall_by_country_year_job, climate.RAINFALL_BY_COUNTRY_YEAR_SQL),
    (series.rolling_precipitation_30d_job, series.ROLLING_PRECIPITATION_30D_SQL),
    (series.longest_dry_spell_job, series.LONGEST_DRY_SPELL_SQL),
    (series.daily_temperature_anomalies_job, series.DAILY_TEMPERATURE_ANOMALIES_SQL),
    (obsplans.tmin_without_tmax_job, obsplans.TMIN_WITHOUT_TMAX_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_skewed_archive_matches_duckdb(spark, skewed, job, sql):
    assert _spark(job(spark, skewed)) == _duck(skewed, sql)


def test_busy_key_keeps_every_version(spark, skewed):
    cur = catalogue.merge_daily_revisions_job(spark, skewed)
    row = cur.where("ID = 'NZ000000001' AND DATE = '20150101'").first()
    assert row["VERSIONS"] == 60 and row["VALUE"] == 59
