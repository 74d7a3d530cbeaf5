"""Builders for small raw tables written by the tests themselves.

Station, inventory, country and state lines are laid out at the archive's
fixed-width positions; observation rows are raw text fields plus arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.layouts import RAW_OBSERVATION_SCHEMA


def _put(buf: list[str], start: int, text: str | None) -> None:
    if text is None:
        return
    i = start - 1
    while len(buf) < i + len(text):
        buf.append(" ")
    for k, ch in enumerate(text):
        buf[i + k] = ch


def station_line(sid, lat=None, lon=None, elev=None, state=None, name=None, gsn=None, hcn=None, wmo=None) -> str:
    buf: list[str] = []
    _put(buf, 1, sid)
    _put(buf, 13, None if lat is None else f"{lat:8.4f}")
    _put(buf, 22, None if lon is None else f"{lon:9.4f}")
    _put(buf, 32, None if elev is None else f"{elev:6.1f}")
    _put(buf, 39, state)
    _put(buf, 42, name)
    _put(buf, 73, gsn)
    _put(buf, 77, hcn)
    _put(buf, 81, wmo)
    return "".join(buf).rstrip()


def inventory_line(sid, element, first, last, lat=0.0, lon=0.0) -> str:
    buf: list[str] = []
    _put(buf, 1, sid)
    _put(buf, 13, f"{lat:8.4f}")
    _put(buf, 22, f"{lon:9.4f}")
    _put(buf, 32, element)
    _put(buf, 37, str(first))
    _put(buf, 42, str(last))
    return "".join(buf)


def code_line(code, name) -> str:
    return f"{code} {name}"


def lines(spark: SparkSession, values: list[str]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], "line string")


def obs(sid, date, element, value, qflag=None, loaded=None, mflag=None, sflag="N", otime=None):
    """One raw observation row; ``loaded`` defaults to a fixed arrival."""
    loaded = loaded or dt.datetime(2018, 1, 1)
    return (sid, date, element, value, mflag, qflag, sflag, otime, loaded)


def observations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_OBSERVATION_SCHEMA)


def write_snapshot(spark: SparkSession, folder, observations_df: DataFrame, stations: list[str],
                   inventory: list[str], countries: list[str], states: list[str]) -> str:
    """Write the five raw tables as ``<name>.parquet`` folders and return the folder."""
    folder = str(folder)
    observations_df.write.mode("overwrite").parquet(f"{folder}/observations.parquet")
    for name, values in [("station_lines", stations), ("inventory_lines", inventory),
                         ("country_lines", countries), ("state_lines", states)]:
        lines(spark, values).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
