"""Stations judged by those around them: readings that no neighbour supports,
shifts of a record against its neighbours, and worldwide temperature anomalies.

Readings are sent to tiles by position and time.  A tile also gets the readings
that are near its own from outside, so each one meets all its neighbours there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import trimmed_slice
from stationlake.operators.spatial import located_points, tiles_within, unit_vectors
from stationlake.plans.inputs import Archive
from stationlake.plans.series import current_readings
from stationlake.plans.sql_common import station_fields_sql, with_ctes
from stationlake.sources.layouts import EARTH_RADIUS_KM
from stationlake.sources.metadata import load_stations


TILE_RADII = 4  # side of the tiles for daily readings, in search radii


def _compare_days(radius_km: float):
    """Compare the daily readings of one tile and month, given with all that are near them, station by station."""
    def run(table: pa.Table) -> pa.Table:
        home = table["_HOME"].to_numpy()
        station = np.unique(table["STATION_ID"].to_numpy(), return_inverse=True)[1]
        day = table["DAY"].cast(pa.int32()).to_numpy()
        day = day - day.min() + 1
        anomaly = table["ANOMALY"].to_numpy()
        # a station that moved has several places; those of one station follow each other
        places, place = np.unique(np.stack([station, table["latitude"].to_numpy(), table["longitude"].to_numpy()]), axis=1, return_inverse=True)
        owner, units = places[0], unit_vectors(places[1], places[2])
        readings = np.full((len(owner), day.max() + 2), np.inf)
        readings[place, day] = anomaly
        seen = np.isfinite(readings)
        heard = seen.copy()  # on the day before, the same day or the day after
        heard[:, 1:] |= seen[:, :-1]
        heard[:, :-1] |= seen[:, 1:]

        neighbours, difference = np.zeros(len(day), np.int64), np.full(len(day), np.inf)
        rows = np.flatnonzero(home)
        rows = rows[np.argsort(place[rows], kind="stable")]
        for own in np.split(rows, np.flatnonzero(np.diff(place[rows])) + 1) if len(rows) else []:
            p = place[own[0]]
            near = np.flatnonzero((units @ units[p] >= math.cos(radius_km / EARTH_RADIUS_KM)) & (owner != owner[p]))
            if len(near):
                firsts = np.flatnonzero(np.diff(owner[near], prepend=-1))
                neighbours[own] = np.logical_or.reduceat(heard[near][:, day[own]], firsts, axis=0).sum(axis=0)
                theirs = readings[near]
                difference[own] = np.min([np.abs(theirs[:, day[own] + d] - anomaly[own]).min(axis=0) for d in (-1, 0, 1)], axis=0)
        found = table.select(["STATION_ID", "DAY", "TMAX", "ANOMALY"]).append_column("NEIGHBOURS", pa.array(neighbours))
        return found.append_column("DIFFERENCE", pa.array(difference, mask=np.isinf(difference))).filter(pa.array(home))
    return run


def neighbour_check(readings: DataFrame, radius_km: float = 75.0, least_neighbours: int = 3, limit: float = 100.0) -> DataFrame:
    """One row per daily maximum of a network: how many neighbours it has and how near the closest of them comes.

    Readings are compared as anomalies from their station's mean of the month,
    with those of other stations within ``radius_km`` on the day before, the
    same day and the day after.  One is suspect if at least
    ``least_neighbours`` stations read something and none comes within ``limit``.

    Readings meet by tile and month, and pairs are never written out, so a town
    crowded with stations takes no more storage than as many anywhere else.
    """
    # all steps before the tiles work station by station
    known = located_points(readings.where(F.col("tmax").isNotNull()), "latitude", "longitude").repartition("station_id").dropDuplicates(["station_id", "day"])
    month = Window.partitionBy("STATION_ID", F.year("DAY"), F.month("DAY"))
    r = known.select(F.col("station_id").alias("STATION_ID"), F.col("day").alias("DAY"), F.col("tmax").alias("TMAX"), "latitude", "longitude")
    r = r.withColumn("ANOMALY", F.col("TMAX") - F.avg("TMAX").over(month))

    # the first and last day of a month are also compared with days of the months beside it
    months = F.array_distinct(F.array(*[F.trunc(F.date_add("DAY", d), "month") for d in (-1, 0, 1)]))
    tiles = tiles_within(r, TILE_RADII * radius_km, radius_km, "latitude", "longitude").withColumn("_MONTH", F.explode(months))
    tiles = tiles.withColumn("_HOME", F.col("_HOME") & (F.col("_MONTH") == F.trunc("DAY", "month")))
    kinds = {f.name: f.dataType.simpleString() for f in r.schema}
    checked = tiles.groupBy("_BAND", "_CELL", "_MONTH").applyInArrow(
        _compare_days(radius_km), f"STATION_ID {kinds['STATION_ID']}, DAY date, TMAX {kinds['TMAX']}, ANOMALY double, NEIGHBOURS bigint, DIFFERENCE double")
    suspect = (F.col("NEIGHBOURS") >= least_neighbours) & F.coalesce(F.col("DIFFERENCE") > limit, F.lit(False))
    return checked.withColumn("SUSPECT", suspect)


def station_positions(station_lines: DataFrame) -> DataFrame:
    """(ID, LATITUDE, LONGITUDE) of every located station; of several lines the greatest in text order counts."""
    latest = station_lines.groupBy(trimmed_slice("line", 1, 11).alias("_ID")).agg(F.max("line").alias("line"))
    return located_points(load_stations(latest.select("line")).where("ID IS NOT NULL")).select("ID", "LATITUDE", "LONGITUDE")


def _less_neighbours(radius_km: float):
    """Departures of one tile and year, given with all that are near them, less the mean of their neighbours'."""
    def run(table: pa.Table) -> pa.Table:
        units = unit_vectors(table["LATITUDE"].to_numpy(), table["LONGITUDE"].to_numpy())
        departure, home = table["DEPARTURE"].to_numpy(), np.flatnonzero(table["_HOME"].to_numpy())
        number, total = np.zeros(len(home)), np.zeros(len(home))
        step = max(1, 4_000_000 // len(units))  # keeps the products of one step small
        for i in range(0, len(home), step):
            own = home[i:i + step]
            near = (units[own] @ units.T >= math.cos(radius_km / EARTH_RADIUS_KM)).astype(float)
            near[np.arange(len(own)), own] = 0
            number[i:i + step], total[i:i + step] = near.sum(axis=1), near @ departure
        some = number > 0
        found = table.select(["ID", "YEAR"]).take(home[some])
        return found.append_column("D", pa.array(departure[home[some]] - total[some] / number[some]))
    return run


def station_breakpoints(current: DataFrame, positions: DataFrame, radius_km: float = 300.0, least_years: int = 10) -> DataFrame:
    """Per station, the year after which its maximum temperatures most likely shifted against its neighbours'.

    The series tested is a station's departure from its own mean, year by year,
    less the mean departure of its neighbours.  STATISTIC is the standard normal
    homogeneity test's; SHIFT is the change in the mean, in raw units.
    """
    years = current.where((F.col("ELEMENT") == "TMAX") & F.col("VALUE").isNotNull()).groupBy("ID", "YEAR").agg(F.avg("VALUE").alias("MEAN"))
    own = years.select("ID", "YEAR", (F.col("MEAN") - F.avg("MEAN").over(Window.partitionBy("ID"))).alias("DEPARTURE"))
    # departures meet by tile and year; pairs of stations are never written out
    tiles = tiles_within(own.join(positions, "ID"), 2 * radius_km, radius_km)
    station = Window.partitionBy("ID")
    d = tiles.groupBy("_BAND", "_CELL", "YEAR").applyInArrow(_less_neighbours(radius_km), "ID string, YEAR int, D double")
    d = d.withColumns({"N": F.count("*").over(station), "LEVEL": F.avg("D").over(station), "SPREAD": F.stddev_pop("D").over(station), "RANGE": F.max("D").over(station) - F.min("D").over(station)})
    d = d.where((F.col("N") >= least_years) & (F.col("RANGE") > 1e-9))
    until, after = station.orderBy("YEAR").rowsBetween(Window.unboundedPreceding, 0), station.orderBy("YEAR").rowsBetween(1, Window.unboundedFollowing)
    k, z = F.count("*").over(until), (F.col("D") - F.col("LEVEL")) / F.col("SPREAD")
    tested = d.withColumn("Z", z).select(
        "ID", "YEAR", "N", (k * F.pow(F.avg("Z").over(until), F.lit(2)) + (F.col("N") - k) * F.pow(F.avg("Z").over(after), F.lit(2))).alias("T"),
        (F.avg("D").over(after) - F.avg("D").over(until)).alias("SHIFT"))
    best = F.max(F.struct("T", (-F.col("YEAR")).alias("EARLIEST"), "SHIFT"))
    return tested.where("T IS NOT NULL").groupBy("ID").agg(F.max("N").alias("YEARS"), best.alias("B")).select(
        "ID", "YEARS", (-F.col("B.EARLIEST")).cast("int").alias("LAST_YEAR"), F.col("B.T").alias("STATISTIC"), "B.SHIFT")


CELL_DEGREES = 5


def global_temperature_anomaly(current: DataFrame, positions: DataFrame, first_year: int = 1981, last_year: int = 2010) -> DataFrame:
    """Per year, how much warmer the world's daily maxima were than in the base period, in raw units.

    Each station's months are compared with its own mean of the same calendar
    month; a grid cell is the mean of its stations, and the world the mean of
    its cells weighted by their area, so dense networks count no more than others.
    """
    months = current.where((F.col("ELEMENT") == "TMAX") & F.col("VALUE").isNotNull()).groupBy("ID", "YEAR", F.month("DAY").alias("MONTH")).agg(F.avg("VALUE").alias("MEAN"))
    normals = months.where(F.col("YEAR").between(first_year, last_year)).groupBy("ID", "MONTH").agg(F.avg("MEAN").alias("NORMAL"))
    row = F.least(F.floor((F.col("LATITUDE") + 90) / CELL_DEGREES), F.lit(180 // CELL_DEGREES - 1))
    column = F.pmod(F.floor((F.col("LONGITUDE") + 180) / CELL_DEGREES), F.lit(360 // CELL_DEGREES))
    cells = positions.where("abs(LATITUDE) <= 90 AND abs(LONGITUDE) <= 180").select("ID", row.alias("ROW"), column.alias("COLUMN"))
    used = months.join(normals, ["ID", "MONTH"]).join(cells, "ID").withColumn("ANOMALY", F.col("MEAN") - F.col("NORMAL"))

    weight = F.cos(F.radians((F.col("ROW") + 0.5) * CELL_DEGREES - 90))
    world = used.groupBy("YEAR", "MONTH", "ROW", "COLUMN").agg(F.avg("ANOMALY").alias("ANOMALY")).groupBy("YEAR", "MONTH").agg(
        (F.sum(F.col("ANOMALY") * weight) / F.sum(weight)).alias("ANOMALY"))
    years = world.groupBy("YEAR").agg(F.avg("ANOMALY").alias("ANOMALY"), F.count("*").alias("MONTHS"))
    return years.join(used.groupBy("YEAR").agg(F.count_distinct("ID").alias("STATIONS")), "YEAR").select("YEAR", "ANOMALY", "MONTHS", "STATIONS")


# --- jobs -----------------------------------------------------------------------


def neighbour_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbour_check(Archive(spark, tables_dir).raw("network_readings"))


def station_breakpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return station_breakpoints(current_readings(a.typed, ["TMAX"], a.observation_rows), station_positions(a.raw("station_lines")))


def global_temperature_anomaly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return global_temperature_anomaly(current_readings(a.typed, ["TMAX"], a.observation_rows), station_positions(a.raw("station_lines")))


# --- expected results as DuckDB SQL ----------------------------------------------


def _km(a: str, b: str, lat: str = "LATITUDE", lon: str = "LONGITUDE") -> str:
    h = (f"pow(sin(radians({b}.{lat} - {a}.{lat}) / 2), 2) + cos(radians({a}.{lat})) * cos(radians({b}.{lat}))"
         f" * pow(sin(radians({b}.{lon} - {a}.{lon}) / 2), 2)")
    return f"2 * 6371 * asin(sqrt(least(1, {h})))"


NEIGHBOUR_CHECK_SQL = f"""
WITH r AS (
  SELECT *, tmax - avg(tmax) OVER (PARTITION BY station_id, year(day), month(day)) AS anomaly
  FROM (SELECT DISTINCT * FROM network_readings) WHERE tmax IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
met AS (
  SELECT a.station_id, a.day, count(DISTINCT b.station_id) AS n, min(abs(a.anomaly - b.anomaly)) AS d
  FROM r a JOIN (SELECT *, unnest([day - 1, day, day + 1]) AS near FROM r) b ON a.day = b.near AND a.station_id <> b.station_id
  WHERE {_km('a', 'b', 'latitude', 'longitude')} <= 75 GROUP BY ALL)
SELECT r.station_id AS STATION_ID, r.day AS DAY, r.tmax AS TMAX, r.anomaly AS ANOMALY, coalesce(n, 0) AS NEIGHBOURS, d AS DIFFERENCE,
       coalesce(n >= 3 AND d > 100, false) AS SUSPECT
FROM r LEFT JOIN met USING (station_id, day)"""

_POSITIONS = f"""position AS (
  SELECT * FROM (SELECT {station_fields_sql()} FROM (SELECT max(line) AS line FROM station_lines GROUP BY trim(substr(line, 1, 11))))
  WHERE ID IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL)"""

STATION_BREAKPOINTS_SQL = with_ctes(f"""
, {_POSITIONS},
years AS (SELECT ID, year(DAY) AS y, avg(VALUE) AS mean FROM cur WHERE ELEMENT = 'TMAX' AND VALUE IS NOT NULL GROUP BY ALL),
own AS (SELECT ID, y, mean - avg(mean) OVER (PARTITION BY ID) AS departure FROM years),
pairs AS (SELECT a.ID, b.ID AS other FROM position a JOIN position b ON a.ID <> b.ID WHERE {_km('a', 'b')} <= 300),
diff AS (
  SELECT o.ID, o.y, any_value(o.departure) - avg(t.departure) AS d
  FROM own o JOIN pairs p ON o.ID = p.ID JOIN own t ON t.ID = p.other AND t.y = o.y GROUP BY ALL),
z AS (SELECT *, count(*) OVER s AS n, (d - avg(d) OVER s) / stddev_pop(d) OVER s AS z, max(d) OVER s - min(d) OVER s AS spread FROM diff WINDOW s AS (PARTITION BY ID)),
t AS (
  SELECT ID, y, n, count(*) OVER u * pow(avg(z) OVER u, 2) + (n - count(*) OVER u) * pow(avg(z) OVER r, 2) AS t, avg(d) OVER r - avg(d) OVER u AS shift
  FROM z WHERE n >= 10 AND spread > 1e-9
  WINDOW u AS (PARTITION BY ID ORDER BY y ROWS UNBOUNDED PRECEDING), r AS (PARTITION BY ID ORDER BY y ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT ID, n AS YEARS, y AS LAST_YEAR, t AS STATISTIC, shift AS SHIFT
FROM t WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID ORDER BY round(t, 9) DESC, y) = 1""", metadata=False, current=True)

GLOBAL_TEMPERATURE_ANOMALY_SQL = with_ctes(f"""
, {_POSITIONS},
months AS (SELECT ID, year(DAY) AS y, month(DAY) AS m, avg(VALUE) AS mean FROM cur WHERE ELEMENT = 'TMAX' AND VALUE IS NOT NULL GROUP BY ALL),
normals AS (SELECT ID, m, avg(mean) AS normal FROM months WHERE y BETWEEN 1981 AND 2010 GROUP BY ALL),
used AS (
  SELECT ID, y, m, mean - normal AS anomaly, least(floor((LATITUDE + 90) / 5), 35) AS r, floor((LONGITUDE + 180) / 5) % 72 AS c
  FROM months JOIN normals USING (ID, m) JOIN position USING (ID) WHERE abs(LATITUDE) <= 90 AND abs(LONGITUDE) <= 180),
cells AS (SELECT y, m, r, c, avg(anomaly) AS anomaly, cos(radians(r * 5 + 2.5 - 90)) AS w FROM used GROUP BY ALL),
world AS (SELECT y, m, sum(anomaly * w) / sum(w) AS anomaly FROM cells GROUP BY ALL)
SELECT y AS YEAR, avg(anomaly) AS ANOMALY, count(*) AS MONTHS, (SELECT count(DISTINCT ID) FROM used u WHERE u.y = world.y) AS STATIONS
FROM world GROUP BY y""", metadata=False, current=True)
