"""Exact great-circle proximity joins on a latitude-band / longitude-cell grid.

Two points within ``R`` km differ in latitude by at most ``R / 6371`` radians,
so they fall in the same or adjacent latitude bands of that height.  Within a
band the longitude cells are made wide enough that two points within ``R`` km
(anywhere in the band and its neighbours) are in the same or adjacent cells;
near the poles a band becomes one cell.  A query point therefore probes at
most nine cells, and the join is an equi-join on (band, cell): no cross join,
and the work per point follows the local density of stations instead of the
size of the whole table.

A latitude beyond +-90 names a place past the pole; the grid uses that place,
and the written coordinates stay as they are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import great_circle_km
from stationlake.operators.joins import BROADCAST_CELLS
from stationlake.sources.layouts import EARTH_RADIUS_KM

TASK_PAIRS = 100_000_000  # pairs of rows that one task goes through, on average

# Half the Earth's circumference: no two points are farther apart.
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def band_height_degrees(radius_km: float) -> float:
    """Latitude band height for a search radius, padded against rounding."""
    return max(math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9, 1e-7)


def _band(lat: Column, h: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(h)).cast("long")


def _cells_in_band(band: Column, h: float) -> Column:
    """Number of longitude cells of a band: each cell is at least as wide as the
    largest longitude difference of two points within the radius whose
    latitudes lie in this band or its neighbours."""
    lower_edge = F.abs((band - 1) * F.lit(h) - F.lit(90.0))
    upper_edge = F.abs((band + 2) * F.lit(h) - F.lit(90.0))
    phi_max = F.greatest(lower_edge, upper_edge)
    ratio = F.lit(math.sin(math.radians(h) / 2)) / F.cos(F.radians(phi_max))
    width = F.when((phi_max >= 90) | (ratio >= 1) | (ratio <= 0), F.lit(360.0)).otherwise(
        2 * F.degrees(F.asin(ratio)))
    return F.when(width * 3 > 360, F.lit(1)).otherwise(F.floor(F.lit(360.0) / width)).cast("long")


def _cell(lon: Column, cells: Column) -> Column:
    width = F.lit(360.0) / cells
    return F.least(F.floor(F.pmod(lon + F.lit(180.0), F.lit(360.0)) / width).cast("long"), cells - 1)


def located_points(points: DataFrame, lat: str = "LATITUDE", lon: str = "LONGITUDE") -> DataFrame:
    """Points whose coordinates are both known and finite."""
    la, lo = F.col(lat), F.col(lon)
    return points.where(la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo))


def _folded(lat: str, lon: str) -> tuple[Column, Column]:
    """The same place with a latitude within +-90: one step past a pole is one step down the other side."""
    turned = F.pmod(F.col(lat) + 90, F.lit(360.0))
    over, across = F.abs(F.col(lat)) > 90, turned > 180
    return (F.when(over & across, 270 - turned).when(over, turned - 90).otherwise(F.col(lat)),
            F.when(over & across, F.col(lon) + 180).otherwise(F.col(lon)))


def grid_store(points: DataFrame, radius_km: float, lat: str = "LATITUDE", lon: str = "LONGITUDE") -> DataFrame:
    """Add the (band, cell) key under which a point is stored."""
    h = band_height_degrees(radius_km)
    at_lat, at_lon = _folded(lat, lon)
    return points.withColumn("_BAND", _band(at_lat, h)).withColumn("_CELL", _cell(at_lon, _cells_in_band(F.col("_BAND"), h)))


def grid_probe(points: DataFrame, radius_km: float, lat: str = "LATITUDE", lon: str = "LONGITUDE") -> DataFrame:
    """One row per (band, cell) key a query point must probe (at most nine)."""
    h = band_height_degrees(radius_km)
    at_lat, at_lon = _folded(lat, lon)
    own = _band(at_lat, h)
    probed = points.withColumn("_BAND", F.explode(F.array(own - 1, own, own + 1)))
    cells = _cells_in_band(F.col("_BAND"), h)
    centre = _cell(at_lon, cells)
    keys = F.array_distinct(F.array(F.pmod(centre - 1, cells), centre, F.pmod(centre + 1, cells)))
    return probed.withColumn("_CELL", F.explode(keys))


def tiles_within(points: DataFrame, tile_km: float, radius_km: float, lat: str = "LATITUDE", lon: str = "LONGITUDE") -> DataFrame:
    """One row per tile that comes within ``radius_km`` of a point, as (_BAND, _CELL); _HOME marks the tile that the point lies in.

    A tile thus gets the points that lie in it and all that are near any of
    them.  The larger the tiles, the fewer copies of a point.
    """
    h, reach = band_height_degrees(tile_km), band_height_degrees(radius_km)
    at_lat, at_lon = _folded(lat, lon)
    # how far east and west a circle around the point goes
    ratio = F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians("_NORTH"))
    aside = F.when((F.abs("_NORTH") + reach >= 90) | (ratio >= 1), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)) * (1 + 1e-9) + 1e-9)
    spread = points.withColumns({"_NORTH": at_lat, "_EAST": F.pmod(at_lon + 180, F.lit(360.0))}).withColumn("_ASIDE", aside)
    spread = spread.withColumn("_BAND", F.explode(F.sequence(_band(F.col("_NORTH") - reach, h), _band(F.col("_NORTH") + reach, h))))
    spread = spread.withColumn("_CELLS", _cells_in_band(F.col("_BAND"), h))

    def cell(east: Column) -> Column:
        return F.floor(east * F.col("_CELLS") / 360).cast("long")

    spread = spread.withColumns({"_FIRST": cell(F.col("_EAST") - F.col("_ASIDE")), "_LAST": cell(F.col("_EAST") + F.col("_ASIDE"))})
    spread = spread.withColumn("_CELL", F.explode(F.sequence("_FIRST", F.least("_LAST", F.col("_FIRST") + F.col("_CELLS") - 1))))
    spread = spread.withColumn("_CELL", F.pmod("_CELL", "_CELLS"))
    home = (F.col("_BAND") == _band(F.col("_NORTH"), h)) & (F.col("_CELL") == F.pmod(cell(F.col("_EAST")), F.col("_CELLS")))
    return spread.withColumn("_HOME", home).drop("_NORTH", "_EAST", "_ASIDE", "_CELLS", "_FIRST", "_LAST")


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Places on a sphere of radius 1, one row each; two are within an angle if their product is at least its cosine."""
    phi, lam = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)


def pairs_within(left: DataFrame, right: DataFrame, radius_km: float,
                 lat: str = "LATITUDE", lon: str = "LONGITUDE") -> DataFrame:
    """Every (left, right) pair of grid points within ``radius_km``.

    Columns of ``left`` get suffix ``_L``, those of ``right`` suffix ``_R``;
    ``D`` is the unrounded distance in km.  Both inputs must be located points.
    """
    lcols = [F.col(c).alias(f"{c}_L") for c in left.columns]
    rcols = [F.col(c).alias(f"{c}_R") for c in right.columns]
    probe = grid_probe(left, radius_km, lat, lon).select(*lcols, "_BAND", "_CELL")
    store = grid_store(right, radius_km, lat, lon).select(*rcols, "_BAND", "_CELL")
    j = probe.join(store, ["_BAND", "_CELL"], "inner").drop("_BAND", "_CELL")
    d = great_circle_km(f"{lon}_L", f"{lat}_L", f"{lon}_R", f"{lat}_R")
    return j.withColumn("D", d).where(F.col("D") <= radius_km)


def all_pairs(points: DataFrame, point_rows: int, key: str = "ID", blocks: int | None = None,
              limit: int = BROADCAST_CELLS) -> DataFrame:
    """Every pair of rows with ``key_1 > key_2`` (columns suffixed ``_1``/``_2``).

    Under ``limit`` cells one copy is broadcast and the other is split so that
    each task has about ``TASK_PAIRS`` pairs to go through.  Above it the rows are hashed into ``B`` blocks and each row is
    copied to the ``B`` block pairs it belongs to, so every pair of blocks
    meets in exactly one task and no task holds more than two blocks.
    """
    c1 = [F.col(c).alias(f"{c}_1") for c in points.columns]
    c2 = [F.col(c).alias(f"{c}_2") for c in points.columns]
    cond = F.col(f"{key}_1") > F.col(f"{key}_2")
    if point_rows * len(points.columns) <= limit:
        tasks = math.ceil(point_rows ** 2 / TASK_PAIRS)
        streamed = points.repartition(tasks, key) if tasks > 1 else points
        return streamed.select(*c1).join(F.broadcast(points.select(*c2)), cond, "inner")
    b = blocks or max(2, math.ceil(point_rows / math.sqrt(TASK_PAIRS)))
    others = F.explode(F.sequence(F.lit(0), F.lit(b - 1)))
    one = points.select(*c1).withColumn("_B1", F.pmod(F.xxhash64(F.col(f"{key}_1")), F.lit(b))).withColumn("_B2", others)
    two = points.select(*c2).withColumn("_B2", F.pmod(F.xxhash64(F.col(f"{key}_2")), F.lit(b))).withColumn("_B1", others)
    return one.join(two, ["_B1", "_B2"], "inner").where(cond).drop("_B1", "_B2")
