"""Column expressions used across the analyses.

All of them are built from Spark's native functions, so they run inside
whole-stage code generation; none raises on dirty text (ANSI mode stays on and
``try_*`` forms return null instead).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.sources.layouts import EARTH_RADIUS_KM, LATITUDE_ZONES, RAINFALL_BANDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_slice(line, start: int, length: int) -> Column:
    """Text at 1-based character positions, spaces trimmed, blank as null."""
    return F.nullif(F.trim(F.substring(_col(line), start, length)), F.lit(""))


def cast_field(text, type_name: str) -> Column:
    """Cast text to a type; text that does not parse becomes null."""
    c = _col(text)
    if type_name == "string":
        return c
    return c.try_cast(type_name)


def parse_integer(text) -> Column:
    """Integer written as ASCII digits with an optional sign, after trimming
    spaces; anything else (``x``, ``12a``, ``1e3``, full-width digits, out of
    range) gives null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def observation_year(date) -> Column:
    """Year as the integer of characters 1-4 of a ``yyyyMMdd`` text."""
    head = F.substring(_col(date), 1, 4)
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))


def observation_date(date) -> Column:
    """Calendar date of a ``yyyyMMdd`` text; impossible dates give null."""
    return F.try_to_date(_col(date), "yyyyMMdd")


def country_code(station_id) -> Column:
    """Country code: the first two characters of a station ID."""
    return F.substring(_col(station_id), 1, 2)


def midrange(tmin, tmax) -> Column:
    """Mean of minimum and maximum; null when either is missing."""
    return (_col(tmin) + _col(tmax)) / 2


def year_span(last_year, first_year) -> Column:
    """Years covered from first to last inclusive, ignoring gaps."""
    return _col(last_year) - _col(first_year) + 1


def map_key(code) -> Column:
    """Lower-cased country code used as a map key (the codes are not ISO)."""
    return F.lower(_col(code))


def great_circle_km(lon1, lat1, lon2, lat2) -> Column:
    """Haversine distance in km, arguments longitude first, unrounded.

    ``a`` is clamped at 1 with ``when`` so that rounding at antipodes cannot
    leave the domain of ``sqrt(1 - a)``; a null coordinate keeps the result
    null (``least`` would skip the null instead).
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def rounded_km(distance) -> Column:
    """Distance rounded half up to two decimals."""
    return F.round(_col(distance), 2)


def latitude_zone(latitude) -> Column:
    """Latitude zone label; null, NaN and latitudes beyond +-90 get no zone."""
    lat = _col(latitude)
    expr = None
    for label, lo, hi in LATITUDE_ZONES:
        if hi == 90.0:
            cond = (lat >= lo) & (lat <= hi)
        else:
            cond = (lat >= lo) & (lat < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(~F.isnan(lat), expr)


def rainfall_band(mean_rainfall) -> Column:
    """Map band of a mean rainfall; the upper edge of each band is inclusive."""
    v = _col(mean_rainfall)
    expr = None
    for label, lo, hi in RAINFALL_BANDS:
        if lo is None:
            cond = v <= hi
        elif hi is None:
            cond = v > lo
        else:
            cond = (v > lo) & (v <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(~F.isnan(v), expr)
