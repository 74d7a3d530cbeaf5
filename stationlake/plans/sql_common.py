"""Shared DuckDB SQL fragments for the SQL statements that check the plans.

These statements run over the raw tables registered as views named
``observations``, ``station_lines``, ``inventory_lines``, ``country_lines`` and
``state_lines``.  These common table expressions restate, in plain SQL, how
the raw text is parsed; each plan module appends its own final SELECT.
"""

from __future__ import annotations


def _field(start: int, length: int) -> str:
    return f"NULLIF(trim(substr(line, {start}, {length})), '')"


def station_fields_sql() -> str:
    """The nine station fields of a ``line``."""
    return f"""{_field(1, 11)} AS ID,
         TRY_CAST({_field(13, 8)} AS DOUBLE) AS LATITUDE,
         TRY_CAST({_field(22, 9)} AS DOUBLE) AS LONGITUDE,
         TRY_CAST({_field(32, 6)} AS DOUBLE) AS ELEVATION,
         {_field(39, 2)} AS STATE,
         {_field(42, 30)} AS STATION_NAME,
         {_field(73, 3)} AS GSN_FLAG,
         {_field(77, 3)} AS HCN_CRN_FLAG,
         {_field(81, 5)} AS WMO_ID"""


STATIONS_CTE = f"""stations AS (
  SELECT {station_fields_sql()}
  FROM (SELECT DISTINCT line FROM station_lines) l)"""

COUNTRIES_CTE = f"""countries AS (
  SELECT {_field(1, 2)} AS CODE, {_field(4, 47)} AS NAME FROM (SELECT DISTINCT line FROM country_lines) l)"""

STATES_CTE = f"""states AS (
  SELECT {_field(1, 2)} AS CODE, {_field(4, 47)} AS NAME FROM (SELECT DISTINCT line FROM state_lines) l)"""

INVENTORY_CTE = f"""inventory AS (
  SELECT {_field(1, 11)} AS ID,
         TRY_CAST({_field(13, 8)} AS DOUBLE) AS LATITUDE,
         TRY_CAST({_field(22, 9)} AS DOUBLE) AS LONGITUDE,
         {_field(32, 4)} AS ELEMENT,
         TRY_CAST({_field(37, 4)} AS INTEGER) AS FIRSTYEAR,
         TRY_CAST({_field(42, 4)} AS INTEGER) AS LASTYEAR
  FROM (SELECT DISTINCT line FROM inventory_lines) l)"""

PROFILE_CTE = """profile AS (
  SELECT ID, min(FIRSTYEAR) AS FIRSTYEAR, max(LASTYEAR) AS LASTYEAR, count(*) AS ELEMENT_COUNT,
         count(*) FILTER (WHERE ELEMENT = 'PRCP') AS PRCP,
         count(*) FILTER (WHERE ELEMENT = 'SNOW') AS SNOW,
         count(*) FILTER (WHERE ELEMENT = 'SNWD') AS SNWD,
         count(*) FILTER (WHERE ELEMENT = 'TMAX') AS TMAX,
         count(*) FILTER (WHERE ELEMENT = 'TMIN') AS TMIN,
         count(*) FILTER (WHERE ELEMENT IS NOT NULL
                          AND ELEMENT NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS OTHER
  FROM inventory GROUP BY ID)"""

LOCATED_CTE = """located AS (
  SELECT s.*, substr(s.ID, 1, 2) AS COUNTRY_CODE, c.NAME AS COUNTRY_NAME, coalesce(st.NAME, '') AS STATE_NAME
  FROM stations s
  LEFT JOIN countries c ON substr(s.ID, 1, 2) = c.CODE
  LEFT JOIN states st ON s.STATE = st.CODE)"""

CATALOGUE_CTE = """catalogue AS (
  SELECT l.ID, l.LATITUDE, l.LONGITUDE, l.ELEVATION, l.STATE, l.STATION_NAME, l.GSN_FLAG, l.HCN_CRN_FLAG,
         l.WMO_ID, l.COUNTRY_CODE, l.COUNTRY_NAME, l.STATE_NAME, p.FIRSTYEAR, p.LASTYEAR, p.ELEMENT_COUNT,
         p.PRCP, p.SNOW, p.SNWD, p.TMAX, p.TMIN, p.OTHER
  FROM located l LEFT JOIN profile p ON l.ID = p.ID)"""

OBS_CTE = """obs AS (
  SELECT id AS ID, date AS DATE, element AS ELEMENT,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END AS VALUE,
         measurement_flag AS MEASUREMENT_FLAG, quality_flag AS QUALITY_FLAG, source_flag AS SOURCE_FLAG,
         observation_time AS OBSERVATION_TIME, loaded_at AS LOADED_AT,
         CASE WHEN regexp_full_match(substr(date, 1, 4), '[0-9]+') THEN CAST(substr(date, 1, 4) AS INTEGER) END AS YEAR,
         CAST(try_strptime(date, '%Y%m%d') AS DATE) AS OBS_DATE
  FROM observations)"""

# Current rows: the latest arrival per (ID, DATE, ELEMENT), with a real date.
CURRENT_CTE = """cur AS (
  SELECT ID, DATE, ELEMENT, arg_max_null(VALUE, LOADED_AT) AS VALUE, any_value(OBS_DATE) AS DAY
  FROM obs WHERE OBS_DATE IS NOT NULL GROUP BY ID, DATE, ELEMENT)"""

_METADATA = [STATIONS_CTE, COUNTRIES_CTE, STATES_CTE, INVENTORY_CTE, PROFILE_CTE, LOCATED_CTE, CATALOGUE_CTE]


def with_ctes(select: str, *, metadata: bool = True, observations: bool = False, current: bool = False) -> str:
    """Prefix a final SELECT with the parsing CTEs it needs."""
    parts = list(_METADATA) if metadata else []
    if observations or current:
        parts.append(OBS_CTE)
    if current:
        parts.append(CURRENT_CTE)
    return "WITH " + ",\n".join(parts) + "\n" + select
