"""Yearly figures per station: activity, wettest days and the rainfall to expect
from them, climate indices, and snow cover by local winter.

All of them first reduce the archive per key with map-side combining.  Windows
run over one station-year or one station's yearly maxima, so no task holds more
than a few hundred rows of a group however busy the station is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import trimmed_slice
from stationlake.plans.inputs import Archive
from stationlake.plans.series import current_readings
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.metadata import load_stations

EULER = 0.5772157
RETURN_YEARS = [10, 50, 100]


def station_year_element_days(typed: DataFrame) -> DataFrame:
    """Per (ID, YEAR, ELEMENT): the number of days with a value, the first and the last.

    Every delivered row with a value and a real date counts; a day counts once.
    """
    rows = typed.where(F.col("VALUE").isNotNull() & F.col("OBS_DATE").isNotNull() & F.col("ELEMENT").isNotNull())
    days = rows.select("ID", "ELEMENT", F.col("OBS_DATE").alias("DAY")).distinct()
    return days.groupBy("ID", F.year("DAY").alias("YEAR"), "ELEMENT").agg(
        F.count(F.lit(1)).alias("DAYS"), F.min("DAY").alias("FIRST_DAY"), F.max("DAY").alias("LAST_DAY"))


def annual_max_precipitation(current: DataFrame) -> DataFrame:
    """Per (ID, YEAR) with a PRCP reading: the greatest amount and the earliest day on which it fell."""
    p = current.where((F.col("ELEMENT") == "PRCP") & F.col("VALUE").isNotNull())
    top = F.min(F.struct((-F.col("VALUE").cast("bigint")).alias("v"), F.col("DAY").alias("d"))).alias("_TOP")
    return p.groupBy("ID", "YEAR").agg(top).select(
        "ID", "YEAR", (-F.col("_TOP.v")).cast("int").alias("MAX_PRCP"), F.col("_TOP.d").alias("MAX_DAY"))


def precipitation_return_levels(maxima: DataFrame, least_years: int = 10) -> DataFrame:
    """Per ID with enough yearly maxima: the daily amounts expected once in 10, 50 and 100 years.

    A Gumbel distribution is fitted by L-moments.  The two moments come from
    whole-number sums, so the order of the rows never changes a digit.
    """
    place = F.row_number().over(Window.partitionBy("ID").orderBy("MAX_PRCP", "YEAR")) - 1
    x = F.col("MAX_PRCP").cast("bigint")
    sums = maxima.withColumn("_PLACE", place).groupBy("ID").agg(
        F.count(F.lit(1)).alias("YEARS"), F.sum(x).alias("_S0"), F.sum(x * F.col("_PLACE")).alias("_S1"),
        (F.min("MAX_PRCP") < F.max("MAX_PRCP")).alias("_VARIES"))
    n = F.col("YEARS")
    mean = F.col("_S0") / n
    scale = F.when(F.col("_VARIES"), (2 * F.col("_S1") / (n * (n - 1)) - mean) / math.log(2)).otherwise(0.0)
    fitted = sums.where(n >= max(2, least_years)).select("ID", "YEARS", mean.alias("_MEAN"), scale.alias("SCALE"))
    fitted = fitted.withColumn("LOCATION", F.col("_MEAN") - EULER * F.col("SCALE"))
    levels = [(F.col("LOCATION") - F.col("SCALE") * math.log(-math.log(1 - 1 / t))).alias(f"LEVEL_{t}") for t in RETURN_YEARS]
    return fitted.select("ID", "YEARS", "LOCATION", "SCALE", *levels)


def climate_indices(current: DataFrame) -> DataFrame:
    """Per (ID, YEAR) with a TMAX, TMIN or PRCP reading: counts of cold, warm and wet days and wet spells.

    An index is null in a year without a reading of its element.  The wettest
    five days end on a day with a PRCP reading and lie within the year.
    """
    elements = ["TMAX", "TMIN", "PRCP"]
    c = current.where(F.col("ELEMENT").isin(elements) & F.col("VALUE").isNotNull())
    days = c.groupBy("ID", "YEAR", "DAY").agg(*[F.max(F.when(F.col("ELEMENT") == e, F.col("VALUE"))).alias(e) for e in elements])
    year = Window.partitionBy("ID", "YEAR").orderBy(F.unix_date("DAY"))
    wet = F.coalesce(F.col("PRCP") >= 10, F.lit(False))
    days = (days.withColumn("_FIVE", F.when(F.col("PRCP").isNotNull(), F.sum("PRCP").over(year.rangeBetween(-4, 0))))
            .withColumn("_SO_FAR", F.sum(wet.cast("int")).over(year.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    # the day minus the wet days so far is the same all along a spell
    days = days.withColumn("_SPELL", F.when(wet, F.date_sub("DAY", F.col("_SO_FAR"))))
    counts = {
        "FROST_DAYS": ("TMIN", F.col("TMIN") < 0),
        "ICING_DAYS": ("TMAX", F.col("TMAX") < 0),
        "SUMMER_DAYS": ("TMAX", F.col("TMAX") > 250),
        "TROPICAL_NIGHTS": ("TMIN", F.col("TMIN") > 200),
        "HEAVY_RAIN_DAYS": ("PRCP", F.col("PRCP") >= 100),
    }
    spells = days.groupBy("ID", "YEAR", "_SPELL").agg(
        *[F.sum(met.cast("bigint")).alias(name) for name, (_, met) in counts.items()],
        F.max("_FIVE").alias("WETTEST_5_DAYS"), F.count("PRCP").alias("_RAIN"), F.count("_SPELL").alias("_LENGTH"))
    # a sum over no readings is null, which is what an index without its element is
    return spells.groupBy("ID", "YEAR").agg(
        *[F.sum(name).alias(name) for name in counts], F.max("WETTEST_5_DAYS").alias("WETTEST_5_DAYS"),
        F.when(F.sum("_RAIN") > 0, F.max("_LENGTH")).alias("LONGEST_WET_SPELL"))


def station_latitudes(station_lines: DataFrame) -> DataFrame:
    """(ID, LATITUDE) of every station; of several lines the greatest in text order counts."""
    latest = station_lines.groupBy(trimmed_slice("line", 1, 11).alias("_ID")).agg(F.max("line").alias("line"))
    return load_stations(latest.select("line")).where(F.col("ID").isNotNull() & F.col("LATITUDE").isNotNull()).select("ID", "LATITUDE")


def snow_season_extent_by_hemisphere(current: DataFrame, latitudes: DataFrame) -> DataFrame:
    """Per station and local winter with snow cover: its first and last day, days and longest run.

    Winters are calendar years south of the equator and run from July to June
    elsewhere.  Stations without a latitude are left out.
    """
    snow = current.where((F.col("ELEMENT") == "SNWD") & (F.col("VALUE") > 0)).select("ID", "DAY")
    southern = F.make_date(F.year("DAY"), F.lit(1), F.lit(1))
    northern = F.make_date(F.year(F.add_months("DAY", -6)), F.lit(7), F.lit(1))
    days = snow.join(latitudes, "ID").select("ID", "DAY", F.when(F.col("LATITUDE") < 0, southern).otherwise(northern).alias("SEASON_START"))
    so_far = F.row_number().over(Window.partitionBy("ID", "SEASON_START").orderBy("DAY"))
    runs = days.withColumn("_RUN", F.date_sub("DAY", so_far)).groupBy("ID", "SEASON_START", "_RUN").agg(
        F.count(F.lit(1)).alias("_LENGTH"), F.min("DAY").alias("_FIRST"), F.max("DAY").alias("_LAST"))
    return runs.groupBy("ID", "SEASON_START").agg(
        F.min("_FIRST").alias("FIRST_DAY"), F.max("_LAST").alias("LAST_DAY"),
        F.sum("_LENGTH").alias("COVER_DAYS"), F.max("_LENGTH").alias("LONGEST_COVER"))


# --- jobs -----------------------------------------------------------------------


def station_year_element_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_year_element_days(Archive(spark, tables_dir).typed)


def annual_max_precipitation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return annual_max_precipitation(current_readings(a.typed, ["PRCP"], a.observation_rows))


def precipitation_return_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return precipitation_return_levels(annual_max_precipitation_job(spark, tables_dir))


def climate_indices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return climate_indices(current_readings(a.typed, ["TMAX", "TMIN", "PRCP"], a.observation_rows))


def snow_season_extent_by_hemisphere_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return snow_season_extent_by_hemisphere(current_readings(a.typed, ["SNWD"], a.observation_rows), station_latitudes(a.raw("station_lines")))


# --- expected results as DuckDB SQL ----------------------------------------------

STATION_YEAR_ELEMENT_DAYS_SQL = with_ctes("""
SELECT ID, CAST(year(OBS_DATE) AS INTEGER) AS YEAR, ELEMENT, count(DISTINCT OBS_DATE) AS DAYS,
       min(OBS_DATE) AS FIRST_DAY, max(OBS_DATE) AS LAST_DAY
FROM obs WHERE OBS_DATE IS NOT NULL AND VALUE IS NOT NULL AND ELEMENT IS NOT NULL
GROUP BY 1, 2, 3""", metadata=False, observations=True)

_MAXIMA = """, m AS (
  SELECT ID, CAST(year(DAY) AS INTEGER) AS YEAR, max(VALUE) AS MAX_PRCP, arg_min(DAY, (-CAST(VALUE AS BIGINT), DAY)) AS MAX_DAY
  FROM cur WHERE ELEMENT = 'PRCP' AND VALUE IS NOT NULL GROUP BY 1, 2)"""

ANNUAL_MAX_PRECIPITATION_SQL = with_ctes(_MAXIMA + "\nSELECT * FROM m", metadata=False, current=True)

PRECIPITATION_RETURN_LEVELS_SQL = with_ctes(_MAXIMA + """,
r AS (SELECT ID, MAX_PRCP AS x, row_number() OVER (PARTITION BY ID ORDER BY MAX_PRCP) AS i, count(*) OVER (PARTITION BY ID) AS n FROM m),
b AS (SELECT ID, n, avg(x) AS b0, sum((i - 1) / (n - 1) * x) / n AS b1, min(x) = max(x) AS same FROM r WHERE n >= 10 GROUP BY ID, n),
g AS (SELECT ID, n, b0, CASE WHEN same THEN 0 ELSE (2 * b1 - b0) / ln(2) END AS s FROM b)
SELECT ID, n AS YEARS, b0 - 0.5772157 * s AS LOCATION, s AS SCALE, b0 - 0.5772157 * s - s * ln(-ln(1 - 1 / 10)) AS LEVEL_10,
       b0 - 0.5772157 * s - s * ln(-ln(1 - 1 / 50)) AS LEVEL_50, b0 - 0.5772157 * s - s * ln(-ln(1 - 1 / 100)) AS LEVEL_100
FROM g""", metadata=False, current=True)

CLIMATE_INDICES_SQL = with_ctes(""", c AS (
  SELECT ID, CAST(year(DAY) AS INTEGER) AS YEAR, DAY, ELEMENT, VALUE FROM cur WHERE ELEMENT IN ('TMAX', 'TMIN', 'PRCP') AND VALUE IS NOT NULL),
p AS (SELECT * FROM c WHERE ELEMENT = 'PRCP'),
five AS (SELECT ID, YEAR, max(total) AS total FROM (
           SELECT a.ID, a.YEAR, a.DAY, sum(b.VALUE) AS total
           FROM p a JOIN p b ON a.ID = b.ID AND a.YEAR = b.YEAR AND b.DAY BETWEEN a.DAY - 4 AND a.DAY GROUP BY 1, 2, 3) t GROUP BY 1, 2),
spell AS (SELECT ID, YEAR, max(n) AS n FROM (
            SELECT ID, YEAR, count(*) AS n FROM (
              SELECT ID, YEAR, DAY - CAST(row_number() OVER (PARTITION BY ID, YEAR ORDER BY DAY) AS INTEGER) AS g FROM p WHERE VALUE >= 10) w
            GROUP BY ID, YEAR, g) l GROUP BY 1, 2),
k AS (SELECT ID, YEAR, count(*) FILTER (WHERE ELEMENT = 'TMAX') AS tx, count(*) FILTER (WHERE ELEMENT = 'TMIN') AS tn,
             count(*) FILTER (WHERE ELEMENT = 'PRCP') AS pr,
             count(*) FILTER (WHERE ELEMENT = 'TMIN' AND VALUE < 0) AS frost, count(*) FILTER (WHERE ELEMENT = 'TMAX' AND VALUE < 0) AS icing,
             count(*) FILTER (WHERE ELEMENT = 'TMAX' AND VALUE > 250) AS summer, count(*) FILTER (WHERE ELEMENT = 'TMIN' AND VALUE > 200) AS tropical,
             count(*) FILTER (WHERE ELEMENT = 'PRCP' AND VALUE >= 100) AS heavy
      FROM c GROUP BY ID, YEAR)
SELECT k.ID, k.YEAR, CASE WHEN tn > 0 THEN frost END AS FROST_DAYS, CASE WHEN tx > 0 THEN icing END AS ICING_DAYS,
       CASE WHEN tx > 0 THEN summer END AS SUMMER_DAYS, CASE WHEN tn > 0 THEN tropical END AS TROPICAL_NIGHTS,
       CASE WHEN pr > 0 THEN heavy END AS HEAVY_RAIN_DAYS, CAST(five.total AS BIGINT) AS WETTEST_5_DAYS,
       CASE WHEN pr > 0 THEN coalesce(spell.n, 0) END AS LONGEST_WET_SPELL
FROM k LEFT JOIN five ON k.ID = five.ID AND k.YEAR = five.YEAR LEFT JOIN spell ON k.ID = spell.ID AND k.YEAR = spell.YEAR""",
                                metadata=False, current=True)

SNOW_SEASON_EXTENT_BY_HEMISPHERE_SQL = with_ctes(""", top AS (
  SELECT trim(substr(line, 1, 11)) AS ID, TRY_CAST(trim(substr(max(line), 13, 8)) AS DOUBLE) AS LATITUDE FROM station_lines GROUP BY 1),
d AS (SELECT cur.ID, DAY, CAST(CASE WHEN LATITUDE < 0 THEN make_date(year(DAY), 1, 1)
                                    ELSE make_date(year(DAY - INTERVAL 6 MONTH), 7, 1) END AS DATE) AS SEASON_START
      FROM cur JOIN top ON cur.ID = top.ID WHERE ELEMENT = 'SNWD' AND VALUE > 0 AND LATITUDE IS NOT NULL),
g AS (SELECT ID, SEASON_START, DAY, DAY - CAST(row_number() OVER (PARTITION BY ID, SEASON_START ORDER BY DAY) AS INTEGER) AS run FROM d),
r AS (SELECT ID, SEASON_START, min(DAY) AS a, max(DAY) AS b, count(*) AS n FROM g GROUP BY ID, SEASON_START, run)
SELECT ID, SEASON_START, min(a) AS FIRST_DAY, max(b) AS LAST_DAY, CAST(sum(n) AS BIGINT) AS COVER_DAYS, max(n) AS LONGEST_COVER
FROM r GROUP BY ID, SEASON_START""", metadata=False, current=True)
