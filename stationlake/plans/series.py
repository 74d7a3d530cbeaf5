"""Per-station daily series: the wide station-day table, yearly totals,
record extremes, completeness, rolling sums, dry spells, monthly normals and
anomalies.

Most of these work on *current* readings: the latest arrival per station,
date and element.  Rows are dealt out by station-year, so a very busy station
is spread over many tasks.  After the reduction, one station-year holds at
most one reading per day and element, so windows partitioned by (ID, YEAR)
have bounded size no matter how the archive grows or how skewed it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import observation_date
from stationlake.operators.parts import gather
from stationlake.operators.relational import pivot_mean
from stationlake.plans.inputs import Archive
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.archive import KEY, latest_values
from stationlake.sources.layouts import CORE_ELEMENTS


def current_readings(typed: DataFrame, elements: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """Latest VALUE per (ID, DATE, ELEMENT) with a real calendar date, plus DAY and YEAR.

    Station-years stay together, so later steps by (ID, YEAR) need no further
    shuffle.  ``rows`` is an upper bound on the rows of ``typed``; with it, the
    memory of a task doesn't depend on how large the archive is.
    """
    t = typed.where(F.col("OBS_DATE").isNotNull())
    if elements is not None:
        t = t.where(F.col("ELEMENT").isin(elements))
    t = gather(t.select(*KEY, "VALUE", "LOADED_AT", F.year("OBS_DATE").alias("YEAR")), ["ID", "YEAR"], rows)
    cur = latest_values(t, ["YEAR"])
    return cur.select("ID", "ELEMENT", "VALUE", observation_date("DATE").alias("DAY"), "YEAR")


def station_day_wide(typed: DataFrame) -> DataFrame:
    """One row per (ID, DAY) with the mean VALUE of each core element that day."""
    t = (typed.where(F.col("OBS_DATE").isNotNull() & F.col("ELEMENT").isin(CORE_ELEMENTS))
         .select("ID", F.col("OBS_DATE").alias("DAY"), "ELEMENT", "VALUE"))
    return pivot_mean(t, ["ID", "DAY"], "ELEMENT", CORE_ELEMENTS, "VALUE")


def station_year_precipitation(current: DataFrame) -> DataFrame:
    """Per (ID, YEAR): PRCP total (tenths of mm), reporting days and wet days."""
    p = current.where(F.col("ELEMENT") == "PRCP")
    return p.groupBy("ID", "YEAR").agg(
        F.sum("VALUE").alias("TOTAL"),
        F.count("VALUE").alias("DAYS"),
        F.count_if(F.col("VALUE") > 0).alias("WET_DAYS"),
    )


def station_record_extremes(current: DataFrame) -> DataFrame:
    """Per (ID, ELEMENT): highest and lowest VALUE, each with its earliest day.

    ``min`` over (value, day) structs picks the extreme and, among ties, the
    earliest day in one pass.
    """
    c = current.where(F.col("VALUE").isNotNull())
    hi = F.min(F.struct((-F.col("VALUE").cast("bigint")).alias("v"), F.col("DAY").alias("d"))).alias("_HI")
    lo = F.min(F.struct(F.col("VALUE").alias("v"), F.col("DAY").alias("d"))).alias("_LO")
    agg = c.groupBy("ID", "ELEMENT").agg(hi, lo)
    return agg.select(
        "ID", "ELEMENT",
        (-F.col("_HI.v")).cast("int").alias("MAX_VALUE"), F.col("_HI.d").alias("MAX_DAY"),
        F.col("_LO.v").alias("MIN_VALUE"), F.col("_LO.d").alias("MIN_DAY"),
    )


def station_year_completeness(typed: DataFrame, rows: int | None = None) -> DataFrame:
    """Share of a year's days on which a station reported each core element.

    Every row with a value counts (not only current ones); a day counts once.
    ``rows`` is an upper bound on the rows of ``typed``, which sizes the tasks.
    """
    t = typed.where(F.col("OBS_DATE").isNotNull() & F.col("ELEMENT").isin(CORE_ELEMENTS)
                    & F.col("VALUE").isNotNull())
    days = t.select("ID", "ELEMENT", F.year("OBS_DATE").alias("YEAR"), F.col("OBS_DATE").alias("DAY"))
    per_year = gather(days, ["ID", "YEAR"], rows).distinct().groupBy("ID", "ELEMENT", "YEAR").agg(
        F.count(F.lit(1)).alias("DAYS_REPORTED"))
    days_in_year = F.dayofyear(F.make_date(F.col("YEAR"), F.lit(12), F.lit(31)))
    return per_year.select(
        "ID", "ELEMENT", "YEAR", "DAYS_REPORTED", days_in_year.alias("DAYS_IN_YEAR"),
        (F.col("DAYS_REPORTED") / days_in_year).alias("COMPLETENESS"))


def rolling_precipitation_30d(current: DataFrame, window_days: int = 30) -> DataFrame:
    """Per (ID, DAY) with a PRCP amount: total and reporting days over the
    trailing ``window_days`` calendar days.

    Windows are partitioned by (ID, YEAR) rather than by station, so no task
    holds a whole station's history.  The last ``window_days - 1`` days of a
    year are also copied into the next year's partition as look-back rows
    (about 8 % extra rows); only each row's home-year result is kept.
    """
    p = current.where((F.col("ELEMENT") == "PRCP") & F.col("VALUE").isNotNull()).select("ID", "DAY", "YEAR", "VALUE")
    near_end = F.year(F.date_add("DAY", window_days - 1)) > F.col("YEAR")
    offsets = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    both = p.withColumn("_OFF", F.explode(offsets)).withColumn("_BLOCK", F.col("YEAR") + F.col("_OFF"))
    w = (Window.partitionBy("ID", "_BLOCK").orderBy(F.unix_date("DAY"))
         .rangeBetween(-(window_days - 1), 0))
    out = (both.withColumn("TOTAL_30D", F.sum("VALUE").over(w))
           .withColumn("DAYS_30D", F.count("VALUE").over(w))
           .where(F.col("_OFF") == 0))
    return out.select("ID", "DAY", "TOTAL_30D", "DAYS_30D")


def longest_dry_spell(current: DataFrame) -> DataFrame:
    """Per (ID, YEAR) with a PRCP report: the longest run of consecutive dry
    (VALUE = 0) reported days and the first day of the earliest such run.

    Within a station-year ordered by day, ``DAY - (dry days so far)`` is
    constant exactly along a run of consecutive dry days; a wet day or a
    missing day changes it.  All steps share the (ID, YEAR) partitioning, so
    there is one shuffle after the current readings.
    """
    p = current.where((F.col("ELEMENT") == "PRCP") & F.col("VALUE").isNotNull()).select("ID", "YEAR", "DAY", "VALUE")
    dry = F.col("VALUE") == 0
    w = Window.partitionBy("ID", "YEAR").orderBy("DAY").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = p.withColumn("_DRY_SO_FAR", F.sum(dry.cast("int")).over(w).cast("int"))
    runs = runs.withColumn("_RUN", F.when(dry, F.date_sub("DAY", F.col("_DRY_SO_FAR"))))
    spells = runs.groupBy("ID", "YEAR", "_RUN").agg(F.count(F.lit(1)).alias("_LEN"), F.min("DAY").alias("_START"))
    best = F.min(F.when(F.col("_RUN").isNotNull(),
                        F.struct((-F.col("_LEN")).alias("n"), F.col("_START").alias("s")))).alias("_B")
    per_year = spells.groupBy("ID", "YEAR").agg(best)
    return per_year.select(
        "ID", "YEAR",
        F.coalesce(-F.col("_B.n"), F.lit(0)).cast("int").alias("LONGEST"),
        F.col("_B.s").alias("START_DAY"))


def monthly_station_normals(current: DataFrame, first_year: int = 1981, last_year: int = 2010) -> DataFrame:
    """Per (ID, MONTH) over a base period: mean TMAX and TMIN readings and the
    mean over years of the month's PRCP total."""
    c = current.where(F.col("ELEMENT").isin("TMAX", "TMIN", "PRCP") & F.col("VALUE").isNotNull()
                      & F.col("YEAR").between(first_year, last_year))
    c = c.withColumn("MONTH", F.month("DAY"))

    def part(e: str, fn) -> F.Column:
        return fn(F.when(F.col("ELEMENT") == e, F.col("VALUE")))

    ym = c.groupBy("ID", "YEAR", "MONTH").agg(
        part("TMAX", F.sum).alias("_TX_S"), part("TMAX", F.count).alias("_TX_N"),
        part("TMIN", F.sum).alias("_TN_S"), part("TMIN", F.count).alias("_TN_N"),
        part("PRCP", F.sum).alias("_P_S"),
    )
    return ym.groupBy("ID", "MONTH").agg(
        F.try_divide(F.sum("_TX_S").cast("double"), F.sum("_TX_N")).alias("TMAX"),
        F.try_divide(F.sum("_TN_S").cast("double"), F.sum("_TN_N")).alias("TMIN"),
        F.avg("_P_S").alias("PRCP"),
    )


def daily_temperature_anomalies(current: DataFrame) -> DataFrame:
    """Per (ID, DAY): TMAX, its departure from the station's calendar-month
    mean, and that departure in population standard deviations (null when the
    deviation is 0).

    The baseline is an aggregate (one row per station-month); joining it back
    is a broadcast when adaptive execution measures it small, otherwise a
    shuffle join whose partitions hold one station-month each.
    """
    t = (current.where((F.col("ELEMENT") == "TMAX") & F.col("VALUE").isNotNull())
         .select("ID", "DAY", "VALUE", F.month("DAY").alias("MONTH")))
    base = t.groupBy("ID", "MONTH").agg(F.avg("VALUE").alias("_MU"), F.stddev_pop("VALUE").alias("_SD"), (F.min("VALUE") < F.max("VALUE")).alias("_VARIES"))
    j = t.join(base, ["ID", "MONTH"], "inner")
    anomaly = F.col("VALUE") - F.col("_MU")
    return j.select("ID", "DAY", "VALUE", anomaly.alias("ANOMALY"),
                    F.when(F.col("_VARIES"), anomaly / F.col("_SD")).alias("Z"))


# --- jobs -----------------------------------------------------------------------


def _current(spark: SparkSession, tables_dir: str, elements: list[str] | None) -> DataFrame:
    a = Archive(spark, tables_dir)
    return current_readings(a.typed, elements, a.observation_rows)


def station_day_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_day_wide(Archive(spark, tables_dir).typed)


def station_year_precipitation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_year_precipitation(_current(spark, tables_dir, ["PRCP"]))


def station_record_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_record_extremes(_current(spark, tables_dir, None))


def station_year_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return station_year_completeness(a.typed, a.observation_rows)


def rolling_precipitation_30d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_precipitation_30d(_current(spark, tables_dir, ["PRCP"]))


def longest_dry_spell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_dry_spell(_current(spark, tables_dir, ["PRCP"]))


def monthly_station_normals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_station_normals(_current(spark, tables_dir, ["TMAX", "TMIN", "PRCP"]))


def daily_temperature_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_temperature_anomalies(_current(spark, tables_dir, ["TMAX"]))


# --- expected results as DuckDB SQL ----------------------------------------------

STATION_DAY_WIDE_SQL = with_ctes("""
SELECT ID, OBS_DATE AS DAY,
       avg(VALUE) FILTER (WHERE ELEMENT = 'PRCP') AS PRCP, avg(VALUE) FILTER (WHERE ELEMENT = 'SNOW') AS SNOW,
       avg(VALUE) FILTER (WHERE ELEMENT = 'SNWD') AS SNWD, avg(VALUE) FILTER (WHERE ELEMENT = 'TMAX') AS TMAX,
       avg(VALUE) FILTER (WHERE ELEMENT = 'TMIN') AS TMIN
FROM obs WHERE OBS_DATE IS NOT NULL AND ELEMENT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY ID, OBS_DATE""", metadata=False, observations=True)

STATION_YEAR_PRECIPITATION_SQL = with_ctes("""
SELECT ID, CAST(year(DAY) AS INTEGER) AS YEAR, CAST(sum(VALUE) AS BIGINT) AS TOTAL, count(VALUE) AS DAYS,
       count(*) FILTER (WHERE VALUE > 0) AS WET_DAYS
FROM cur WHERE ELEMENT = 'PRCP' GROUP BY 1, 2""", metadata=False, current=True)

STATION_RECORD_EXTREMES_SQL = with_ctes("""
SELECT ID, ELEMENT, max(mx) AS MAX_VALUE, min(DAY) FILTER (WHERE VALUE = mx) AS MAX_DAY,
       max(mn) AS MIN_VALUE, min(DAY) FILTER (WHERE VALUE = mn) AS MIN_DAY
FROM (SELECT ID, ELEMENT, VALUE, DAY, max(VALUE) OVER (PARTITION BY ID, ELEMENT) AS mx,
             min(VALUE) OVER (PARTITION BY ID, ELEMENT) AS mn
      FROM cur WHERE VALUE IS NOT NULL) t
GROUP BY ID, ELEMENT""", metadata=False, current=True)

STATION_YEAR_COMPLETENESS_SQL = with_ctes("""
SELECT ID, ELEMENT, CAST(year(OBS_DATE) AS INTEGER) AS YEAR, count(DISTINCT OBS_DATE) AS DAYS_REPORTED,
       CAST(dayofyear(make_date(year(OBS_DATE), 12, 31)) AS INTEGER) AS DAYS_IN_YEAR,
       count(DISTINCT OBS_DATE) / dayofyear(make_date(year(OBS_DATE), 12, 31)) AS COMPLETENESS
FROM obs WHERE OBS_DATE IS NOT NULL AND VALUE IS NOT NULL AND ELEMENT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY ID, ELEMENT, year(OBS_DATE)""", metadata=False, observations=True)

ROLLING_PRECIPITATION_30D_SQL = with_ctes(""", p AS (SELECT ID, DAY, VALUE FROM cur WHERE ELEMENT = 'PRCP' AND VALUE IS NOT NULL)
SELECT a.ID, a.DAY, CAST(sum(b.VALUE) AS BIGINT) AS TOTAL_30D, count(*) AS DAYS_30D
FROM p a JOIN p b ON a.ID = b.ID AND b.DAY BETWEEN a.DAY - 29 AND a.DAY
GROUP BY a.ID, a.DAY""", metadata=False, current=True)

LONGEST_DRY_SPELL_SQL = with_ctes(""", p AS (
  SELECT ID, CAST(year(DAY) AS INTEGER) AS YEAR, DAY, VALUE FROM cur WHERE ELEMENT = 'PRCP' AND VALUE IS NOT NULL),
d AS (SELECT ID, YEAR, DAY, DAY - CAST(row_number() OVER (PARTITION BY ID, YEAR ORDER BY DAY) AS INTEGER) AS g
      FROM p WHERE VALUE = 0),
s AS (SELECT ID, YEAR, g, count(*) AS len, min(DAY) AS start FROM d GROUP BY ID, YEAR, g),
b AS (SELECT ID, YEAR, len, start,
             row_number() OVER (PARTITION BY ID, YEAR ORDER BY len DESC, start) AS rn FROM s)
SELECT y.ID, y.YEAR, CAST(coalesce(b.len, 0) AS INTEGER) AS LONGEST, b.start AS START_DAY
FROM (SELECT DISTINCT ID, YEAR FROM p) y LEFT JOIN b ON y.ID = b.ID AND y.YEAR = b.YEAR AND b.rn = 1""",
                                  metadata=False, current=True)

MONTHLY_STATION_NORMALS_SQL = with_ctes(""", m AS (
  SELECT ID, year(DAY) AS y, CAST(month(DAY) AS INTEGER) AS MONTH, ELEMENT, VALUE FROM cur
  WHERE ELEMENT IN ('TMAX', 'TMIN', 'PRCP') AND VALUE IS NOT NULL AND year(DAY) BETWEEN 1981 AND 2010),
t AS (SELECT ID, MONTH, avg(VALUE) FILTER (WHERE ELEMENT = 'TMAX') AS TMAX,
             avg(VALUE) FILTER (WHERE ELEMENT = 'TMIN') AS TMIN FROM m GROUP BY ID, MONTH),
pm AS (SELECT ID, MONTH, avg(s) AS PRCP FROM (
         SELECT ID, y, MONTH, sum(VALUE) AS s FROM m WHERE ELEMENT = 'PRCP' GROUP BY ID, y, MONTH) q
       GROUP BY ID, MONTH)
SELECT t.ID, t.MONTH, t.TMAX, t.TMIN, pm.PRCP FROM t LEFT JOIN pm ON t.ID = pm.ID AND t.MONTH = pm.MONTH""",
                                        metadata=False, current=True)

DAILY_TEMPERATURE_ANOMALIES_SQL = with_ctes(""", t AS (
  SELECT ID, DAY, VALUE, month(DAY) AS m FROM cur WHERE ELEMENT = 'TMAX' AND VALUE IS NOT NULL),
b AS (SELECT ID, m, avg(VALUE) AS mu, stddev_pop(VALUE) AS sd FROM t GROUP BY ID, m)
SELECT t.ID, t.DAY, t.VALUE, t.VALUE - b.mu AS ANOMALY,
       CASE WHEN b.sd = 0 THEN NULL ELSE (t.VALUE - b.mu) / b.sd END AS Z
FROM t JOIN b ON t.ID = b.ID AND t.m = b.m""", metadata=False, current=True)
