"""Further archive reports: network coverage by country and year, readings far
outside their station's usual range, and the extent of each snow season.

Like the other observation jobs they aggregate with map-side combining first
and join only small per-station or per-country summaries; windows are
partitioned by station and season, which bounds each partition to one
season of one station's current readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.relational import distinct_values, filter_in
from stationlake.plans.inputs import Archive
from stationlake.plans.series import current_readings
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.layouts import CORE_ELEMENTS


def country_year_coverage(typed: DataFrame, located: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Per (COUNTRY_CODE, YEAR, core ELEMENT): STATIONS reporting at least one
    value that year, the country's located stations (COUNTRY_STATIONS) and the
    share.  Observations of unknown stations are left out."""
    reporting = distinct_values(
        filter_in(typed, "ELEMENT", CORE_ELEMENTS).where(F.col("VALUE").isNotNull() & F.col("YEAR").isNotNull()),
        ["ID", "YEAR", "ELEMENT"])
    codes = distinct_values(located.where(F.col("ID").isNotNull()), ["ID", "COUNTRY_CODE"])
    j = reporting.join(bounded_broadcast(codes, station_rows), "ID", "inner")
    per = j.groupBy("COUNTRY_CODE", "YEAR", "ELEMENT").agg(F.count(F.lit(1)).alias("STATIONS"))
    totals = codes.groupBy("COUNTRY_CODE").agg(F.count_distinct("ID").alias("COUNTRY_STATIONS"))
    out = per.join(bounded_broadcast(totals, station_rows), "COUNTRY_CODE", "inner")
    return out.select("COUNTRY_CODE", "YEAR", "ELEMENT", "STATIONS", "COUNTRY_STATIONS",
                      (F.col("STATIONS") / F.col("COUNTRY_STATIONS")).alias("SHARE"))


def value_outliers(typed: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from
    the mean of their station, element and calendar month, with the quality
    flag they carry (or not), to check the flags against the data.

    Every delivered row with a value and a real date counts.  The per
    station-month statistics are an aggregate; joining them back is a
    broadcast when adaptive execution measures them small, else a shuffle
    join with skew splitting.
    """
    rows = (typed.where(F.col("VALUE").isNotNull() & F.col("OBS_DATE").isNotNull())
            .select("ID", "DATE", "ELEMENT", "VALUE", "QUALITY_FLAG", F.month("OBS_DATE").alias("MONTH")))
    stats = rows.groupBy("ID", "ELEMENT", "MONTH").agg(F.avg("VALUE").alias("MEAN"),
                                                       F.stddev_pop("VALUE").alias("STDDEV"))
    j = rows.join(stats, ["ID", "ELEMENT", "MONTH"], "inner")
    z = (F.col("VALUE") - F.col("MEAN")) / F.col("STDDEV")
    return (j.where(F.col("STDDEV") > 0).withColumn("Z", z).where(F.abs(F.col("Z")) > threshold)
            .select("ID", "DATE", "ELEMENT", "VALUE", "QUALITY_FLAG", "MONTH", "MEAN", "STDDEV", "Z"))


def snow_season_extent(current: DataFrame) -> DataFrame:
    """Per station and snow season (July to June, named by the year it starts):
    first and last day with snow depth above zero, days with snow on the
    ground, and the longest run of consecutive reported days with snow cover
    with the day it began.  Seasons with SNWD reports but no snow have zero
    days and null dates."""
    s = (current.where((F.col("ELEMENT") == "SNWD") & F.col("VALUE").isNotNull())
         .select("ID", "DAY", "VALUE", F.year(F.add_months("DAY", -6)).alias("SEASON")))
    snow = F.col("VALUE") > 0
    w = Window.partitionBy("ID", "SEASON").orderBy("DAY").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = s.withColumn("_SO_FAR", F.sum(snow.cast("int")).over(w).cast("int"))
    runs = runs.withColumn("_RUN", F.when(snow, F.date_sub("DAY", F.col("_SO_FAR"))))
    spans = runs.groupBy("ID", "SEASON", "_RUN").agg(
        F.count(F.lit(1)).alias("_LEN"), F.min("DAY").alias("_START"), F.max("DAY").alias("_END"))
    best = F.min(F.when(F.col("_RUN").isNotNull(),
                        F.struct((-F.col("_LEN")).alias("n"), F.col("_START").alias("s")))).alias("_B")
    per = spans.groupBy("ID", "SEASON").agg(
        F.min(F.when(F.col("_RUN").isNotNull(), F.col("_START"))).alias("FIRST_SNOW_DAY"),
        F.max(F.when(F.col("_RUN").isNotNull(), F.col("_END"))).alias("LAST_SNOW_DAY"),
        F.sum(F.when(F.col("_RUN").isNotNull(), F.col("_LEN")).otherwise(F.lit(0))).alias("SNOW_DAYS"),
        best,
    )
    return per.select("ID", "SEASON", "FIRST_SNOW_DAY", "LAST_SNOW_DAY", "SNOW_DAYS",
                      F.coalesce(-F.col("_B.n"), F.lit(0)).cast("int").alias("LONGEST_COVER"),
                      F.col("_B.s").alias("LONGEST_COVER_START"))


def element_reporting_changes(typed: DataFrame) -> DataFrame:
    """When each station started, paused, resumed and stopped reporting each
    element, from the years that have at least one value.

    One row per change: CHANGE is ``started`` (first year), ``paused`` (a
    year followed by a gap; GAP_YEARS is its length), ``resumed`` (the year
    after a gap) or ``stopped`` (last year).  The window runs over one
    station-element's distinct years, so its size is bounded by the date span.
    """
    years = distinct_values(typed.where(F.col("VALUE").isNotNull() & F.col("YEAR").isNotNull()),
                            ["ID", "ELEMENT", "YEAR"])
    w = Window.partitionBy("ID", "ELEMENT").orderBy("YEAR")
    marked = years.select("ID", "ELEMENT", "YEAR",
                          F.lag("YEAR").over(w).alias("_PREV"), F.lead("YEAR").over(w).alias("_NEXT"))
    changes = [
        (F.col("_PREV").isNull(), "started", F.lit(None).cast("int")),
        (F.col("_PREV") < F.col("YEAR") - 1, "resumed", F.col("YEAR") - F.col("_PREV") - 1),
        (F.col("_NEXT") > F.col("YEAR") + 1, "paused", F.col("_NEXT") - F.col("YEAR") - 1),
        (F.col("_NEXT").isNull(), "stopped", F.lit(None).cast("int")),
    ]
    events = F.array(*[F.when(cond, F.struct(F.lit(name).alias("CHANGE"), gap.alias("GAP_YEARS")))
                       for cond, name, gap in changes])
    return (marked.select("ID", "ELEMENT", "YEAR", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("_E"))
            .select("ID", "ELEMENT", "YEAR", F.col("_E.CHANGE").alias("CHANGE"),
                    F.col("_E.GAP_YEARS").cast("int").alias("GAP_YEARS")))


# --- jobs -----------------------------------------------------------------------


def country_year_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return country_year_coverage(a.typed, a.station_countries, a.station_rows)


def value_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_outliers(Archive(spark, tables_dir).typed)


def element_reporting_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return element_reporting_changes(Archive(spark, tables_dir).typed)


def snow_season_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return snow_season_extent(current_readings(a.typed, ["SNWD"], a.observation_rows))


# --- expected results as DuckDB SQL ----------------------------------------------

COUNTRY_YEAR_COVERAGE_SQL = with_ctes(""", rep AS (
  SELECT DISTINCT ID, YEAR, ELEMENT FROM obs
  WHERE ELEMENT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND VALUE IS NOT NULL AND YEAR IS NOT NULL),
codes AS (SELECT DISTINCT ID, COUNTRY_CODE FROM located WHERE ID IS NOT NULL),
totals AS (SELECT COUNTRY_CODE, count(DISTINCT ID) AS COUNTRY_STATIONS FROM codes GROUP BY COUNTRY_CODE)
SELECT p.COUNTRY_CODE, p.YEAR, p.ELEMENT, p.STATIONS, t.COUNTRY_STATIONS, p.STATIONS / t.COUNTRY_STATIONS AS SHARE
FROM (SELECT c.COUNTRY_CODE, r.YEAR, r.ELEMENT, count(*) AS STATIONS
      FROM rep r JOIN codes c ON r.ID = c.ID GROUP BY c.COUNTRY_CODE, r.YEAR, r.ELEMENT) p
JOIN totals t ON p.COUNTRY_CODE = t.COUNTRY_CODE""", observations=True)

VALUE_OUTLIERS_SQL = with_ctes(""", r AS (
  SELECT ID, DATE, ELEMENT, VALUE, QUALITY_FLAG, CAST(month(OBS_DATE) AS INTEGER) AS MONTH FROM obs
  WHERE VALUE IS NOT NULL AND OBS_DATE IS NOT NULL),
s AS (SELECT ID, ELEMENT, MONTH, avg(VALUE) AS MEAN, stddev_pop(VALUE) AS STDDEV FROM r GROUP BY ID, ELEMENT, MONTH)
SELECT * FROM (
  SELECT r.ID, r.DATE, r.ELEMENT, r.VALUE, r.QUALITY_FLAG, r.MONTH, s.MEAN, s.STDDEV,
         (r.VALUE - s.MEAN) / s.STDDEV AS Z
  FROM r JOIN s ON r.ID = s.ID AND r.ELEMENT = s.ELEMENT AND r.MONTH = s.MONTH WHERE s.STDDEV > 0) t
WHERE abs(Z) > 4""", metadata=False, observations=True)

ELEMENT_REPORTING_CHANGES_SQL = with_ctes(""", y AS (
  SELECT DISTINCT ID, ELEMENT, YEAR FROM obs WHERE VALUE IS NOT NULL AND YEAR IS NOT NULL),
m AS (SELECT ID, ELEMENT, YEAR, lag(YEAR) OVER (PARTITION BY ID, ELEMENT ORDER BY YEAR) AS prev,
             lead(YEAR) OVER (PARTITION BY ID, ELEMENT ORDER BY YEAR) AS next FROM y)
SELECT ID, ELEMENT, YEAR, 'started' AS CHANGE, CAST(NULL AS INTEGER) AS GAP_YEARS FROM m WHERE prev IS NULL
UNION ALL SELECT ID, ELEMENT, YEAR, 'resumed', CAST(YEAR - prev - 1 AS INTEGER) FROM m WHERE prev < YEAR - 1
UNION ALL SELECT ID, ELEMENT, YEAR, 'paused', CAST(next - YEAR - 1 AS INTEGER) FROM m WHERE next > YEAR + 1
UNION ALL SELECT ID, ELEMENT, YEAR, 'stopped', CAST(NULL AS INTEGER) FROM m WHERE next IS NULL""",
                                          metadata=False, observations=True)

SNOW_SEASON_EXTENT_SQL = with_ctes(""", s AS (
  SELECT ID, DAY, VALUE, CAST(year(DAY - INTERVAL 6 MONTH) AS INTEGER) AS SEASON
  FROM cur WHERE ELEMENT = 'SNWD' AND VALUE IS NOT NULL),
d AS (SELECT ID, SEASON, DAY, DAY - CAST(row_number() OVER (PARTITION BY ID, SEASON ORDER BY DAY) AS INTEGER) AS g
      FROM s WHERE VALUE > 0),
runs AS (SELECT ID, SEASON, g, count(*) AS len, min(DAY) AS start, max(DAY) AS stop FROM d GROUP BY ID, SEASON, g),
best AS (SELECT ID, SEASON, len, start,
                row_number() OVER (PARTITION BY ID, SEASON ORDER BY len DESC, start) AS rn FROM runs),
agg AS (SELECT ID, SEASON, min(start) AS FIRST_SNOW_DAY, max(stop) AS LAST_SNOW_DAY, sum(len) AS SNOW_DAYS
        FROM runs GROUP BY ID, SEASON)
SELECT y.ID, y.SEASON, a.FIRST_SNOW_DAY, a.LAST_SNOW_DAY, CAST(coalesce(a.SNOW_DAYS, 0) AS BIGINT) AS SNOW_DAYS,
       CAST(coalesce(b.len, 0) AS INTEGER) AS LONGEST_COVER, b.start AS LONGEST_COVER_START
FROM (SELECT DISTINCT ID, SEASON FROM s) y
LEFT JOIN agg a ON y.ID = a.ID AND y.SEASON = a.SEASON
LEFT JOIN best b ON y.ID = b.ID AND y.SEASON = b.SEASON AND b.rn = 1""", metadata=False, current=True)
