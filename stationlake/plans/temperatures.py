"""Daily temperatures of each station judged over time: readings that contradict each other, and long-term trends.

Both work on current readings, one per station, day and element.  Windows hold
one station's record of one element, whose length is set by the calendar and
not by how often a reading was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import observation_date
from stationlake.plans.inputs import Archive
from stationlake.plans.series import current_readings
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.archive import KEY

ELEMENTS = ["TMAX", "TMIN"]


def flagged_readings(typed: DataFrame) -> DataFrame:
    """Current TMAX and TMIN with a value and a real date, each with its own quality flag."""
    rows = typed.where(F.col("ELEMENT").isin(ELEMENTS) & F.col("OBS_DATE").isNotNull())
    last = rows.groupBy(*KEY).agg(F.max_by(F.struct("VALUE", "QUALITY_FLAG"), "LOADED_AT").alias("_LAST"))
    return last.where("_LAST.VALUE IS NOT NULL").select("ID", observation_date("DATE").alias("DAY"), "ELEMENT", "_LAST.*")


def quality_recheck(readings: DataFrame, spike: int = 250, streak: int = 20) -> DataFrame:
    """One row per reading and check that it fails; QUALITY_FLAG is null where no earlier check caught it.

    ``crossed``: a TMAX below the TMIN of the same day, and that TMIN.
    ``spike``: at least ``spike`` above the readings of both the day before and
    the day after, or as far below both; if one is missing, it passes.
    ``streak``: one of at least ``streak`` equal readings in a row; days
    without a reading don't end a row.
    """
    day, record = Window.partitionBy("ID", "DAY"), Window.partitionBy("ID", "ELEMENT").orderBy("DAY")

    def near(move, days: int):
        return F.when(move("DAY").over(record) == F.date_add("DAY", days), F.col("VALUE") - move("VALUE").over(record))

    # one shuffle by station serves all the windows
    r = readings.repartition("ID")
    r = r.withColumn("_GAP", F.max(F.when(F.col("ELEMENT") == "TMAX", F.col("VALUE"))).over(day) - F.max(F.when(F.col("ELEMENT") == "TMIN", F.col("VALUE"))).over(day))
    r = r.withColumn("_BEFORE", near(F.lag, -1)).withColumn("_AFTER", near(F.lead, 1))
    r = r.withColumn("_NEW", F.coalesce((F.lag("VALUE").over(record) != F.col("VALUE")).cast("int"), F.lit(0)))
    r = r.withColumn("_RUN", F.sum("_NEW").over(record.rowsBetween(Window.unboundedPreceding, 0)))
    r = r.withColumn("_LENGTH", F.count("*").over(Window.partitionBy("ID", "ELEMENT", "_RUN")))
    checks = {"crossed": F.col("_GAP") < 0,
              "spike": (F.least("_BEFORE", "_AFTER") >= spike) | (F.greatest("_BEFORE", "_AFTER") <= -spike),
              "streak": F.col("_LENGTH") >= streak}
    both = F.col("_BEFORE").isNotNull() & F.col("_AFTER").isNotNull()
    checks["spike"] = both & checks["spike"]
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    return r.select("ID", "DAY", "ELEMENT", F.explode(failed).alias("FAILED_CHECK"), "VALUE", "QUALITY_FLAG")


def station_temperature_trends(current: DataFrame, least_years: int = 10) -> DataFrame:
    """Trend of each station's TMAX and TMIN: the median slope between all pairs of its years, and its significance.

    A year's value is the mean distance of its readings from their calendar
    month's mean, so missing months don't pass for a trend.  The Mann-Kendall
    test counts rising against falling pairs.  A record's years fit in one row,
    so its pairs never leave that row.
    """
    rows = current.where(F.col("ELEMENT").isin(ELEMENTS) & F.col("VALUE").isNotNull())
    months = rows.groupBy("ID", "ELEMENT", F.month("DAY").alias("_M"), "YEAR").agg(F.sum("VALUE").alias("_SUM"), F.count("*").alias("_N"))
    same = Window.partitionBy("ID", "ELEMENT", "_M")
    months = months.withColumn("_MEAN", F.sum("_SUM").over(same) / F.sum("_N").over(same))
    years = months.groupBy("ID", "ELEMENT", "YEAR").agg((F.sum(F.col("_SUM") - F.col("_N") * F.col("_MEAN")) / F.sum("_N")).alias("x"))
    record = years.groupBy("ID", "ELEMENT").agg(F.array_sort(F.collect_list(F.struct("YEAR", "x"))).alias("_Y")).withColumn("YEARS", F.size("_Y").cast("bigint"))

    def later(a, i):
        return F.transform(F.slice("_Y", i + 2, F.size("_Y")), lambda b: F.struct((b["x"] - a["x"]).alias("rise"), (b["YEAR"] - a["YEAR"]).alias("years")))

    pairs = record.where(F.col("YEARS") >= least_years).withColumn("_P", F.flatten(F.transform("_Y", later)))
    slopes = F.array_sort(F.transform("_P", lambda p: p["rise"] / p["years"]))
    sign = F.aggregate("_P", F.lit(0), lambda s, p: s + F.when(p["rise"] >= 1e-6, 1).when(p["rise"] <= -1e-6, -1).otherwise(0))
    n = F.col("YEARS")
    size = F.size("_S")
    median = (F.element_at("_S", F.floor((size + 1) / 2).cast("int")) + F.element_at("_S", F.floor(size / 2).cast("int") + 1)) / 2
    z = F.signum(F.col("_T")) * (F.abs("_T") - 1) / F.sqrt(n * (n - 1) * (2 * n + 5) / 18)
    z = F.when(F.col("_T") == 0, 0.0).otherwise(z)
    return pairs.select("ID", "ELEMENT", "YEARS", slopes.alias("_S"), sign.alias("_T")).select(
        "ID", "ELEMENT", "YEARS", median.alias("SLOPE"), z.alias("Z"), (F.abs(z) > 1.96).alias("SIGNIFICANT"))


# --- jobs -----------------------------------------------------------------------


def quality_recheck_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_recheck(flagged_readings(Archive(spark, tables_dir).typed))


def station_temperature_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return station_temperature_trends(current_readings(a.typed, ELEMENTS, a.observation_rows))


# --- expected results as DuckDB SQL ----------------------------------------------

QUALITY_RECHECK_SQL = with_ctes(""", r AS (
  SELECT ID, OBS_DATE AS DAY, ELEMENT, VALUE, QUALITY_FLAG FROM (
    SELECT * FROM obs WHERE OBS_DATE IS NOT NULL AND ELEMENT IN ('TMAX', 'TMIN')
    QUALIFY row_number() OVER (PARTITION BY ID, DATE, ELEMENT ORDER BY LOADED_AT DESC) = 1) WHERE VALUE IS NOT NULL),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY ID, ELEMENT ORDER BY DAY) - row_number() OVER (PARTITION BY ID, ELEMENT, VALUE ORDER BY DAY) AS run FROM r),
long AS (SELECT *, count(*) OVER (PARTITION BY ID, ELEMENT, VALUE, run) AS n FROM runs)
SELECT a.ID, a.DAY, a.ELEMENT, 'crossed' AS FAILED_CHECK, a.VALUE, a.QUALITY_FLAG
FROM r a JOIN r b ON a.ID IS NOT DISTINCT FROM b.ID AND a.DAY = b.DAY AND a.ELEMENT <> b.ELEMENT
WHERE CASE WHEN a.ELEMENT = 'TMAX' THEN a.VALUE < b.VALUE ELSE b.VALUE < a.VALUE END
UNION ALL SELECT a.ID, a.DAY, a.ELEMENT, 'spike', a.VALUE, a.QUALITY_FLAG
FROM r a JOIN r b ON a.ID IS NOT DISTINCT FROM b.ID AND a.ELEMENT = b.ELEMENT AND b.DAY = a.DAY - 1
         JOIN r c ON a.ID IS NOT DISTINCT FROM c.ID AND a.ELEMENT = c.ELEMENT AND c.DAY = a.DAY + 1
WHERE (a.VALUE - b.VALUE >= 250 AND a.VALUE - c.VALUE >= 250) OR (b.VALUE - a.VALUE >= 250 AND c.VALUE - a.VALUE >= 250)
UNION ALL SELECT ID, DAY, ELEMENT, 'streak', VALUE, QUALITY_FLAG FROM long WHERE n >= 20""", metadata=False, observations=True)

STATION_TEMPERATURE_TRENDS_SQL = with_ctes(""", r AS (
  SELECT ID, ELEMENT, year(DAY) AS y, VALUE - avg(VALUE) OVER (PARTITION BY ID, ELEMENT, month(DAY)) AS anomaly
  FROM cur WHERE ELEMENT IN ('TMAX', 'TMIN') AND VALUE IS NOT NULL),
years AS (SELECT ID, ELEMENT, y, avg(anomaly) AS x, count(*) OVER (PARTITION BY ID, ELEMENT) AS n FROM r GROUP BY ID, ELEMENT, y),
pairs AS (
  SELECT a.ID, a.ELEMENT, a.n, (b.x - a.x) / (b.y - a.y) AS slope, CASE WHEN b.x - a.x >= 1e-6 THEN 1 WHEN b.x - a.x <= -1e-6 THEN -1 ELSE 0 END AS s
  FROM years a JOIN years b ON a.ID IS NOT DISTINCT FROM b.ID AND a.ELEMENT = b.ELEMENT AND a.y < b.y WHERE a.n >= 10),
trends AS (SELECT ID, ELEMENT, n AS YEARS, median(slope) AS SLOPE, sum(s) AS s FROM pairs GROUP BY ID, ELEMENT, n)
SELECT ID, ELEMENT, YEARS, SLOPE, CASE WHEN s = 0 THEN 0 ELSE sign(s) * (abs(s) - 1) / sqrt(YEARS * (YEARS - 1) * (2 * YEARS + 5) / 18) END AS Z,
       abs(Z) > 1.96 AS SIGNIFICANT
FROM trends""", metadata=False, current=True)
