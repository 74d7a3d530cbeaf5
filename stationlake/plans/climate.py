"""Temperature and rainfall by country and year, and the chart data built
from them (yearly series per station, country means and map bands).

Plans pre-aggregate the archive per station before they touch the catalogue:
the per-(ID, YEAR) partial sums are tiny next to the rows, so the join to the
station dimension is cheap whether or not it is broadcast, and a busy station
is split by year in the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import map_key, midrange, observation_date, rainfall_band
from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.relational import filter_null, global_extent, group_mean, join_one_to_many
from stationlake.plans.inputs import Archive
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.layouts import OBSERVATION_FIELDS
from stationlake.sources.readers import scan_csv_parts
from stationlake.sources.sinks import output_dir, sink_csv

TEMPERATURE_ELEMENTS = ["TMIN", "TMAX"]


def country_temperatures(typed: DataFrame, catalogue: DataFrame, country: str = "NZ",
                         catalogue_rows: int | None = None) -> DataFrame:
    """TMIN and TMAX rows of one country's stations with COUNTRY_CODE,
    STATION_NAME and YEAR; repeats kept, unknown stations excluded.  A station
    with several lines counts once, under the first of its names.

    The country code is the ID prefix, so the prefix test is also applied to
    the observations, where Parquet can use it to skip row groups.
    """
    stations = (catalogue.where(F.col("COUNTRY_CODE") == country)
                .groupBy(F.col("ID").alias("_S_ID"), "COUNTRY_CODE").agg(F.min("STATION_NAME").alias("STATION_NAME")))
    rows = typed.where(F.col("ELEMENT").isin(TEMPERATURE_ELEMENTS) & F.col("ID").startswith(country))
    j = rows.join(bounded_broadcast(stations, catalogue_rows), rows["ID"] == F.col("_S_ID"), "inner")
    return j.select(*OBSERVATION_FIELDS, "COUNTRY_CODE", "STATION_NAME", "YEAR")


def country_temperature_span(temps: DataFrame) -> DataFrame:
    """Rows, first year and last year of a temperature extract (one row)."""
    span = global_extent(temps, "YEAR", F.count(F.lit(1)).alias("ROW_COUNT"))
    return span.select("ROW_COUNT", F.col("MIN_YEAR").alias("FIRST_YEAR"), F.col("MAX_YEAR").alias("LAST_YEAR"))


def rainfall_by_country_year(typed: DataFrame, located: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Mean PRCP VALUE per (YEAR, COUNTRY_CODE, COUNTRY_NAME), wettest first.

    Every row counts (flags, repeats and revisions included); unknown stations
    form a null-country group per year.  Sums and counts are taken per
    (ID, YEAR) first; a station with several catalogue rows counts once.
    """
    per_station = (typed.where(F.col("ELEMENT") == "PRCP")
                   .groupBy("ID", "YEAR")
                   .agg(F.sum("VALUE").alias("_SUM"), F.count("VALUE").alias("_CNT")))
    names = located.select(F.col("ID").alias("_L_ID"), "COUNTRY_CODE", "COUNTRY_NAME").distinct()
    j = per_station.join(bounded_broadcast(names, station_rows), F.col("ID") == F.col("_L_ID"), "left")
    out = j.groupBy("YEAR", "COUNTRY_CODE", "COUNTRY_NAME").agg(
        F.try_divide(F.sum("_SUM").cast("double"), F.sum("_CNT")).alias("AVERAGE_RAINFALL"))
    return (out.select("COUNTRY_NAME", "YEAR", "AVERAGE_RAINFALL", "COUNTRY_CODE")
            .orderBy(F.desc_nulls_last("AVERAGE_RAINFALL"), F.asc_nulls_last("YEAR"),
                     F.asc_nulls_last("COUNTRY_CODE"), F.asc_nulls_last("COUNTRY_NAME")))


def station_country_rainfall(yearly: DataFrame, located: DataFrame) -> DataFrame:
    """Each country-year rainfall row repeated for every station of that country.

    A one-to-many join on COUNTRY_CODE: it gives each station the rainfall
    context of its country, and multiplies rows by design (the null-country
    group matches no station and keeps one row).
    """
    stations = located.select("COUNTRY_CODE", "ID", "STATION_NAME")
    return join_one_to_many(yearly, stations, "COUNTRY_CODE").select(
        "COUNTRY_CODE", "COUNTRY_NAME", "YEAR", "AVERAGE_RAINFALL", "ID", "STATION_NAME")


def daily_temperatures(temps: DataFrame, by: str = "STATION_NAME") -> DataFrame:
    """Per (``by``, DAY): mean TMIN and mean TMAX of the day's rows.

    Rows whose date is no real calendar date are left out; namesakes and
    repeated rows merge into one mean.
    """
    t = temps.withColumn("DAY", observation_date("DATE")).where(F.col("DAY").isNotNull())
    return t.groupBy(by, "DAY").agg(
        F.avg(F.when(F.col("ELEMENT") == "TMIN", F.col("VALUE"))).alias("TMIN"),
        F.avg(F.when(F.col("ELEMENT") == "TMAX", F.col("VALUE"))).alias("TMAX"),
    )


def yearly_temperatures(temps: DataFrame, by: str = "STATION_NAME") -> DataFrame:
    """Per (``by``, YEAR): mean of daily TMIN and of daily TMAX, each over its own days."""
    d = daily_temperatures(temps, by).withColumn("YEAR", F.year("DAY"))
    return group_mean(d, [by, "YEAR"], ["TMIN", "TMAX"])


def yearly_midrange(temps: DataFrame, by: str = "STATION_NAME") -> DataFrame:
    """Per (``by``, YEAR): mean daily (TMIN + TMAX) / 2 over days that have both."""
    d = daily_temperatures(temps, by).withColumn("YEAR", F.year("DAY"))
    return d.groupBy(by, "YEAR").agg(F.avg(midrange("TMIN", "TMAX")).alias("AVERAGE"))


def country_mean_rainfall(yearly: DataFrame) -> DataFrame:
    """Per non-null COUNTRY_CODE: unweighted mean of its yearly mean rainfall."""
    return group_mean(filter_null(yearly, "COUNTRY_CODE", is_null=False), ["COUNTRY_CODE"], ["AVERAGE_RAINFALL"])


def country_rainfall_bands(country_means: DataFrame) -> DataFrame:
    """Lower-case map key (not an ISO code), the mean and one of four bands."""
    return country_means.select(map_key("COUNTRY_CODE").alias("COUNTRY_KEY"), "AVERAGE_RAINFALL",
                                rainfall_band("AVERAGE_RAINFALL").alias("BAND"))


# --- jobs -----------------------------------------------------------------------


def _temps(a: Archive) -> DataFrame:
    return country_temperatures(a.typed, a.catalogue, catalogue_rows=a.station_rows)


def _read_published(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a published CSV report back with the schema it was written with."""
    return scan_csv_parts(spark, path, like.schema)


def country_temperatures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract one country's temperatures, publish them as CSV with a header and
    return the published extract."""
    temps = _temps(Archive(spark, tables_dir))
    path = sink_csv(temps, output_dir(spark, "country_temperatures"), header=True)
    return _read_published(spark, path, temps)


def country_temperature_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_temperature_span(_temps(Archive(spark, tables_dir)))


def _rainfall(a: Archive) -> DataFrame:
    return rainfall_by_country_year(a.typed, a.station_countries, a.station_rows)


def rainfall_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rainfall per country and year, published as CSV with a header; the
    published table is read back (wettest first) so the archive is scanned once."""
    out = _rainfall(Archive(spark, tables_dir))
    path = sink_csv(out, output_dir(spark, "rainfall_by_country_year"), header=True)
    return (_read_published(spark, path, out)
            .orderBy(F.desc_nulls_last("AVERAGE_RAINFALL"), F.asc_nulls_last("YEAR"),
                     F.asc_nulls_last("COUNTRY_CODE"), F.asc_nulls_last("COUNTRY_NAME")))


def yearly_temperatures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_temperatures(_temps(Archive(spark, tables_dir)))


def yearly_midrange_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_midrange(_temps(Archive(spark, tables_dir)))


def station_country_rainfall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return station_country_rainfall(_rainfall(a), a.located)


def country_mean_rainfall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_mean_rainfall(_rainfall(Archive(spark, tables_dir)))


def country_rainfall_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_rainfall_bands(country_mean_rainfall(_rainfall(Archive(spark, tables_dir))))


# --- expected results as DuckDB SQL ----------------------------------------------

_TEMPS = """, temps AS (
  SELECT o.ID, o.DATE, o.ELEMENT, o.VALUE, o.MEASUREMENT_FLAG, o.QUALITY_FLAG, o.SOURCE_FLAG, o.OBSERVATION_TIME,
         c.COUNTRY_CODE, c.STATION_NAME, o.YEAR
  FROM obs o JOIN catalogue c ON o.ID = c.ID
  WHERE o.ELEMENT IN ('TMIN', 'TMAX') AND c.COUNTRY_CODE = 'NZ'),
daily AS (
  SELECT STATION_NAME, CAST(try_strptime(DATE, '%Y%m%d') AS DATE) AS DAY,
         avg(VALUE) FILTER (WHERE ELEMENT = 'TMIN') AS TMIN, avg(VALUE) FILTER (WHERE ELEMENT = 'TMAX') AS TMAX
  FROM temps WHERE try_strptime(DATE, '%Y%m%d') IS NOT NULL GROUP BY 1, 2)
"""
_RAIN = """, rain AS (
  SELECT c.COUNTRY_NAME, o.YEAR, avg(o.VALUE) AS AVERAGE_RAINFALL, c.COUNTRY_CODE
  FROM obs o LEFT JOIN located c ON o.ID = c.ID
  WHERE o.ELEMENT = 'PRCP' GROUP BY o.YEAR, c.COUNTRY_CODE, c.COUNTRY_NAME)
"""
COUNTRY_TEMPERATURES_SQL = with_ctes(_TEMPS + "SELECT * FROM temps", observations=True)
COUNTRY_TEMPERATURE_SPAN_SQL = with_ctes(
    _TEMPS + "SELECT count(*) AS ROW_COUNT, min(YEAR) AS FIRST_YEAR, max(YEAR) AS LAST_YEAR FROM temps",
    observations=True)
RAINFALL_BY_COUNTRY_YEAR_SQL = with_ctes(
    _RAIN + "SELECT * FROM rain ORDER BY AVERAGE_RAINFALL DESC NULLS LAST, YEAR, COUNTRY_CODE, COUNTRY_NAME",
    observations=True)
YEARLY_TEMPERATURES_SQL = with_ctes(
    _TEMPS + "SELECT STATION_NAME, CAST(year(DAY) AS INTEGER) AS YEAR, avg(TMIN) AS TMIN, avg(TMAX) AS TMAX "
             "FROM daily GROUP BY 1, 2", observations=True)
YEARLY_MIDRANGE_SQL = with_ctes(
    _TEMPS + "SELECT STATION_NAME, CAST(year(DAY) AS INTEGER) AS YEAR, avg((TMIN + TMAX) / 2) AS AVERAGE "
             "FROM daily GROUP BY 1, 2", observations=True)
STATION_COUNTRY_RAINFALL_SQL = with_ctes(_RAIN + """
SELECT r.COUNTRY_CODE, r.COUNTRY_NAME, r.YEAR, r.AVERAGE_RAINFALL, l.ID, l.STATION_NAME
FROM rain r LEFT JOIN located l ON r.COUNTRY_CODE = l.COUNTRY_CODE""", observations=True)
COUNTRY_MEAN_RAINFALL_SQL = with_ctes(
    _RAIN + "SELECT COUNTRY_CODE, avg(AVERAGE_RAINFALL) AS AVERAGE_RAINFALL FROM rain "
            "WHERE COUNTRY_CODE IS NOT NULL GROUP BY COUNTRY_CODE", observations=True)
COUNTRY_RAINFALL_BANDS_SQL = with_ctes(_RAIN + """
SELECT lower(COUNTRY_CODE) AS COUNTRY_KEY, m AS AVERAGE_RAINFALL,
       CASE WHEN m <= 30 THEN '< 30' WHEN m <= 100 THEN '30 - 100' WHEN m <= 200 THEN '100 - 200'
            WHEN m > 200 THEN '> 200' END AS BAND
FROM (SELECT COUNTRY_CODE, avg(AVERAGE_RAINFALL) AS m FROM rain WHERE COUNTRY_CODE IS NOT NULL GROUP BY 1) t""",
                                        observations=True)
