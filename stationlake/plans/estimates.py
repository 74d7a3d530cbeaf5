"""Approximate summaries and fitted models.

* distinct reporting stations per element and year, from mergeable HLL
  sketches (exact for small groups, a fraction of a percent off for large);
* temperature percentiles per country from Spark's quantile sketch;
* per-station least-squares lines TMAX ~ TMIN from regression aggregates;
* gap filling for station-days with a minimum but no maximum temperature;
* a classifier of quality-check failures trained with Spark ML.

All of them are aggregates with map-side combining (sketches and sums
merge), so a country or station holding a large share of the rows is summed
in parallel rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.joins import bounded_broadcast
from stationlake.plans.inputs import Archive
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.layouts import CORE_ELEMENTS
from stationlake.sources.sinks import output_dir

# HLL sketch precision: 2^14 registers, about 0.8 % relative standard error.
HLL_LG_CONFIG_K = 14
# Quantile sketch accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def approx_stations_per_element_year(typed: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Per (ELEMENT, YEAR): estimated number of distinct reporting station IDs."""
    sketch = F.hll_sketch_agg("ID", lg_config_k)
    return typed.groupBy("ELEMENT", "YEAR").agg(F.hll_sketch_estimate(sketch).alias("STATIONS"))


def approx_temperature_percentiles(typed: DataFrame, located: DataFrame, station_rows: int | None = None,
                                   accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per COUNTRY_CODE (null for unknown stations): N and the 10th, 50th and
    90th percentile of TMAX readings."""
    t = typed.where((F.col("ELEMENT") == "TMAX") & F.col("VALUE").isNotNull()).select("ID", "VALUE")
    codes = located.select(F.col("ID").alias("_L_ID"), "COUNTRY_CODE").distinct()
    j = t.join(bounded_broadcast(codes, station_rows), F.col("ID") == F.col("_L_ID"), "left")
    q = F.percentile_approx("VALUE", [0.1, 0.5, 0.9], accuracy)
    agg = j.groupBy("COUNTRY_CODE").agg(F.count(F.lit(1)).alias("N"), q.alias("_Q"))
    return agg.select("COUNTRY_CODE", "N", F.col("_Q")[0].alias("P10"), F.col("_Q")[1].alias("P50"),
                      F.col("_Q")[2].alias("P90"))


def daily_min_max(typed: DataFrame) -> DataFrame:
    """Per (ID, DAY): mean TMIN and mean TMAX of the day's rows (nulls skipped)."""
    t = typed.where(F.col("OBS_DATE").isNotNull() & F.col("ELEMENT").isin("TMIN", "TMAX"))
    return t.groupBy("ID", F.col("OBS_DATE").alias("DAY")).agg(
        F.avg(F.when(F.col("ELEMENT") == "TMIN", F.col("VALUE"))).alias("TMIN"),
        F.avg(F.when(F.col("ELEMENT") == "TMAX", F.col("VALUE"))).alias("TMAX"),
    )


def tmax_from_tmin_model(daily: DataFrame) -> DataFrame:
    """Per station: least-squares TMAX = INTERCEPT + SLOPE * TMIN over days with both.

    Stations with fewer than two pairs or a constant TMIN have no line.
    """
    return _station_lines(daily).where("SLOPE IS NOT NULL").select("ID", "N", "SLOPE", "INTERCEPT", "RMSE")


def _station_lines(daily: DataFrame) -> DataFrame:
    """Every station with days that have both: their number, the line TMAX ~ TMIN if there is one, and the sum of daily ranges.

    Built from the regression aggregates (sums of squares and cross products),
    which combine map-side.  Sums merged from partitions may leave a constant
    TMIN a tiny spread, so the extremes decide whether there is a line.
    """
    pairs = daily.where(F.col("TMIN").isNotNull() & F.col("TMAX").isNotNull())
    y, x = F.col("TMAX"), F.col("TMIN")
    agg = pairs.groupBy("ID").agg(
        F.count(F.lit(1)).alias("N"),
        (F.min(x) < F.max(x)).alias("_VARIES"),
        F.regr_slope(y, x).alias("SLOPE"),
        F.regr_intercept(y, x).alias("INTERCEPT"),
        F.regr_sxx(y, x).alias("_SXX"),
        F.regr_syy(y, x).alias("_SYY"),
        F.regr_sxy(y, x).alias("_SXY"),
        F.sum(y - x).alias("RANGES"),
    )
    sse = F.col("_SYY") - F.col("_SXY") * F.col("_SXY") / F.col("_SXX")
    rmse = F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("N"))
    line = {"SLOPE": F.col("SLOPE"), "INTERCEPT": F.col("INTERCEPT"), "RMSE": rmse}
    return agg.select("ID", "N", "RANGES", *[F.when(F.col("_VARIES"), c).alias(name) for name, c in line.items()])


def missing_tmax_imputation(daily: DataFrame) -> DataFrame:
    """Estimated TMAX for station-days that have a TMIN but no TMAX.

    The estimate is the station's own line TMAX ~ TMIN where it has one;
    otherwise TMIN plus the station's mean daily range; otherwise TMIN plus
    the archive-wide mean daily range.  METHOD says which was used.
    """
    gaps = daily.where(F.col("TMIN").isNotNull() & F.col("TMAX").isNull()).select("ID", "DAY", "TMIN")
    # one row for each station, used for the archive-wide mean (one number) and for the estimates
    stations = _station_lines(daily).select("ID", "N", "RANGES", "SLOPE", "INTERCEPT").checkpoint()
    overall = stations.agg(F.sum("RANGES") / F.sum("N")).first()[0]
    j = (gaps.join(stations.withColumn("_RANGE", F.col("RANGES") / F.col("N")), "ID", "left")
         .withColumn("_ALL", F.lit(overall).cast("double")))
    estimate = (F.when(F.col("SLOPE").isNotNull(), F.col("INTERCEPT") + F.col("SLOPE") * F.col("TMIN"))
                .when(F.col("_RANGE").isNotNull(), F.col("TMIN") + F.col("_RANGE"))
                .otherwise(F.col("TMIN") + F.col("_ALL")))
    method = (F.when(F.col("SLOPE").isNotNull(), F.lit("station_line"))
              .when(F.col("_RANGE").isNotNull(), F.lit("station_range"))
              .when(F.col("_ALL").isNotNull(), F.lit("archive_range")))
    return j.select("ID", "DAY", "TMIN", estimate.alias("TMAX_ESTIMATE"), method.alias("METHOD"))


# --- quality-flag classifier ------------------------------------------------------


def quality_features(typed: DataFrame, catalogue: DataFrame, catalogue_rows: int | None = None) -> DataFrame:
    """Model inputs per observation: element, value, how unusual the value is
    for its element, station position and elevation, and season; LABEL is 1
    when the row carries a quality flag."""
    rows = typed.where(F.col("VALUE").isNotNull() & F.col("ELEMENT").isNotNull())
    stats = rows.groupBy("ELEMENT").agg(F.avg("VALUE").alias("_MU"), F.stddev_pop("VALUE").alias("_SD"))
    station = (catalogue.groupBy("ID").agg(F.first("LATITUDE", ignorenulls=True).alias("_LAT"),
                                           F.first("ELEVATION", ignorenulls=True).alias("_ELEV")))
    # one row per element code; the observations stay where they are
    j = (rows.join(F.broadcast(stats), "ELEMENT", "left")
         .join(bounded_broadcast(station, catalogue_rows), "ID", "left"))
    month = F.coalesce(F.month("OBS_DATE"), F.lit(6)).cast("double")
    z = F.when(F.col("_SD") > 0, (F.col("VALUE") - F.col("_MU")) / F.col("_SD")).otherwise(F.lit(0.0))
    elev = F.when(F.col("_ELEV") > -999, F.col("_ELEV")).otherwise(F.lit(0.0))
    return j.select(
        "ID", "DATE", "ELEMENT",
        F.col("QUALITY_FLAG").isNotNull().cast("double").alias("LABEL"),
        F.col("VALUE").cast("double").alias("VALUE_F"),
        z.alias("Z"), F.abs(z).alias("ABS_Z"),
        F.coalesce(F.col("_LAT"), F.lit(0.0)).alias("LAT_F"),
        F.col("_LAT").isNull().cast("double").alias("UNKNOWN_STATION"),
        elev.alias("ELEV_F"),
        F.sin(month * 3.141592653589793 / 6).alias("SEASON_SIN"),
        F.cos(month * 3.141592653589793 / 6).alias("SEASON_COS"),
        F.col("ELEMENT").isin(CORE_ELEMENTS).cast("double").alias("CORE"),
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quality_flag_classifier(features: DataFrame, test_fraction: float = 0.2, seed: int = 11,
                            max_iter: int = 50) -> tuple[object, DataFrame]:
    """Train a weighted logistic regression on a hash split and report
    held-out quality: rows, flagged rows, area under ROC and PR curves.

    The split is by a hash of the observation key, so it is reproducible and
    the repeated deliveries of one key stay on the same side.  Flagged rows
    are rare, so each class is weighted by the other's share.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    spark = features.sparkSession
    out = output_dir(spark, "quality_flag_training")
    bucket = F.pmod(F.xxhash64("ID", "DATE", "ELEMENT", F.lit(seed)), F.lit(1000)) / 1000.0
    numeric = ["VALUE_F", "Z", "ABS_Z", "LAT_F", "UNKNOWN_STATION", "ELEV_F", "SEASON_SIN", "SEASON_COS", "CORE"]
    # Fitting makes several passes, some over a single column; the features are
    # stored once by column instead of re-running the joins that build them.
    data = _stored(features.select("ELEMENT", "LABEL", *numeric, (bucket < test_fraction).alias("_TEST")), f"{out}/features")
    train = data.where(~F.col("_TEST"))
    rate = train.agg(F.avg("LABEL")).first()[0] or 0.0
    w_pos = 1.0 - rate
    w_neg = rate if rate > 0 else 1.0
    train = train.withColumn("_W", F.when(F.col("LABEL") > 0, F.lit(w_pos)).otherwise(F.lit(w_neg)))
    stages = [
        StringIndexer(inputCol="ELEMENT", outputCol="_EI", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_EI"], outputCols=["_EV"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_EV", *numeric], outputCol="_F"),
        # the regression brings all features to one scale itself
        LogisticRegression(featuresCol="_F", labelCol="LABEL", weightCol="_W", maxIter=max_iter, standardization=True,
                           regParam=1e-3, probabilityCol="_P", rawPredictionCol="_RAW", predictionCol="_PRED"),
    ]
    model = Pipeline(stages=stages).fit(train)
    # every held-out row is scored once, for all measures
    scored = _stored(model.transform(data.where(F.col("_TEST"))).select("LABEL", vector_to_array("_RAW")[1].alias("SCORE")), f"{out}/scores")
    roc = BinaryClassificationEvaluator(labelCol="LABEL", rawPredictionCol="SCORE", metricName="areaUnderROC")
    pr = BinaryClassificationEvaluator(labelCol="LABEL", rawPredictionCol="SCORE", metricName="areaUnderPR")
    counts = scored.agg(F.count(F.lit(1)).alias("ROWS"), F.sum("LABEL").cast("bigint").alias("FLAGGED")).first()
    rows = [("test", int(counts["ROWS"]), int(counts["FLAGGED"] or 0), float(rate),
             float(roc.evaluate(scored)) if counts["FLAGGED"] else None,
             float(pr.evaluate(scored)) if counts["FLAGGED"] else None)]
    report = spark.createDataFrame(
        rows, "SPLIT string, ROWS bigint, FLAGGED bigint, TRAIN_FLAG_RATE double, AUC_ROC double, AUC_PR double")
    return model, report


# --- jobs -----------------------------------------------------------------------


def approx_stations_per_element_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_stations_per_element_year(Archive(spark, tables_dir).typed)


def approx_temperature_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Archive(spark, tables_dir)
    return approx_temperature_percentiles(a.typed, a.station_countries, a.station_rows)


def tmax_from_tmin_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tmax_from_tmin_model(daily_min_max(Archive(spark, tables_dir).typed))


def missing_tmax_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_tmax_imputation(daily_min_max(Archive(spark, tables_dir).typed))


def quality_flag_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the whole archive, save the fitted pipeline for scoring new
    loads, and return the held-out evaluation."""
    a = Archive(spark, tables_dir)
    model, report = quality_flag_classifier(quality_features(a.typed, a.catalogue, a.station_rows))
    model.write().overwrite().save(output_dir(spark, "quality_flag_classifier") + "/model")
    return report


# --- expected results as DuckDB SQL ----------------------------------------------

TMAX_FROM_TMIN_MODEL_SQL = with_ctes(""", daily AS (
  SELECT ID, OBS_DATE AS DAY, avg(VALUE) FILTER (WHERE ELEMENT = 'TMIN') AS TMIN,
         avg(VALUE) FILTER (WHERE ELEMENT = 'TMAX') AS TMAX
  FROM obs WHERE OBS_DATE IS NOT NULL AND ELEMENT IN ('TMIN', 'TMAX') GROUP BY ID, OBS_DATE),
fit AS (
  SELECT ID, count(*) AS N, regr_slope(TMAX, TMIN) AS SLOPE, regr_intercept(TMAX, TMIN) AS INTERCEPT,
         regr_sxx(TMAX, TMIN) AS sxx, regr_syy(TMAX, TMIN) AS syy, regr_sxy(TMAX, TMIN) AS sxy
  FROM daily WHERE TMIN IS NOT NULL AND TMAX IS NOT NULL GROUP BY ID)
SELECT ID, N, SLOPE, INTERCEPT, sqrt(greatest(syy - sxy * sxy / sxx, 0) / N) AS RMSE
FROM fit WHERE N >= 2 AND sxx > 0""", metadata=False, observations=True)
