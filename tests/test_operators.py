"""The general table operators on small frames built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationlake.operators import relational as R
from stationlake.operators.joins import bounded_broadcast, join_dimension, join_unmatched


def _df(spark):
    return spark.createDataFrame(
        [("A", "PRCP", 1990, 5), ("A", "TMAX", 1995, None), ("B", "PRCP", 2000, 7), ("B", None, 1980, 1),
         ("C", "WT01", None, 2), ("A", "PRCP", 1990, 5)],
        "ID string, ELEMENT string, YEAR int, N int")


def test_filters_treat_null_as_neither_in_nor_out(spark):
    df = _df(spark)
    assert R.filter_in(df, "ELEMENT", ["PRCP", "TMAX"]).count() == 4
    assert R.filter_not_in(df, "ELEMENT", ["PRCP", "TMAX"]).count() == 1
    assert R.filter_null(df, "ELEMENT").count() == 1
    assert R.filter_null(df, "N", is_null=False).count() == 5
    assert R.filter_compare(df, "YEAR", "<", 1995).count() == 3
    assert R.filter_all(df, F.col("YEAR") > 1985, F.col("N") > 4).count() == 3
    assert R.filter_contains(df, "ELEMENT", "RC").count() == 3
    assert R.fill_nulls(df, {"N": 0, "ELEMENT": ""}).where("N = 0 OR ELEMENT = ''").count() == 2


def test_projection_and_renaming(spark):
    df = _df(spark)
    assert R.project(df, {"ID": "STATION"}).columns == ["STATION"]
    assert R.rename_columns(df, ["a", "b", "c", "d"]).columns == ["a", "b", "c", "d"]
    assert R.derive_column(df, "TWICE", F.col("N") * 2).where("TWICE = 10").count() == 2


def test_aggregates_and_pivots(spark):
    df = _df(spark)
    assert R.count_rows(df).first()[0] == 6
    assert {r["ID"]: r["count"] for r in R.group_count(df, ["ID"]).collect()} == {"A": 3, "B": 2, "C": 1}
    assert {r["ID"]: r["N_COUNT"] for r in R.group_count_values(df, ["ID"], "N").collect()} == {"A": 2, "B": 2, "C": 1}
    ext = {r["ID"]: (r["YEAR"], r["count"]) for r in R.group_extent(df, ["ID"], "YEAR", "YEAR", True).collect()}
    assert ext["A"] == (1990, 3)
    g = R.global_extent(df, "YEAR").first()
    assert (g["MIN_YEAR"], g["MAX_YEAR"]) == (1980, 2000)
    assert {r["ID"]: r["N"] for r in R.group_mean(df, ["ID"], ["N"]).collect()} == {"A": 5.0, "B": 4.0, "C": 2.0}
    piv = {r["ID"]: r for r in R.pivot_count(df, ["ID"], "ELEMENT", ["PRCP", "TMAX", "SNOW"]).collect()}
    assert piv["A"]["PRCP"] == 2 and piv["B"]["TMAX"] is None and piv["C"]["SNOW"] is None
    wide = {r["ID"]: r["PRCP"] for r in R.pivot_mean(df, ["ID"], "ELEMENT", ["PRCP"], "N").collect()}
    assert wide == {"A": 5.0, "B": 7.0, "C": None}
    assert R.distinct_count(df, ["ID", "ELEMENT"]).first()[0] == 5


def test_ordering_sets_and_limits(spark):
    df = _df(spark)
    rows = R.sort_rows(df, ["YEAR"]).collect()
    assert rows[0]["YEAR"] == 1980 and rows[-1]["YEAR"] is None
    assert R.top_k(df, ["N"], 1).first()["N"] == 7
    assert R.top_k(df, ["YEAR"], 1, ascending=True).first()["ID"] == "B"
    assert R.limit_rows(df, 4).count() == 4
    ids = R.project(df, ["ID"])
    other = spark.createDataFrame([("A",)], "ID string")
    assert sorted(r[0] for r in R.except_distinct(ids, other).collect()) == ["B", "C"]
    assert R.union_all([ids, ids, other]).count() == 13


def test_joins(spark):
    df = _df(spark)
    names = spark.createDataFrame([("A", "ALPHA"), ("B", "BETA")], "ID string, NAME string")
    j = join_dimension(df, names, "ID", "left", dim_rows=2)
    assert j.count() == 6 and j.where("NAME IS NULL").count() == 1
    assert "BroadcastHashJoin" in j._jdf.queryExecution().executedPlan().toString()
    assert join_unmatched(df, names, "ID", 2).count() == 1
    many = spark.createDataFrame([("A", 1), ("A", 2)], "ID string, K int")
    assert R.join_one_to_many(R.project(df, ["ID"]).distinct(), many, "ID").count() == 4
    summ = R.join_summaries(names, [R.group_count(df, ["ID"]), R.group_count_values(df, ["ID"], "N")], "ID")
    assert {r["ID"]: (r["count"], r["N_COUNT"]) for r in summ.collect()} == {"A": (3, 2), "B": (2, 2)}
    pairs = R.join_unordered_pairs(R.project(df, ["ID"]).distinct(), 3)
    assert sorted((r["ID_1"], r["ID_2"]) for r in pairs.collect()) == [("B", "A"), ("C", "A"), ("C", "B")]
    assert bounded_broadcast(names, None) is names
