"""Fixed-width parsing, value and date parsing, and the scalar functions."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from builders import code_line, inventory_line, lines, station_line
from stationlake.functions import columns as C
from stationlake.sources import metadata, readers


def test_station_line_ending_after_name_has_null_flags(spark):
    df = metadata.load_stations(lines(spark, [
        station_line("NZ000000001", -41.3, 174.8, 10.0, None, "WELLINGTON"),
        station_line("US000000002", 40.0, -100.0, None, "SA", "PLAINS", "GSN", "HCN", "00042"),
        station_line("US000000002", 40.0, -100.0, None, "SA", "PLAINS", "GSN", "HCN", "00042"),
    ]))
    rows = {r["ID"]: r for r in df.collect()}
    assert len(df.collect()) == 2  # the exact repeat counts once
    nz = rows["NZ000000001"]
    assert nz["GSN_FLAG"] is None and nz["HCN_CRN_FLAG"] is None and nz["WMO_ID"] is None and nz["STATE"] is None
    us = rows["US000000002"]
    assert us["ELEVATION"] is None  # blank elevation
    assert us["WMO_ID"] == "00042"  # leading zeros kept
    assert (us["GSN_FLAG"], us["HCN_CRN_FLAG"], us["STATE"]) == ("GSN", "HCN", "SA")
    assert nz["LATITUDE"] == -41.3 and nz["LONGITUDE"] == 174.8


def test_sentinel_elevation_and_bad_numbers(spark):
    good = station_line("XX000000003", 0.0, 12.0, -999.9)
    bad = good[:12] + "  abc.de" + good[20:]
    df = metadata.load_stations(lines(spark, [bad]))
    r = df.first()
    assert r["LATITUDE"] is None
    assert r["ELEVATION"] == -999.9


def test_inventory_and_code_tables(spark):
    inv = metadata.load_inventory(lines(spark, [inventory_line("NZ000000001", "TMAX", 1990, 2000),
                                                 inventory_line("NZ000000001", "TMAX", 1990, 2000),
                                                 "NZ000000001  -1.0000    2.0000 TMIN 19x9 2001"]))
    rows = sorted(inv.collect(), key=lambda r: r["ELEMENT"])
    assert len(rows) == 2
    assert rows[0]["FIRSTYEAR"] == 1990 and rows[1]["FIRSTYEAR"] is None and rows[1]["LASTYEAR"] == 2001
    c = metadata.load_countries(lines(spark, [code_line("AQ", "Marlow Atoll [United States}")])).first()
    assert c["CODE"] == "AQ" and c["NAME"] == "Marlow Atoll [United States}"


def test_value_year_and_date_parsing(spark):
    df = spark.createDataFrame(
        # Made-up dirty cells: spaces, letters, exponent, full-width digit, sign.
        [(" 12", "20170230"), ("x", "20171301"), ("12a", "20170100"), ("1e3", "2017010"),
         ("９", "20160229"), ("-7", "19990101"), ("+5", None), (None, "abcd0101"), ("99999999999", "20170101")],
        "value string, date string")
    got = df.select(C.parse_integer("value").alias("v"), C.observation_year("date").alias("y"),
                    C.observation_date("date").alias("d")).collect()
    assert [r["v"] for r in got] == [12, None, None, None, None, -7, 5, None, None]
    assert [r["y"] for r in got] == [2017, 2017, 2017, 2017, 2016, 1999, None, None, 2017]
    assert [r["d"] is None for r in got] == [True, True, True, True, False, False, True, True, False]


def test_latitude_zones_and_bands(spark):
    lats = [90.0, 66.0, 23.0, 0.0, -23.0, -66.0, -66.01, 91.0, None, float("nan"), -90.0, -90.5]
    df = spark.createDataFrame([(x,) for x in lats], "lat double")
    zones = [r[0] for r in df.select(C.latitude_zone("lat")).collect()]
    assert zones == ["ARCTIC CIRCLE", "ARCTIC CIRCLE", "NORTHERN TEMPERATE ZONE", "NORTHERN TROPICS",
                     "SOUTHERN TROPICS", "SOUTHERN TEMPERATE ZONE", "ANTARCTIC CIRCLE", None, None, None,
                     "ANTARCTIC CIRCLE", None]
    means = [30.0, 100.0, 200.0, 200.01, 0.0, None, float("nan")]
    df = spark.createDataFrame([(x,) for x in means], "m double")
    bands = [r[0] for r in df.select(C.rainfall_band("m")).collect()]
    assert bands == ["< 30", "30 - 100", "100 - 200", "> 200", "< 30", None, None]


def test_golden_distances(spark):
    golden = [
        (169.167, -52.55, 174.183, -39.017, 1553.29),
        (169.167, -52.55, 174.983, -40.9, 1368.06),
        (169.167, -52.55, 177.983, -38.65, 1687.99),
        (169.167, -52.55, 173.267, -35.1, 1967.22),
        (169.167, -52.55, -177.917, -29.25, 2799.18),
        (174.8, -41.333, 174.983, -40.9, 50.53),
        (10.0, 20.0, 10.0, 20.0, 0.0),
        (0.0, 2.5, 180.0, -2.5, 20015.09),
        (None, 2.5, 180.0, -2.5, None),
    ]
    df = spark.createDataFrame(golden, "lon1 double, lat1 double, lon2 double, lat2 double, km double")
    got = df.select(C.rounded_km(C.great_circle_km("lon1", "lat1", "lon2", "lat2")).alias("d"), "km").collect()
    for r in got:
        assert r["d"] == r["km"]


def test_country_code_and_year_span(spark):
    r = spark.createDataFrame([("NZ000000001", 2000, 1990)], "id string, last int, first int").select(
        C.country_code("id").alias("c"), C.year_span("last", "first").alias("s"), C.map_key(F.lit("AS")).alias("k")
    ).first()
    assert (r["c"], r["s"], r["k"]) == ("NZ", 11, "as")


def test_text_and_gzip_csv_readers_round_trip(spark, tmp_path):
    text = tmp_path / "stations.txt"
    text.write_text("\n".join([station_line("NZ000000001", -41.3, 174.8, 10.0, None, "WELLINGTON"),
                               station_line("AU000000002", -33.0, 151.0, 5.0, None, "SYDNEY", "GSN")]) + "\n")
    parsed = metadata.load_stations(readers.scan_text(spark, str(text)))
    assert sorted(r["ID"] for r in parsed.collect()) == ["AU000000002", "NZ000000001"]

    root = tmp_path / "daily"
    root.mkdir()
    for year, body in [(2010, "NZ000000001,20100101,TMAX,250,,,N,\n"),
                       (2011, "NZ000000001,20110101,PRCP,3,,,N,0700\nNZ000000001,20110102,PRCP,,,I,N,\n")]:
        with gzip.open(root / f"{year}.csv.gz", "wt") as fh:
            fh.write(body)
    one = readers.scan_csv_years(spark, str(root), [2011, 2012])
    assert one.count() == 2
    rows = sorted(one.collect(), key=lambda r: r["DATE"])
    assert rows[1]["VALUE"] is None and rows[1]["QUALITY_FLAG"] == "I" and rows[0]["OBSERVATION_TIME"] == "0700"
    assert readers.scan_csv_years(spark, str(root)).count() == 3


def test_sinks_and_part_file_readers_round_trip(spark, tmp_path):
    from pyspark.sql import types as T

    from stationlake.sources import sinks

    df = spark.createDataFrame([("NZ", 2016, 1.5), ("NZ", 2017, None), ("US", 2017, 3.25)],
                               "CODE string, YEAR int, MEAN double")
    parquet = sinks.sink_parquet(df, str(tmp_path / "by_year"), partition_by=["YEAR"])
    assert sorted(p.name for p in (tmp_path / "by_year").iterdir() if p.name.startswith("YEAR=")) == [
        "YEAR=2016", "YEAR=2017"]
    back = readers.scan_parquet(spark, parquet)
    assert sorted(tuple(r) for r in back.select("CODE", "YEAR", "MEAN").collect()) == sorted(
        tuple(r) for r in df.collect())
    csv = sinks.sink_csv(df, str(tmp_path / "csv"), header=True)
    parts = readers.scan_csv_parts(spark, csv, df.schema)
    assert sorted((tuple(r) for r in parts.collect()), key=str) == sorted((tuple(r) for r in df.collect()), key=str)
    headerless = sinks.sink_csv(df, str(tmp_path / "plain"), header=False)
    assert readers.scan_csv(spark, headerless, T.StructType(df.schema.fields)).count() == 3
    assert readers.union_all([df, df]).count() == 6
