"""Edge cases of the catalogue, census, observation, climate and coverage
analyses, on a small archive snapshot built here."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import code_line, inventory_line, obs, observations, station_line, write_snapshot
from stationlake.plans import catalogue, census, climate, coverage, observations as obsplans

T0 = dt.datetime(2018, 1, 1)
T1 = dt.datetime(2018, 2, 1)


@pytest.fixture(scope="module")
def snap(spark, tmp_path_factory):
    stations = [
        station_line("NZ000000001", -41.3, 174.8, 10.0, None, "WELLINGTON"),
        station_line("NZ000000002", -41.333, 174.8, 12.0, None, "WELLINGTON"),
        station_line("NZ000000003", -45.0, 170.0, None, None, "DUNEDIN"),
        station_line("US000000004", 40.0, -100.0, 500.0, "SA", "PLAINS", "GSN", "HCN", "00042"),
        station_line("AQ000000005", -14.3, -170.7, 3.0, None, "ATOLL", None, "CRN"),
        station_line("GQ000000006", 13.4, 144.7, 80.0, None, "KESTREL"),
        station_line("GQ000000006", 13.4, 144.7, 80.0, None, "KESTREL"),
    ]
    inventory = [
        inventory_line("NZ000000001", "TMAX", 2000, 2017),
        inventory_line("NZ000000001", "TMIN", 2000, 2016),
        inventory_line("NZ000000002", "PRCP", 2017, 2017),
        inventory_line("US000000004", "PRCP", 1990, 2017),
        inventory_line("US000000004", "SNOW", 1990, 2017),
        inventory_line("US000000004", "SNWD", 1990, 2017),
        inventory_line("US000000004", "TMAX", 1990, 2017),
        inventory_line("US000000004", "TMIN", 1990, 2017),
        inventory_line("US000000004", "WT01", 1995, 2001),
        inventory_line("ZZ000000099", "PRCP", 2001, 2002),
    ]
    countries = [code_line("NZ", "New Zealand"), code_line("US", "United States"),
                 code_line("AQ", "Marlow Atoll [United States}"), code_line("GQ", "Kestrel Islands [United States]"),
                 code_line("ZZ", "No Stations")]
    states = [code_line("SA", "SOUTHLAND")]
    rows = [
        # rainfall: 10 and a flagged 30 average to 20; a non-integer value is skipped
        obs("NZ000000001", "20170101", "PRCP", "10"),
        obs("NZ000000002", "20170102", "PRCP", "30", qflag="I"),
        obs("NZ000000003", "20170103", "PRCP", "x"),
        # temperatures: day 1 TMIN 0 / TMAX 10, day 2 TMIN 20
        obs("NZ000000001", "20160101", "TMIN", "0"),
        obs("NZ000000001", "20160101", "TMAX", "10"),
        obs("NZ000000001", "20160102", "TMIN", "20"),
        obs("NZ000000001", "20170230", "TMAX", "99"),
        # minimum without maximum: two TMIN rows on day 1; TMAX with no value on day 2
        obs("US000000004", "20170101", "TMIN", "5", loaded=T0),
        obs("US000000004", "20170101", "TMIN", "6", loaded=T1),
        obs("US000000004", "20170102", "TMIN", "7"),
        obs("US000000004", "20170102", "TMAX", ""),
        # orphans: an unknown station twice
        obs("XX999999999", "20170101", "PRCP", "1"),
        obs("XX999999999", "20170102", "PRCP", "2"),
        # coverage: WT01 seen in 1990 and 2000, WT02 also first in 1990
        obs("US000000004", "19900601", "WT01", "1"),
        obs("US000000004", "20000601", "WT01", "1"),
        obs("US000000004", "19900701", "WT02", "1"),
        obs("AQ000000005", "20100101", "WT03", "1"),
    ]
    folder = tmp_path_factory.mktemp("snapshot")
    return write_snapshot(spark, folder, observations(spark, rows), stations, inventory, countries, states)


def test_catalogue_one_row_per_station_line_and_no_inventory(spark, snap):
    cat = catalogue.station_catalogue_job(spark, snap)
    rows = {r["ID"]: r for r in cat.collect()}
    assert cat.count() == 6  # the repeated GQ line counts once
    assert "ZZ000000099" not in rows  # inventory without a station line
    dunedin = rows["NZ000000003"]
    assert dunedin["FIRSTYEAR"] is None and dunedin["ELEMENT_COUNT"] is None and dunedin["PRCP"] is None
    us = rows["US000000004"]
    assert (us["PRCP"], us["SNOW"], us["SNWD"], us["TMAX"], us["TMIN"], us["OTHER"], us["ELEMENT_COUNT"]) == (
        1, 1, 1, 1, 1, 1, 6)
    assert us["STATE_NAME"] == "SOUTHLAND" and rows["NZ000000001"]["STATE_NAME"] == ""
    assert rows["AQ000000005"]["COUNTRY_NAME"] == "Marlow Atoll [United States}"


def test_started_versus_active(spark, snap):
    started = {r["ID"] for r in census.stations_in_year_job(spark, snap).collect()}
    active = {r["ID"] for r in census.stations_active_in_year_job(spark, snap).collect()}
    assert started == {"NZ000000002"}
    assert active == {"NZ000000001", "NZ000000002", "US000000004"}


def test_networks_and_places(spark, snap):
    assert {r["ID"] for r in census.gsn_stations_job(spark, snap).collect()} == {"US000000004"}
    counts = {r["HCN_CRN_FLAG"]: r["count"] for r in census.hcn_crn_counts_job(spark, snap).collect()}
    assert counts == {None: 4, "HCN": 1, "CRN": 1}
    per_country = {r["CODE"]: (r["COUNTRY_STATION_NUM"], r["NAME"])
                   for r in census.stations_per_country_job(spark, snap).collect()}
    assert "ZZ" not in per_country and per_country["NZ"] == (3, "New Zealand")
    per_state = {r["CODE"]: r["STATE_STATION_NUM"] for r in census.stations_per_state_job(spark, snap).collect()}
    assert per_state == {None: 5, "SA": 1}
    terr = {r["COUNTRY_NAME"]: r["count"] for r in census.territory_station_counts_job(spark, snap).collect()}
    assert terr == {"United States": 1, "Marlow Atoll [United States}": 1,
                    "Kestrel Islands [United States]": 1, None: 3}
    assert {r["ID"] for r in census.southern_stations_job(spark, snap).collect()} == {
        "NZ000000001", "NZ000000002", "NZ000000003", "AQ000000005"}


def test_territory_counts_empty_when_nothing_matches(spark, snap):
    cat = catalogue.station_catalogue_job(spark, snap)
    assert census.territory_station_counts(cat, "Atlantis").count() == 0


def test_rainfall_one_row_per_country_year_and_flagged_rows_count(spark, snap):
    rain = climate.rainfall_by_country_year_job(spark, snap).collect()
    nz = [r for r in rain if r["COUNTRY_CODE"] == "NZ"]
    assert len(nz) == 1 and nz[0]["YEAR"] == 2017 and nz[0]["AVERAGE_RAINFALL"] == 20.0
    unknown = [r for r in rain if r["COUNTRY_CODE"] is None]
    assert len(unknown) == 1 and unknown[0]["AVERAGE_RAINFALL"] == 1.5
    assert [r["AVERAGE_RAINFALL"] for r in rain] == sorted((r["AVERAGE_RAINFALL"] for r in rain), reverse=True)
    means = {r["COUNTRY_CODE"]: r["AVERAGE_RAINFALL"] for r in climate.country_mean_rainfall_job(spark, snap).collect()}
    assert None not in means and means["NZ"] == 20.0
    bands = {r["COUNTRY_KEY"]: r["BAND"] for r in climate.country_rainfall_bands_job(spark, snap).collect()}
    assert bands["nz"] == "< 30"


def test_yearly_series_use_their_own_days(spark, snap):
    temps = {(r["STATION_NAME"], r["YEAR"]): (r["TMIN"], r["TMAX"])
             for r in climate.yearly_temperatures_job(spark, snap).collect()}
    assert temps[("WELLINGTON", 2016)] == (10.0, 10.0)
    mid = {(r["STATION_NAME"], r["YEAR"]): r["AVERAGE"] for r in climate.yearly_midrange_job(spark, snap).collect()}
    assert mid[("WELLINGTON", 2016)] == 5.0
    span = climate.country_temperature_span_job(spark, snap).first()
    assert (span["ROW_COUNT"], span["FIRST_YEAR"], span["LAST_YEAR"]) == (4, 2016, 2017)


def test_tmin_without_tmax_counts_rows_not_values(spark, snap):
    days = {(r["ID"], r["DATE"]): (r["TMAX"], r["TMIN"]) for r in obsplans.tmin_without_tmax_job(spark, snap).collect()}
    assert days == {("US000000004", "20170101"): (None, 2), ("NZ000000001", "20160102"): (None, 1)}
    nets = obsplans.tmin_without_tmax_networks_job(spark, snap).first()
    assert (nets["GSN"], nets["HCN"], nets["CRN"]) == (1, 1, 0)


def test_temperature_presence_keeps_missing_columns(spark, snap):
    p = obsplans.temperature_presence_job(spark, snap)
    assert p.columns == ["ID", "DATE", "TMAX", "TMIN"]


def test_orphans_by_rows_and_by_ids(spark, snap):
    assert catalogue.orphan_observations_job(spark, snap).count() == 2
    assert [r["ID"] for r in catalogue.orphan_station_ids_job(spark, snap).collect()] == ["XX999999999"]


def test_coverage_span_and_ties(spark, snap):
    cov = {r["ELEMENT"]: r for r in coverage.element_year_coverage_job(spark, snap).collect()}
    assert cov["WT01"]["COVEREDYEAR"] == 11
    assert coverage.earliest_recorded_element_job(spark, snap).first()["ELEMENT"] == "WT01"
    disc = {r["ELEMENT"] for r in coverage.discontinued_elements(
        coverage.element_year_coverage_job(spark, snap), before=2001).collect()}
    assert disc == {"WT01", "WT02"}


def test_zone_counts(spark, snap):
    per_zone = {r["ZONE"]: r["ELEMENT_NUM"] for r in coverage.element_count_per_zone_job(spark, snap).collect()}
    assert len(per_zone) == 6
    assert per_zone["NORTHERN TEMPERATE ZONE"] == 2 and per_zone["SOUTHERN TROPICS"] == 1
    assert per_zone["ARCTIC CIRCLE"] == 0
    top = coverage.top_elements_per_zone_job(spark, snap).collect()
    nt = sorted((r["RANK"], r["ELEMENT"], r["OBSERVATIONS"]) for r in top if r["ZONE"] == "NORTHERN TEMPERATE ZONE")
    assert nt == [(1, "WT01", 2), (2, "WT02", 1)]


def test_quality_flags_sum_to_flagged_rows(spark, snap):
    flagged = obsplans.flagged_observations_job(spark, snap).count()
    counts = obsplans.quality_flag_counts_job(spark, snap).collect()
    assert flagged == sum(r["count"] for r in counts) == 1


def test_counts_and_preview(spark, snap):
    assert obsplans.observation_count_job(spark, snap).first()["ROW_COUNT"] == 17
    per_year = obsplans.observations_per_year_job(spark, snap).collect()
    assert sum(r["ROW_COUNT"] for r in per_year) == 17
    assert obsplans.daily_preview(observations(spark, []).sparkSession.read.parquet(f"{snap}/observations.parquet"),
                                  5).count() == 5


def test_yearly_series_by_station_id_and_rules(spark, snap):
    from stationlake.plans.inputs import Archive

    a = Archive(spark, snap)
    temps = climate.country_temperatures(a.typed, a.catalogue, catalogue_rows=a.station_rows)
    by_id = {(r["ID"], r["YEAR"]): (r["TMIN"], r["TMAX"]) for r in climate.yearly_temperatures(temps, by="ID").collect()}
    assert by_id[("NZ000000001", 2016)] == (10.0, 10.0)
    mid = {(r["ID"], r["YEAR"]): r["AVERAGE"] for r in climate.yearly_midrange(temps, by="ID").collect()}
    assert mid[("NZ000000001", 2016)] == 5.0
    with pytest.raises(ValueError):
        census.stations_in_year(a.catalogue, rule="ended")
    assert census.stations_in_year(a.catalogue, 1990).count() == 1
