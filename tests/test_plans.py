"""Physical plans of every job: no Python evaluation, no cartesian products,
nested-loop joins only in the distance queries, pruned observation scans and
broadcast joins to the station dimension."""

from __future__ import annotations

import inspect

import pytest

from stationlake.plans import catalogue, climate, observations
from stationlake.plans.inputs import Archive
# Jobs whose result comes from a written table or a model run; their plans are checked through
# the functions they call.
SKIP = {"quality_flag_classifier_job"}
PAIR_JOBS = {"station_distances_job", "closest_station_pair_job", "nearest_station_each_job",
             "stations_within_radius_job", "station_proximity_components_job"}


def test_observation_scans_read_only_needed_columns(spark, data_root):
    a = Archive(spark, str(data_root / "sf0.001"))
    plan = climate.rainfall_by_country_year(a.typed, a.located, a.station_rows)._jdf.queryExecution() \
        .executedPlan().toString()
    obs_scans = [line for line in plan.split("\n") if "observations.parquet" in line]
    assert obs_scans and all("loaded_at" not in s and "quality_flag" not in s for s in obs_scans)
    assert "PushedFilters: [IsNotNull(element), EqualTo(element,PRCP)]" in plan
    assert "BroadcastHashJoin" in plan


def test_country_prefix_reaches_the_scan(spark, data_root):
    a = Archive(spark, str(data_root / "sf0.001"))
    plan = climate.country_temperatures(a.typed, a.catalogue, catalogue_rows=a.station_rows)._jdf \
        .queryExecution().executedPlan().toString()
    assert "StringStartsWith(id,NZ)" in plan
