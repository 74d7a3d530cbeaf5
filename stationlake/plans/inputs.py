"""Lazy access to one archive snapshot: raw tables and what every analysis
derives from them (parsed metadata, the station catalogue, typed rows).

Nothing is computed or cached here; each property returns a DataFrame plan, so
Catalyst sees the whole job and prunes what a query does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import country_code
from stationlake.operators.joins import join_lookup
from stationlake.sources.archive import observation_fields, typed_observations
from stationlake.sources.metadata import load_countries, load_inventory, load_states, load_stations
from stationlake.sources.readers import read_table, union_all
from stationlake.sources.releases import publish, published_parts, read_published, release_dir


CATALOGUE = "catalogue"  # name of the published table


class Archive:
    """The raw tables of a snapshot folder and the standard derived tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def observations(self) -> DataFrame:
        return self.raw("observations")

    @property
    def typed(self) -> DataFrame:
        return typed_observations(self.observations)

    @property
    def fields(self) -> DataFrame:
        return observation_fields(self.observations)

    @property
    def stations(self) -> DataFrame:
        return load_stations(self.raw("station_lines"))

    @property
    def countries(self) -> DataFrame:
        return load_countries(self.raw("country_lines"))

    @property
    def states(self) -> DataFrame:
        return load_states(self.raw("state_lines"))

    @property
    def inventory(self) -> DataFrame:
        return load_inventory(self.raw("inventory_lines"))

    @cached_property
    def station_rows(self) -> int:
        """Upper bound on stations and on catalogue rows: the raw station line count."""
        return self.raw("station_lines").count()

    @cached_property
    def observation_rows(self) -> int:
        """Rows of the observation table, from its files' footers."""
        return self.observations.count()

    @cached_property
    def lookup_rows(self) -> int:
        """Upper bound on country and state rows."""
        return max(self.raw("country_lines").count(), self.raw("state_lines").count())

    @property
    def located(self) -> DataFrame:
        from stationlake.plans.catalogue import stations_located

        return stations_located(self.stations, self.countries, self.states, self.lookup_rows)

    @property
    def station_countries(self) -> DataFrame:
        """(ID, COUNTRY_CODE, COUNTRY_NAME) per station: the catalogue's
        location columns without the state lookup, for jobs that group by country."""
        names = self.countries.select(F.col("CODE").alias("_C_CODE"), F.col("NAME").alias("COUNTRY_NAME"))
        s = self.stations.select("ID", country_code("ID").alias("COUNTRY_CODE"))
        return join_lookup(s, names, "COUNTRY_CODE", "_C_CODE", "left", self.lookup_rows).select(
            "ID", "COUNTRY_CODE", "COUNTRY_NAME").distinct()

    @property
    def catalogue(self) -> DataFrame:
        from stationlake.plans.catalogue import station_catalogue, station_element_profile

        return station_catalogue(self.located, station_element_profile(self.inventory))

    @cached_property
    def published_catalogue(self) -> DataFrame:
        """The station catalogue as published for these metadata files, which happens when first asked for.

        Changed files have another size or time, so they get a catalogue of their own.
        """
        files = ["station_lines", "country_lines", "state_lines", "inventory_lines"]
        stamps = [self.raw(name).select("_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time").cast("string").alias("time")) for name in files]
        state = sorted(tuple(r) for r in union_all(stamps).distinct().collect())  # one row for each file
        root = release_dir(self.spark, CATALOGUE, f"{self.tables_dir} {state}")
        parts = published_parts(self.spark, root)
        if not parts:
            publish(self.spark, root, {CATALOGUE: self.catalogue})
            parts = published_parts(self.spark, root)
        return read_published(self.spark, root, CATALOGUE, self.catalogue.schema, parts)
