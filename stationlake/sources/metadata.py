"""Station, inventory, country and state metadata parsed from fixed-width lines.

Each loader takes a DataFrame of raw lines (one ``line`` column, as produced
by ``spark.read.text`` or stored in a Parquet table) and returns one typed row
per distinct line: exact repeats of a line count once, lines that differ but
share an ID are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.layouts import CODE_NAME_LAYOUT, INVENTORY_LAYOUT, STATION_LAYOUT
from stationlake.sources.readers import read_table, scan_fixed_width, text_lines


def _parse(lines: DataFrame, layout) -> DataFrame:
    # Distinct on the raw line first: it is the narrowest form of the row, so
    # the shuffle moves the least data.
    return scan_fixed_width(text_lines(lines).distinct(), layout)


def load_stations(station_lines: DataFrame) -> DataFrame:
    """Nine typed station fields; blank fields are null, ELEVATION -999.9 is kept."""
    return _parse(station_lines, STATION_LAYOUT)


def load_countries(country_lines: DataFrame) -> DataFrame:
    """Country CODE and NAME."""
    return _parse(country_lines, CODE_NAME_LAYOUT)


def load_states(state_lines: DataFrame) -> DataFrame:
    """State CODE and NAME."""
    return _parse(state_lines, CODE_NAME_LAYOUT)


def load_inventory(inventory_lines: DataFrame) -> DataFrame:
    """Years of record per station and element; lines for unknown stations are kept."""
    return _parse(inventory_lines, INVENTORY_LAYOUT)


def load_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_stations(read_table(spark, tables_dir, "station_lines"))


def load_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_countries(read_table(spark, tables_dir, "country_lines"))


def load_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_states(read_table(spark, tables_dir, "state_lines"))


def load_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_inventory(read_table(spark, tables_dir, "inventory_lines"))
