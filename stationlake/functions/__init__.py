"""Column expressions: parsing, calendar, distance, zones and bands."""

from stationlake.functions.columns import (
    cast_field,
    country_code,
    great_circle_km,
    latitude_zone,
    map_key,
    midrange,
    observation_date,
    observation_year,
    parse_integer,
    rainfall_band,
    rounded_km,
    trimmed_slice,
    year_span,
)

__all__ = [
    "cast_field",
    "country_code",
    "latitude_zone",
    "map_key",
    "midrange",
    "observation_date",
    "observation_year",
    "parse_integer",
    "rainfall_band",
    "rounded_km",
    "trimmed_slice",
    "year_span",
]
