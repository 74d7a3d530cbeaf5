"""Schemas, fixed-width layouts and the fixed vocabularies of the archive.

The values here must match the archive's published file formats, so they are
written out plainly in file order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw observation rows as delivered: every CSV field is text, plus arrival time.
RAW_OBSERVATION_COLUMNS = [
    "id",
    "date",
    "element",
    "value",
    "measurement_flag",
    "quality_flag",
    "source_flag",
    "observation_time",
    "loaded_at",
]

# Settings under which text survives a CSV file unchanged: outer spaces, quotes,
# backslashes, line breaks, and null apart from empty text.
CSV_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\\N",
    "lineSep": "\n",
}

RAW_OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_OBSERVATION_COLUMNS[:-1]]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

# Headerless yearly CSV files: ID, DATE, ELEMENT, VALUE and four flags/times.
DAILY_CSV_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType(), True),
        T.StructField("DATE", T.StringType(), True),
        T.StructField("ELEMENT", T.StringType(), True),
        T.StructField("VALUE", T.StringType(), True),
        T.StructField("MEASUREMENT_FLAG", T.StringType(), True),
        T.StructField("QUALITY_FLAG", T.StringType(), True),
        T.StructField("SOURCE_FLAG", T.StringType(), True),
        T.StructField("OBSERVATION_TIME", T.StringType(), True),
    ]
)

# The eight observation fields in their typed, upper-case form.
OBSERVATION_FIELDS = [
    "ID",
    "DATE",
    "ELEMENT",
    "VALUE",
    "MEASUREMENT_FLAG",
    "QUALITY_FLAG",
    "SOURCE_FLAG",
    "OBSERVATION_TIME",
]

# Fixed-width layouts: (column, 1-based start, length, Spark type name).
STATION_LAYOUT = [
    ("ID", 1, 11, "string"),
    ("LATITUDE", 13, 8, "double"),
    ("LONGITUDE", 22, 9, "double"),
    ("ELEVATION", 32, 6, "double"),
    ("STATE", 39, 2, "string"),
    ("STATION_NAME", 42, 30, "string"),
    ("GSN_FLAG", 73, 3, "string"),
    ("HCN_CRN_FLAG", 77, 3, "string"),
    ("WMO_ID", 81, 5, "string"),
]

INVENTORY_LAYOUT = [
    ("ID", 1, 11, "string"),
    ("LATITUDE", 13, 8, "double"),
    ("LONGITUDE", 22, 9, "double"),
    ("ELEMENT", 32, 4, "string"),
    ("FIRSTYEAR", 37, 4, "int"),
    ("LASTYEAR", 42, 4, "int"),
]

# Country and state files share one layout.
CODE_NAME_LAYOUT = [
    ("CODE", 1, 2, "string"),
    ("NAME", 4, 47, "string"),
]

STATION_COLUMNS = [name for name, _, _, _ in STATION_LAYOUT]

# The five core elements: precipitation, snowfall, snow depth, max and min temperature.
CORE_ELEMENTS = ["PRCP", "SNOW", "SNWD", "TMAX", "TMIN"]

# Latitude zones: (label, lower bound inclusive, upper bound exclusive); the
# arctic zone also includes 90 itself.
LATITUDE_ZONES = [
    ("ARCTIC CIRCLE", 66.0, 90.0),
    ("NORTHERN TEMPERATE ZONE", 23.0, 66.0),
    ("NORTHERN TROPICS", 0.0, 23.0),
    ("SOUTHERN TROPICS", -23.0, 0.0),
    ("SOUTHERN TEMPERATE ZONE", -66.0, -23.0),
    ("ANTARCTIC CIRCLE", -90.0, -66.0),
]
ZONE_NAMES = [label for label, _, _ in LATITUDE_ZONES]

# Rainfall bands for the country map: (label, exclusive lower, inclusive upper).
RAINFALL_BANDS = [
    ("< 30", None, 30.0),
    ("30 - 100", 30.0, 100.0),
    ("100 - 200", 100.0, 200.0),
    ("> 200", 200.0, None),
]

# Mean Earth radius in km used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

CATALOGUE_PROFILE_COLUMNS = [
    "FIRSTYEAR",
    "LASTYEAR",
    "ELEMENT_COUNT",
    "PRCP",
    "SNOW",
    "SNWD",
    "TMAX",
    "TMIN",
    "OTHER",
]

CATALOGUE_COLUMNS = STATION_COLUMNS + ["COUNTRY_CODE", "COUNTRY_NAME", "STATE_NAME"] + CATALOGUE_PROFILE_COLUMNS
