"""Column layout of the request tables and the fixed lookup values the reports use."""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 columns of a fetched source row, in source order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "intersection_street_1",
    "intersection_street_2",
    "address_type",
    "city",
    "landmark",
    "facility_type",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "bbl",
    "borough",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
    "open_data_channel_type",
    "park_facility_name",
    "park_borough",
    "vehicle_type",
    "taxi_company_borough",
    "taxi_pick_up_location",
    "bridge_highway_name",
    "bridge_highway_direction",
    "road_ramp",
    "bridge_highway_segment",
    "latitude",
    "longitude",
    "location",
)

# Columns held as numbers; every other source column is text.
NUMERIC_COLUMNS: tuple[str, ...] = ("latitude", "longitude")

# The fact table keeps the source columns except the agency name, which lives in the dimension.
FACT_COLUMNS: tuple[str, ...] = tuple(c for c in SOURCE_COLUMNS if c != "agency_name")

# Date columns stored as text and parsed on use.
DATE_COLUMNS: tuple[str, ...] = (
    "created_date",
    "closed_date",
    "due_date",
    "resolution_action_updated_date",
)

# Field values that a CSV reader treats as missing; compared exactly (case and spaces matter).
MISSING_VALUE_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Residents per borough, used to turn request counts into per-capita rates.
BOROUGH_POPULATIONS: dict[str, int] = {
    "BRONX": 1419000,
    "BROOKLYN": 2646000,
    "MANHATTAN": 1628000,
    "QUEENS": 2330000,
    "STATEN ISLAND": 492734,
}

# Status value that marks a request as closed; compared exactly.
CLOSED_STATUS = "Closed"

# Borough value that the demand reports leave out.
UNSPECIFIED_BOROUGH = "Unspecified"

# Length of the first-load window in days (thirteen thirty-day months).
FIRST_LOAD_WINDOW_DAYS = 13 * 30


def _field(name: str) -> T.StructField:
    return T.StructField(name, T.DoubleType() if name in NUMERIC_COLUMNS else T.StringType(), True)


SOURCE_SCHEMA = T.StructType([_field(c) for c in SOURCE_COLUMNS])
FACT_SCHEMA = T.StructType([_field(c) for c in FACT_COLUMNS])
AGENCY_SCHEMA = T.StructType(
    [T.StructField("agency", T.StringType(), True), T.StructField("agency_name", T.StringType(), True)]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("agency", T.StringType(), True),
        T.StructField("agency_name", T.StringType(), True),
        T.StructField("total_count_by_agency", T.DoubleType(), True),
    ]
)
