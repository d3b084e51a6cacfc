"""Declared schemas of every table the jobs read or write.

Schemas are declared once and never inferred; CSV and JSON inputs map to them
by position or by name.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 24 trip columns in their published order, with their Spark types.
TRIP_FIELDS = [
    ("hvfhs_license_num", "string"),
    ("dispatching_base_num", "string"),
    ("originating_base_num", "string"),
    ("request_datetime", "timestamp"),
    ("on_scene_datetime", "timestamp"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("pulocationid", "bigint"),
    ("dolocationid", "bigint"),
    ("trip_miles", "double"),
    ("trip_time", "bigint"),
    ("base_passenger_fare", "double"),
    ("tolls", "double"),
    ("bcf", "double"),
    ("sales_tax", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("tips", "double"),
    ("driver_pay", "double"),
    ("shared_request_flag", "string"),
    ("shared_match_flag", "string"),
    ("access_a_ride_flag", "string"),
    ("wav_request_flag", "string"),
    ("wav_match_flag", "string"),
]

TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TYPED_TRIP_FIELDS = [(n, t) for n, t in TRIP_FIELDS if t != "string"]

_SPARK_TYPES = {
    "string": StringType(),
    "timestamp": TimestampType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "binary": BinaryType(),
}


def struct_of(fields):
    """Build a nullable StructType from (name, type name) pairs."""
    return StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in fields])


TRIP_SCHEMA = struct_of(TRIP_FIELDS)
# The trip columns as text, as a CSV page or a JSON message carries them.
TRIP_TEXT_SCHEMA = struct_of([(n, "string") for n in TRIP_COLUMNS])

ZONE_FIELDS = [
    ("locationid", "string"),
    ("borough", "string"),
    ("zone", "string"),
    ("service_zone", "string"),
]
ZONE_SCHEMA = struct_of(ZONE_FIELDS)

# One message of the live trip feed, in the shape a Kafka topic delivers it.
FEED_FIELDS = [
    ("msg_offset", "bigint"),
    ("topic_partition", "int"),
    ("broker_time", "timestamp"),
    ("value", "string"),
]
FEED_SCHEMA = struct_of(FEED_FIELDS)

REQUEST_FIELDS = [
    ("request_id", "bigint"),
    ("requested_at", "timestamp"),
    ("carrier", "string"),
    ("pickup_location", "string"),
    ("dropoff_location", "string"),
    ("hour", "string"),
]
REQUEST_SCHEMA = struct_of(REQUEST_FIELDS)

CELL_FIELDS = [
    ("row_key", "string"),
    ("qualifier", "string"),
    ("version_ts", "timestamp"),
    ("cell_value", "binary"),
]
CELL_SCHEMA = struct_of(CELL_FIELDS)

# Landed CSV pages, one row per physical line.
CSV_LINE_FIELDS = [
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("line", "string"),
]
CSV_LINE_SCHEMA = struct_of(CSV_LINE_FIELDS)

# The route key of every summary, and the five measures it keeps.
ROUTE_KEYS = ["carrier", "pickup_zone", "dropoff_zone", "hour_in_day"]
MEASURES = ["congestion_surcharge", "tolls", "revenue", "trip_time", "wait_time"]
MONEY_MEASURES = ["congestion_surcharge", "tolls", "revenue"]

# Counter columns of a summary, in published order.
COUNTER_COLUMNS = [c for m in MEASURES for c in (f"{m}_count", f"total_{m}")]

# Types of the view's totals: money and wait time as double, trip time as bigint.
VIEW_TOTAL_TYPES = {
    "congestion_surcharge": "double",
    "tolls": "double",
    "revenue": "double",
    "trip_time": "bigint",
    "wait_time": "double",
}

# The parts of a trip's price, in the order they are added.
REVENUE_PARTS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
]

MONEY_COLUMNS = REVENUE_PARTS + ["driver_pay"]

# Column family of counter cells in the wide-column store.
STATS_FAMILY = "stats"
