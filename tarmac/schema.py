"""Column names, keys and schemas of the flight punctuality data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of a raw on-time record, in file order.
RAW_COLUMNS = [
    "fl_date", "month", "day_of_month", "op_unique_carrier", "op_carrier_fl_num",
    "origin", "origin_city_name", "dest", "dest_city_name", "dep_delay",
    "arr_delay", "cancelled", "cancellation_code", "distance",
]

# Landed segments carry two load columns after the raw ones.
LANDED_COLUMNS = RAW_COLUMNS + ["source_file", "loaded_at"]

# A flight is identified by date, carrier and flight number; a flight with a
# stop has one row per segment, which adds both city names to the key.
FLIGHT_KEY = ["fl_date", "op_unique_carrier", "op_carrier_fl_num"]
SEGMENT_KEY = FLIGHT_KEY + ["origin_city_name", "dest_city_name"]

# Route extract: the carrier-report input, 11 columns in this order.
ROUTE_COLUMNS = [
    "fl_date", "month", "op_unique_carrier", "op_carrier_fl_num", "origin",
    "dest", "dep_delay", "arr_delay", "cancelled", "cancellation_code", "distance",
]

# Delay extract: the airport-ranking input, 5 columns in this order.
DELAY_COLUMNS = ["op_unique_carrier", "origin", "dep_delay", "arr_delay", "cancelled"]

# Columns whose decimal part is stripped when an extract is prepared.
ROUTE_STRIPPED = ["op_carrier_fl_num", "dep_delay", "arr_delay", "distance"]
DELAY_STRIPPED = ["dep_delay", "arr_delay"]

# Text a delimited-file reader treats as a missing value by default (the
# pandas default NA strings); matching is exact and case-sensitive.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

LANDED_SCHEMA = T.StructType([
    T.StructField("fl_date", T.DateType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("op_unique_carrier", T.StringType()),
    T.StructField("op_carrier_fl_num", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("origin_city_name", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("dest_city_name", T.StringType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("cancelled", T.IntegerType()),
    T.StructField("cancellation_code", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The declared flights table: dates as text, delays and distance as float.
DECLARED_TABLE_DDL = (
    "fl_date STRING, month INT, op_unique_carrier STRING, op_carrier_fl_num STRING, "
    "origin STRING, dest STRING, dep_delay FLOAT, arr_delay FLOAT, cancelled INT, "
    "cancellation_code STRING, distance FLOAT"
)

ROUTE_EXTRACT_SCHEMA = T.StructType([
    T.StructField("fl_date", T.DateType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("op_unique_carrier", T.StringType()),
    T.StructField("op_carrier_fl_num", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("dep_delay", T.IntegerType()),
    T.StructField("arr_delay", T.IntegerType()),
    T.StructField("cancelled", T.IntegerType()),
    T.StructField("cancellation_code", T.StringType()),
    T.StructField("distance", T.IntegerType()),
])

DELAY_EXTRACT_SCHEMA = T.StructType([
    T.StructField("op_unique_carrier", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dep_delay", T.IntegerType()),
    T.StructField("arr_delay", T.IntegerType()),
    T.StructField("cancelled", T.IntegerType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
