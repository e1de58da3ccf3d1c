"""Data-quality jobs over the landed segments and the raw text rows.

These answer the questions asked before any cleaning: how big is the table,
which columns are empty, how many rows share a flight or segment key, and
which flights have several segments.  A flight with a stop has one row per
segment, so the flight key repeats by design; the segment key adds both city
names and repeats only for true duplicates or re-sent rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clean import is_missing
from tarmac.operators.quality import (column_profile, duplicate_key_rows, duplicate_row_count,
                                      multi_row_keys, null_profile, table_shape, value_counts)
from tarmac.plans.extracts import MISSING_TOKENS_SQL
from tarmac.schema import FLIGHT_KEY, SEGMENT_KEY
from tarmac.sources.files import read_table


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_segments")


def run_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the landed segments."""
    return table_shape(_segments(spark, data_dir))


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and percentage of every landed column, in one pass."""
    return null_profile(_segments(spark, data_dir))


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and exact distinct statistics per landed column, emptiest first."""
    return column_profile(_segments(spark, data_dir))


def run_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile with approximate distinct counts (HyperLogLog++)."""
    return column_profile(_segments(spark, data_dir), approximate=True)


def run_column_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw text rows: empty strings and missing tokens count as missing."""
    return column_profile(read_table(spark, data_dir, "segment_text"), is_missing=is_missing)


def run_duplicate_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose segment key repeats, counted once each."""
    return duplicate_row_count(_segments(spark, data_dir), SEGMENT_KEY)


def run_duplicate_flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose flight key repeats (two-leg flights included), counted once each."""
    return duplicate_row_count(_segments(spark, data_dir), FLIGHT_KEY)


def run_duplicate_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row whose segment key repeats, with the size of its key group."""
    return duplicate_key_rows(_segments(spark, data_dir), SEGMENT_KEY)


def run_multi_segment_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight keys on two or more rows, with their rows and distinct city pairs."""
    return multi_row_keys(_segments(spark, data_dir), FLIGHT_KEY,
                          ["origin_city_name", "dest_city_name"])


def run_origin_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per departure airport code, busiest first."""
    return value_counts(_segments(spark, data_dir), "origin")


def late_rows_per_file(segments: DataFrame) -> DataFrame:
    """How many rows of each landed file belong to an earlier flight month.

    A monthly file ``..._YYYY_MM...`` carries that month's flights; a row whose
    flight date falls in an earlier month arrived late (re-sent or delayed
    delivery).  Per file: its month, rows, late rows, the largest lateness in
    months, and rows without a flight date.  Streams count late rows in full,
    so this sizes how far back a landed file reaches.
    """
    year = F.regexp_extract("source_file", r"(\d{4})_(\d{2})", 1).try_cast("int")
    month = F.regexp_extract("source_file", r"(\d{4})_(\d{2})", 2).try_cast("int")
    file_month = year * 12 + month - 1
    flight_month = F.year("fl_date") * 12 + F.month("fl_date") - 1
    lateness = file_month - flight_month
    return (segments.groupBy("source_file")
            .agg(F.first(F.when(month.between(1, 12), F.make_date(year, month, F.lit(1))), ignorenulls=True).alias("file_month"),
                 F.count(F.lit(1)).alias("num_rows"),
                 F.count_if(lateness > 0).alias("late_rows"),
                 F.coalesce(F.max(F.when(lateness > 0, lateness)), F.lit(0)).cast("int")
                 .alias("max_months_late"),
                 F.count_if(F.col("fl_date").isNull()).alias("undated_rows")))


def run_late_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each landed file that belong to an earlier flight month."""
    return late_rows_per_file(_segments(spark, data_dir))


# ------------------------------------------------------- DuckDB oracles

def _profile_duckdb(table: str, columns: list[str], missing: str, rounded: bool = True,
                    distinct: bool = True) -> str:
    parts = []
    for c in columns:
        miss = missing.format(c=f'"{c}"')
        uniq = (f'COUNT(DISTINCT CASE WHEN NOT ({miss}) THEN "{c}" END)' if distinct else "0")
        parts.append(f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {miss}) AS BIGINT) "
                     f"AS null_count, CAST({uniq} AS BIGINT) AS unique_values, COUNT(*) AS n FROM {table}")
    body = " UNION ALL ".join(parts)
    if not rounded:
        return (f"SELECT column_name, null_count, 100.0 * null_count / n AS null_pct "
                f"FROM ({body})")
    return (f"SELECT column_name, null_count, round_even(100.0 * null_count / n, 2) + 0.0 AS null_pct, "
            f"unique_values, round_even(100.0 * unique_values / n, 2) + 0.0 AS unique_pct "
            f"FROM ({body}) ORDER BY null_pct DESC, column_name")


_LANDED = ["fl_date", "month", "day_of_month", "op_unique_carrier", "op_carrier_fl_num", "origin",
           "origin_city_name", "dest", "dest_city_name", "dep_delay", "arr_delay", "cancelled",
           "cancellation_code", "distance", "source_file", "loaded_at"]
_TEXT_MISSING = "{c} IS NULL OR {c} IN (" + MISSING_TOKENS_SQL + ")"

COLUMN_PROFILE_DUCKDB = _profile_duckdb("flight_segments", _LANDED, "{c} IS NULL")
COLUMN_PROFILE_TEXT_DUCKDB = _profile_duckdb("segment_text", _LANDED[:14], _TEXT_MISSING)
NULL_PROFILE_DUCKDB = _profile_duckdb("flight_segments", _LANDED, "{c} IS NULL",
                                      rounded=False, distinct=False)
TABLE_SHAPE_DUCKDB = ("SELECT CAST(COUNT(*) AS BIGINT) AS num_rows, CAST(16 AS INTEGER) AS num_columns "
                      "FROM flight_segments")


def _duplicates_duckdb(key: list[str]) -> str:
    cols = ", ".join(key)
    return (f"SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS duplicate_rows FROM "
            f"(SELECT {cols}, COUNT(*) AS n FROM flight_segments GROUP BY {cols} HAVING COUNT(*) > 1)")


DUPLICATE_SEGMENT_COUNT_DUCKDB = _duplicates_duckdb(SEGMENT_KEY)
DUPLICATE_FLIGHT_COUNT_DUCKDB = _duplicates_duckdb(FLIGHT_KEY)
DUPLICATE_SEGMENT_ROWS_DUCKDB = (
    "SELECT f.*, CAST(COUNT(*) OVER (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, "
    "origin_city_name, dest_city_name) AS BIGINT) AS key_rows FROM flight_segments f "
    "QUALIFY key_rows > 1"
)
MULTI_SEGMENT_FLIGHTS_DUCKDB = (
    "SELECT fl_date, op_unique_carrier, op_carrier_fl_num, CAST(COUNT(*) AS BIGINT) AS num_rows, "
    "CAST(COUNT(DISTINCT (origin_city_name, dest_city_name)) AS BIGINT) AS num_segments "
    "FROM flight_segments GROUP BY fl_date, op_unique_carrier, op_carrier_fl_num HAVING COUNT(*) >= 2"
)
ORIGIN_VALUE_COUNTS_DUCKDB = (
    "SELECT origin, CAST(COUNT(*) AS BIGINT) AS num_rows FROM flight_segments "
    "WHERE origin IS NOT NULL GROUP BY origin ORDER BY num_rows DESC, origin"
)


LATE_ROWS_PER_FILE_DUCKDB = """
SELECT source_file,
       make_date(CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 1) AS INTEGER),
                 CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 2) AS INTEGER), 1) AS file_month,
       CAST(COUNT(*) AS BIGINT) AS num_rows,
       CAST(COUNT(*) FILTER (WHERE lateness > 0) AS BIGINT) AS late_rows,
       CAST(COALESCE(MAX(lateness) FILTER (WHERE lateness > 0), 0) AS INTEGER) AS max_months_late,
       CAST(COUNT(*) FILTER (WHERE fl_date IS NULL) AS BIGINT) AS undated_rows
FROM (
  SELECT *, (CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 1) AS INTEGER) * 12
             + CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 2) AS INTEGER) - 1)
            - (year(fl_date) * 12 + month(fl_date) - 1) AS lateness
  FROM flight_segments)
GROUP BY source_file
"""
