"""Single-step jobs: one building block of the reports applied on its own.

Each job runs one operator over the landed segments, the raw text rows or
the raw lines, so that the step can be inspected, timed and checked in
isolation.  The full reports in :mod:`tarmac.plans.carrier`,
:mod:`tarmac.plans.ranking` and :mod:`tarmac.plans.lines` compose the same
operators.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clean import (clamped_whole, decimal_to_double, empty_to_null,
                                    missing_to_null, strip_decimals, text_to_int)
from tarmac.functions.csvline import field
from tarmac.operators.aggregate import carrier_airport_sums
from tarmac.operators.lines import ACCEPTED, HEADER, judge_route_lines
from tarmac.operators.quality import column_profile
from tarmac.operators.rank import join_group_baseline, rank_against_airport
from tarmac.plans.carrier import CARRIER_KEY, carrier_report
from tarmac.plans.extracts import MISSING_TOKENS_SQL
from tarmac.plans.lines import ROUTE_JUDGED_DUCKDB
from tarmac.plans.quality import COLUMN_PROFILE_DUCKDB
from tarmac.plans.ranking import AIRPORT_RANKING_DUCKDB, AIRPORT_RANKING_ROUNDED_DUCKDB, airport_delay_means
from tarmac.schema import DELAY_COLUMNS, ROUTE_STRIPPED
from tarmac.session import job_dir
from tarmac.sources.files import read_csv_strings, read_table, write_csv

_FLIGHT_MEASURES = ["num_flights", "min_arr_delay", "max_arr_delay", "avg_arr_delay",
                    "cancellation_rate", "months_active"]


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_segments")


def _report_columns(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return carrier_report(_segments(spark, data_dir)).select(*CARRIER_KEY, *measures)


# -------------------------------------------------------- projections

def run_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay extract's five columns of the landed segments, in order."""
    return _segments(spark, data_dir).select(*DELAY_COLUMNS)


def run_drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route lines without header lines, wherever in a file they occur."""
    judged = judge_route_lines(read_table(spark, data_dir, "route_lines"))
    return judged.where(F.col("outcome") != HEADER).select("file_name", "line_no", "line")


def run_drop_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route lines that are neither headers nor malformed."""
    judged = judge_route_lines(read_table(spark, data_dir, "route_lines"))
    return judged.where(F.col("outcome") == ACCEPTED).select("file_name", "line_no", "line")


def run_drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed segments with both delays and the cancelled flag present."""
    return _segments(spark, data_dir).dropna(subset=["dep_delay", "arr_delay", "cancelled"])


# -------------------------------------------------------- aggregates

def run_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier and departure airport."""
    return _report_columns(spark, data_dir, "num_flights")


def run_group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest clamped arrival delay per carrier and airport."""
    return _report_columns(spark, data_dir, "min_arr_delay", "max_arr_delay")


def run_group_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate per carrier and airport."""
    return _report_columns(spark, data_dir, "cancellation_rate")


def run_group_distinct_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending distinct stored months per carrier and airport."""
    return _report_columns(spark, data_dir, "months_active")


def _pair_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _segments(spark, data_dir).where(F.col("origin").isNotNull())
    return carrier_airport_sums(rows, clamped_whole("dep_delay"), clamped_whole("arr_delay"),
                                F.col("cancelled"))


def run_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure and arrival delay per (origin, carrier)."""
    return rank_against_airport(_pair_sums(spark, data_dir)).select(
        "origin", "op_unique_carrier", "avg_dep_delay", "avg_arr_delay")


def run_two_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier and airport means from one aggregation pass."""
    return rank_against_airport(_pair_sums(spark, data_dir)).select(
        "origin", "op_unique_carrier", "num_flights", "avg_dep_delay", "airport_avg_dep_delay")


def run_join_group_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier means joined to their airport's mean, as two aggregations and a join."""
    means = run_group_mean(spark, data_dir)
    baseline = airport_delay_means(_segments(spark, data_dir)).drop("num_flights")
    return join_group_baseline(means, baseline, "origin")


def run_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per column and their share of all rows."""
    return column_profile(_segments(spark, data_dir)).select(
        "column_name", "unique_values", "unique_pct")


# -------------------------------------------------------- windows and sorts

def run_rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by mean departure delay within each airport, ties shared."""
    return rank_against_airport(_pair_sums(spark, data_dir)).select(
        "origin", "op_unique_carrier", "avg_dep_delay", "rank")


def run_position_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless positions by mean departure delay within each airport, ties by carrier."""
    return rank_against_airport(_pair_sums(spark, data_dir), ties="row_number").select(
        "origin", "op_unique_carrier", "avg_dep_delay", "rank")


def run_baseline_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's mean departure delay minus its airport's mean."""
    return rank_against_airport(_pair_sums(spark, data_dir)).select(
        "origin", "op_unique_carrier", "dep_delay_diff")


def run_round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport ranking's figures rounded: delays to 2 places, rates to 4."""
    return rank_against_airport(_pair_sums(spark, data_dir), rounded=True)


def run_sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report sorted by mean arrival delay, worst first (a total order)."""
    return (carrier_report(_segments(spark, data_dir)).drop("months_active")
            .orderBy(F.col("avg_arr_delay").desc(), F.col("op_unique_carrier").asc_nulls_first(),
                     F.col("origin").asc_nulls_first()))


# -------------------------------------------------------- scalar functions

def run_strip_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight number, delays and distance of the raw rows without decimal parts."""
    raw = read_table(spark, data_dir, "segment_text")
    return raw.select(*[strip_decimals(missing_to_null(F.col(c))).alias(c) for c in ROUTE_STRIPPED])


def run_parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, delays and distance of the raw rows read as numbers (NULL if not numeric)."""
    raw = read_table(spark, data_dir, "segment_text")
    return raw.select(text_to_int(F.col("month")).alias("month"),
                      *[decimal_to_double(F.trim(F.col(c))).alias(c)
                        for c in ("dep_delay", "arr_delay", "distance")])


def run_fill_missing_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted route lines with blank delays and flag read as 0."""
    judged = judge_route_lines(read_table(spark, data_dir, "route_lines"))
    f = F.col("_f")
    return judged.where(F.col("outcome") == ACCEPTED).select(
        "file_name", "line_no",
        F.coalesce(empty_to_null(field(f, 6)).try_cast("double"), F.lit(0.0)).alias("dep_delay"),
        F.coalesce(empty_to_null(field(f, 7)).try_cast("double"), F.lit(0.0)).alias("arr_delay"),
        F.coalesce(empty_to_null(field(f, 8)).try_cast("double"), F.lit(0.0)).alias("cancelled"))


def run_clamp_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed delays in whole minutes with early or missing as 0."""
    return _segments(spark, data_dir).select(clamped_whole("dep_delay").alias("dep_delay"),
                                             clamped_whole("arr_delay").alias("arr_delay"))


# -------------------------------------------------------- sinks

def run_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report written as headed CSV and read back as text."""
    report = carrier_report(_segments(spark, data_dir)).select(
        *CARRIER_KEY, *_FLIGHT_MEASURES[:-1],
        F.array_join(F.col("months_active").cast("array<string>"), " ").alias("months_active"))
    path = f"{job_dir(spark, 'csv_sink')}/run-{uuid.uuid4().hex[:12]}"
    write_csv(report, path)
    return read_csv_strings(spark, path, null_tokens=[""])


# ------------------------------------------------------- DuckDB oracles

_D = "CASE WHEN {c} >= 1 THEN CAST(floor({c}) AS BIGINT) ELSE 0 END"
_PAIRS = f"WITH j AS ({AIRPORT_RANKING_DUCKDB}) "

PROJECT_COLUMNS_DUCKDB = (
    "SELECT op_unique_carrier, origin, dep_delay, arr_delay, cancelled FROM flight_segments")
DROP_INCOMPLETE_ROWS_DUCKDB = (
    "SELECT * FROM flight_segments "
    "WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL")
_CARRIER = (
    f"SELECT op_unique_carrier, origin, CAST(COUNT(*) AS BIGINT) AS num_flights, "
    f"CAST(MIN(d) AS INTEGER) AS min_arr_delay, CAST(MAX(d) AS INTEGER) AS max_arr_delay, "
    f"CAST(AVG(d) AS DOUBLE) AS avg_arr_delay, "
    f"CAST(SUM(cancelled) AS DOUBLE) / COUNT(*) AS cancellation_rate, "
    f"CAST(list_sort(list_distinct(list(month))) AS INTEGER[]) AS months_active "
    f"FROM (SELECT *, {_D.format(c='arr_delay')} AS d FROM flight_segments) "
    f"GROUP BY op_unique_carrier, origin")
GROUP_COUNT_DUCKDB = f"SELECT op_unique_carrier, origin, num_flights FROM ({_CARRIER})"
GROUP_MIN_MAX_DUCKDB = f"SELECT op_unique_carrier, origin, min_arr_delay, max_arr_delay FROM ({_CARRIER})"
GROUP_RATE_DUCKDB = f"SELECT op_unique_carrier, origin, cancellation_rate FROM ({_CARRIER})"
GROUP_DISTINCT_SET_DUCKDB = f"SELECT op_unique_carrier, origin, months_active FROM ({_CARRIER})"
SORT_ROWS_DUCKDB = (
    "SELECT op_unique_carrier, origin, num_flights, min_arr_delay, max_arr_delay, avg_arr_delay, "
    f"cancellation_rate FROM ({_CARRIER}) ORDER BY avg_arr_delay DESC, "
    "op_unique_carrier ASC NULLS FIRST, origin ASC NULLS FIRST")
GROUP_MEAN_DUCKDB = _PAIRS + "SELECT origin, op_unique_carrier, avg_dep_delay, avg_arr_delay FROM j"
TWO_LEVEL_MEANS_DUCKDB = _PAIRS + (
    "SELECT origin, op_unique_carrier, num_flights, avg_dep_delay, airport_avg_dep_delay FROM j")
JOIN_GROUP_BASELINE_DUCKDB = _PAIRS + (
    "SELECT origin, op_unique_carrier, avg_dep_delay, avg_arr_delay, airport_avg_dep_delay FROM j")
BASELINE_DIFFERENCE_DUCKDB = _PAIRS + "SELECT origin, op_unique_carrier, dep_delay_diff FROM j"
RANK_IN_GROUP_DUCKDB = _PAIRS + (
    "SELECT origin, op_unique_carrier, avg_dep_delay, rank FROM j")
POSITION_IN_GROUP_DUCKDB = _PAIRS + (
    "SELECT origin, op_unique_carrier, avg_dep_delay, CAST(ROW_NUMBER() OVER (PARTITION BY origin "
    "ORDER BY avg_dep_delay, op_unique_carrier ASC NULLS FIRST) AS INTEGER) AS rank FROM j")
ROUND_METRICS_DUCKDB = f"SELECT * EXCLUDE (position) FROM ({AIRPORT_RANKING_ROUNDED_DUCKDB})"
CLAMP_NON_NEGATIVE_DUCKDB = (
    f"SELECT CAST({_D.format(c='dep_delay')} AS INTEGER) AS dep_delay, "
    f"CAST({_D.format(c='arr_delay')} AS INTEGER) AS arr_delay FROM flight_segments")

def _m(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {c} END)"


STRIP_DECIMALS_DUCKDB = "SELECT " + ", ".join(
    f"split_part({_m(c)}, '.', 1) AS {c}" for c in ROUTE_STRIPPED) + " FROM segment_text"
PARSE_NUMBERS_DUCKDB = (
    "SELECT CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(month) AS INTEGER) END AS month, "
    + ", ".join(f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
                f"THEN CAST(trim({c}) AS DOUBLE) END AS {c}"
                for c in ("dep_delay", "arr_delay", "distance"))
    + " FROM segment_text")

DROP_HEADER_LINES_DUCKDB = (
    f"SELECT file_name, line_no, line FROM ({ROUTE_JUDGED_DUCKDB}) WHERE outcome <> 'header'")
DROP_MALFORMED_ROWS_DUCKDB = (
    f"SELECT file_name, line_no, line FROM ({ROUTE_JUDGED_DUCKDB}) WHERE outcome = 'accepted'")
FILL_MISSING_ZERO_DUCKDB = (
    "SELECT file_name, line_no, coalesce(CAST(nullif(f[7], '') AS DOUBLE), 0.0) AS dep_delay, "
    "coalesce(CAST(nullif(f[8], '') AS DOUBLE), 0.0) AS arr_delay, "
    "coalesce(CAST(nullif(f[9], '') AS INTEGER), 0) AS cancelled "
    f"FROM ({ROUTE_JUDGED_DUCKDB}) WHERE outcome = 'accepted'")
DISTINCT_PROFILE_DUCKDB = (
    f"SELECT column_name, unique_values, unique_pct FROM ({COLUMN_PROFILE_DUCKDB})")
