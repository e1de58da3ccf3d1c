"""Jobs over raw extract lines: splitting, validation, audits and the
reports that read the lines directly.

The line reports reproduce the tolerant behaviour of a line-by-line job:
header lines are dropped wherever they occur, malformed lines are skipped
(and can be audited per file), and the reports are emitted as one JSON
record per result row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clean import clamp_non_negative, empty_to_null, is_integer
from tarmac.functions.csvline import field
from tarmac.operators.aggregate import delay_report
from tarmac.operators.lines import (ACCEPTED, delay_row_columns, judge_delay_lines,
                                    judge_route_lines, outcome_counts, route_row_columns,
                                    split_route_lines, validated_lines)
from tarmac.operators.rank import rank_against_airport
from tarmac.plans.ranking import carrier_sums_duckdb, positions_duckdb
from tarmac.session import job_dir
from tarmac.sources.files import read_table, write_json_records

# Exact decimal types, so that equal means tie exactly.  They hold 20 whole
# digits and leave a mean 18 decimals; what does not fit is summed as double.
_EXACT, _EXACT_COUNT = "decimal(38,18)", "decimal(12,0)"


def carrier_report_tolerant(route_lines: DataFrame) -> DataFrame:
    """Carrier report straight from route lines; blanks read as zero.

    Kept lines are those validation accepts.  The arrival delay keeps its
    decimals and is clamped at zero; a blank delay or flag counts as 0.
    Months are the distinct integer values of field 1.
    """
    f = F.col("_f")
    kept = judge_route_lines(route_lines).where(F.col("outcome") == ACCEPTED)
    arr = F.coalesce(empty_to_null(field(f, 7)).try_cast("double"), F.lit(0.0))
    flag = F.coalesce(empty_to_null(field(f, 8)).try_cast("double"), F.lit(0.0))
    month = field(f, 1)
    rows = kept.select(empty_to_null(field(f, 2)).alias("op_unique_carrier"),
                       empty_to_null(field(f, 4)).alias("origin"),
                       clamp_non_negative(arr).alias("d"), flag.alias("flag"),
                       F.when(is_integer(month), month.try_cast("int")).alias("month"))
    return delay_report(rows, ["op_unique_carrier", "origin"], F.col("d"), F.col("flag"),
                        F.col("month"), delay_type="double")


def airport_ranking_complete(delay_lines: DataFrame) -> DataFrame:
    """Ranking from delay lines using complete, well-formed lines only.

    Delays keep their decimals and are clamped at zero; sums are exact
    decimals so ties are exact, and doubles where a sum has over 20 whole
    digits.  Positions are gapless (ties by carrier) and figures are rounded
    after ranking.  A blank airport is its own group.
    """
    f = F.col("_f")
    kept = judge_delay_lines(delay_lines).where(F.col("outcome") == ACCEPTED)
    delay = clamp_non_negative
    values = {"dep": (field(f, 2), delay), "arr": (field(f, 3), delay), "flag": (field(f, 4), lambda value: value)}
    rows = kept.select(empty_to_null(field(f, 0)).alias("carrier"), empty_to_null(field(f, 1)).alias("origin"),
                       *(clean(text.try_cast(kind)).alias(f"{name}{suffix}") for name, (text, clean) in values.items()
                         for kind, suffix in ((_EXACT, ""), ("double", "_wide"))))
    n = F.count(F.lit(1))
    sums = rows.groupBy("origin", "carrier").agg(n.alias("num_flights"), *(column for name in values for column in (
        F.when(F.count(name) == n, F.try_sum(name)).alias(f"{name}_sum"), n.cast(_EXACT_COUNT).alias(f"{name}_count"),
        F.sum(f"{name}_wide").alias(f"{name}_wide"))))
    return rank_against_airport(sums, carrier="carrier", ties="row_number",
                                keep_airport_mean=False, rounded=True, wide=True)


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _emit_json(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Write one JSON record per row (NULLs kept) and read the records back."""
    path = f"{job_dir(spark, name)}/run-{uuid.uuid4().hex[:12]}"
    write_json_records(report, path)
    return spark.read.schema(report.schema).json(path)


def run_carrier_report_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report from raw route lines, written as JSON records and read back."""
    report = carrier_report_tolerant(_lines(spark, data_dir, "route_lines"))
    return _emit_json(spark, report, "carrier_report_tolerant")


def run_airport_ranking_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-lines ranking from raw delay lines, written as JSON records and read back."""
    report = airport_ranking_complete(_lines(spark, data_dir, "delay_lines"))
    return _emit_json(spark, report, "airport_ranking_complete")


def run_csv_scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route line split into its positional text fields."""
    return split_route_lines(_lines(spark, data_dir, "route_lines"))


def _validate(spark: SparkSession, judged: DataFrame, row_columns, name: str) -> DataFrame:
    """Write accepted rows and quarantined lines in one pass; return the accepted table.

    The lines are written once as a table partitioned by outcome: the
    ``outcome=accepted`` partition is the accepted table, the other
    partitions hold the quarantined lines with their reason.  Reading the
    accepted table back prunes the other partitions.
    """
    rows = validated_lines(judged, row_columns)
    path = write_validated(rows, job_dir(spark, name))
    return read_accepted(spark, path, row_columns, rows.schema)


def write_validated(rows: DataFrame, base: str) -> str:
    """Write validated lines partitioned by outcome in a new folder below ``base``."""
    path = f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("outcome").parquet(path)
    return path


def read_accepted(spark: SparkSession, path: str, row_columns, schema) -> DataFrame:
    """The accepted table of a validated-lines folder written with ``schema``."""
    names = [name for name, _ in row_columns(F.col("_f"))]
    return (spark.read.schema(schema).parquet(path).where(F.col("outcome") == ACCEPTED)
            .select("file_name", "line_no", *names))


def read_quarantine(spark: SparkSession, path: str, schema) -> DataFrame:
    """The quarantined lines of a validated-lines folder, with their reason."""
    return (spark.read.schema(schema).parquet(path).where(F.col("outcome") != ACCEPTED)
            .select("file_name", "line_no", "line", F.col("outcome").alias("reason")))


def run_validate_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the accepted route lines; rejected lines go to a quarantine partition."""
    judged = judge_route_lines(_lines(spark, data_dir, "route_lines"))
    return _validate(spark, judged, route_row_columns, "validate_route_lines")


def run_validate_delay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the accepted delay lines; rejected lines go to a quarantine partition."""
    judged = judge_delay_lines(_lines(spark, data_dir, "delay_lines"))
    return _validate(spark, judged, delay_row_columns, "validate_delay_lines")


def run_route_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route lines per file and outcome (header, accepted or the reject reason)."""
    return outcome_counts(judge_route_lines(_lines(spark, data_dir, "route_lines")))


def run_delay_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay lines per file and outcome (header, accepted or the reject reason)."""
    return outcome_counts(judge_delay_lines(_lines(spark, data_dir, "delay_lines")))


# ------------------------------------------------------- DuckDB oracles
# Reference SQL for DuckDB over the line tables, used by the tests.

_DEC = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_INT = r"'[+-]?[0-9]+'"
_SPLIT = (
    "(CASE WHEN line = '' THEN CAST([] AS VARCHAR[]) ELSE list_transform("
    "regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1), "
    "lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END) END)"
)


def _blank_or(field_sql: str, pattern: str) -> str:
    return f"(coalesce({field_sql}, '') = '' OR regexp_full_match({field_sql}, {pattern}))"


ROUTE_JUDGED_DUCKDB = (
    "SELECT *, CASE WHEN starts_with(line, 'fl_date') THEN 'header' "
    "WHEN len(f) < 9 THEN 'short' "
    f"WHEN NOT {_blank_or('f[7]', _DEC)} OR NOT {_blank_or('f[8]', _DEC)} THEN 'bad_delay' "
    f"WHEN NOT {_blank_or('f[9]', _INT)} THEN 'bad_flag' ELSE 'accepted' END AS outcome "
    f"FROM (SELECT *, {_SPLIT} AS f FROM route_lines)"
)
DELAY_JUDGED_DUCKDB = (
    "SELECT *, CASE WHEN f[1] IS NOT DISTINCT FROM 'op_unique_carrier' THEN 'header' "
    "WHEN len(f) < 5 THEN 'short' "
    "WHEN coalesce(f[3], '') = '' OR coalesce(f[4], '') = '' OR coalesce(f[5], '') = '' "
    "THEN 'incomplete' "
    f"WHEN NOT (regexp_full_match(f[3], {_DEC}) AND regexp_full_match(f[4], {_DEC}) "
    f"AND regexp_full_match(f[5], {_DEC})) THEN 'bad_number' ELSE 'accepted' END AS outcome "
    f"FROM (SELECT *, {_SPLIT} AS f FROM delay_lines)"
)

CSV_SCAN_LINES_DUCKDB = (
    "SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields, "
    + ", ".join(f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(
        ["fl_date", "month", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest",
         "dep_delay", "arr_delay", "cancelled", "cancellation_code", "distance"]))
    + f" FROM (SELECT *, {_SPLIT} AS f FROM route_lines)"
)
ROUTE_LINE_AUDIT_DUCKDB = (
    "SELECT file_name, outcome, CAST(COUNT(*) AS BIGINT) AS num_lines "
    f"FROM ({ROUTE_JUDGED_DUCKDB}) GROUP BY file_name, outcome"
)
DELAY_LINE_AUDIT_DUCKDB = (
    "SELECT file_name, outcome, CAST(COUNT(*) AS BIGINT) AS num_lines "
    f"FROM ({DELAY_JUDGED_DUCKDB}) GROUP BY file_name, outcome"
)
VALIDATE_ROUTE_LINES_DUCKDB = (
    "SELECT file_name, line_no, nullif(f[1], '') AS fl_date, "
    f"CASE WHEN regexp_full_match(f[2], {_INT}) THEN CAST(f[2] AS INTEGER) END AS month, "
    "nullif(f[3], '') AS op_unique_carrier, nullif(f[4], '') AS op_carrier_fl_num, "
    "nullif(f[5], '') AS origin, nullif(f[6], '') AS dest, "
    "CAST(nullif(f[7], '') AS DOUBLE) AS dep_delay, CAST(nullif(f[8], '') AS DOUBLE) AS arr_delay, "
    "CAST(nullif(f[9], '') AS INTEGER) AS cancelled, nullif(f[10], '') AS cancellation_code, "
    f"CASE WHEN regexp_full_match(f[11], {_DEC}) THEN CAST(f[11] AS DOUBLE) END AS distance "
    f"FROM ({ROUTE_JUDGED_DUCKDB}) WHERE outcome = 'accepted'"
)
VALIDATE_DELAY_LINES_DUCKDB = (
    "SELECT file_name, line_no, nullif(f[1], '') AS op_unique_carrier, nullif(f[2], '') AS origin, "
    "CAST(f[3] AS DOUBLE) AS dep_delay, CAST(f[4] AS DOUBLE) AS arr_delay, "
    f"CAST(f[5] AS DOUBLE) AS cancelled FROM ({DELAY_JUDGED_DUCKDB}) WHERE outcome = 'accepted'"
)
CARRIER_REPORT_TOLERANT_DUCKDB = (
    "SELECT op_unique_carrier, origin, CAST(COUNT(*) AS BIGINT) AS num_flights, "
    "MIN(d) AS min_arr_delay, MAX(d) AS max_arr_delay, AVG(d) AS avg_arr_delay, "
    "CAST(SUM(flag) AS DOUBLE) / COUNT(*) AS cancellation_rate, "
    "CAST(list_sort(list_distinct(list(month))) AS INTEGER[]) AS months_active FROM ("
    "SELECT nullif(f[3], '') AS op_unique_carrier, nullif(f[5], '') AS origin, "
    "greatest(coalesce(CAST(nullif(f[8], '') AS DOUBLE), 0.0), 0.0) AS d, "
    "coalesce(CAST(nullif(f[9], '') AS INTEGER), 0) AS flag, "
    f"CASE WHEN regexp_full_match(f[2], {_INT}) THEN CAST(f[2] AS INTEGER) END AS month "
    f"FROM ({ROUTE_JUDGED_DUCKDB}) WHERE outcome = 'accepted') GROUP BY op_unique_carrier, origin"
)
# In whole tenths: the lines of the test tables have at most one decimal.
AIRPORT_RANKING_COMPLETE_DUCKDB = positions_duckdb(carrier_sums_duckdb(f"""
(SELECT nullif(f[1], '') AS op_unique_carrier, nullif(f[2], '') AS origin,
        CAST(10 * CAST(f[3] AS DECIMAL(18, 6)) AS BIGINT) AS dep_delay,
        CAST(10 * CAST(f[4] AS DECIMAL(18, 6)) AS BIGINT) AS arr_delay,
        CAST(10 * CAST(f[5] AS DECIMAL(18, 6)) AS BIGINT) AS cancelled
 FROM ({DELAY_JUDGED_DUCKDB}) WHERE outcome = 'accepted')""", "greatest({0}, 0)"), unit=10)
