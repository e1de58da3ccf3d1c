"""Carrier reports: flights, arrival delay and cancellations per carrier.

The canonical report groups landed segments by carrier and departure
airport.  Arrival delays count in whole minutes with early arrivals and
missing values as zero, so early flights cannot offset late ones.  Variants
change the key (route, stored month, carrier alone), skip missing delays
instead of zeroing them, or run the same statement through Spark SQL.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clean import clamped_whole, clamped_whole_or_null
from tarmac.operators.aggregate import delay_report
from tarmac.operators.resize import replicate_rows
from tarmac.session import job_dir
from tarmac.sources.files import read_table, write_fresh_table

CARRIER_KEY = ["op_unique_carrier", "origin"]
ROUTE_KEY = ["op_unique_carrier", "origin", "dest"]
MONTHLY_KEY = ["op_unique_carrier", "origin", "month"]

_SQL_DIR = Path(__file__).with_name("sql")


def carrier_report(segments: DataFrame, keys=CARRIER_KEY) -> DataFrame:
    """Per key: flights, min/max/mean arrival delay (early or missing as 0),
    cancellation rate and the ascending set of stored months.

    Every row counts, repeats included; a NULL key value forms its own group
    and keys compare exactly (case and spaces matter).
    """
    return delay_report(segments, keys, clamped_whole("arr_delay"))


def carrier_report_sql(spark: SparkSession, segments: DataFrame,
                       view: str | None = None) -> DataFrame:
    """The carrier report as one Spark SQL statement over a named view.

    The cleaned rows (delays already clamped) are registered under ``view``
    (a name unique to this call by default); the statement lives in
    ``sql/carrier_report.sql``.
    """
    cleaned = segments.select("op_unique_carrier", "origin", "month", "cancelled",
                              clamped_whole("arr_delay").alias("arr_delay"))
    view = view or f"cleaned_flights_{uuid.uuid4().hex[:12]}"
    cleaned.createOrReplaceTempView(view)
    statement = (_SQL_DIR / "carrier_report.sql").read_text().format(view=view)
    return spark.sql(statement)


def carrier_report_observed(table: DataFrame, keys=CARRIER_KEY) -> DataFrame:
    """Carrier report where a missing arrival delay is skipped, not zeroed.

    This is the behaviour of a SQL engine whose ``GREATEST`` returns NULL
    for a NULL input: such rows still count as flights, but min, max and mean
    use only the known delays (NULL when a group has none).  There is no
    month set, and min and max keep the declared float type.
    """
    return delay_report(table, keys, clamped_whole_or_null("arr_delay"),
                        month=None, delay_type="float")


def carrier_report_preview(table: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows of the observed report in key order, NULLs first.

    The limit is the feature here: Spark plans it as a top-k, which keeps only
    ``rows`` candidates per task before the final merge.
    """
    report = carrier_report_observed(table)
    return report.orderBy(F.col("op_unique_carrier").asc_nulls_first(),
                          F.col("origin").asc_nulls_first()).limit(rows)


def carrier_totals(segments: DataFrame) -> DataFrame:
    """Carrier report over all of a carrier's airports, NULL origins included."""
    return carrier_report(segments, ["op_unique_carrier"])


def carrier_route_report(segments: DataFrame) -> DataFrame:
    """Carrier report keyed by carrier, departure and arrival airport."""
    return carrier_report(segments, ROUTE_KEY)


def carrier_airport_monthly_report(segments: DataFrame) -> DataFrame:
    """Carrier report per carrier, departure airport and stored month (no month set)."""
    return delay_report(segments, MONTHLY_KEY, clamped_whole("arr_delay"), month=None)


# ---------------------------------------------------------------- jobs
# Each job reads the landed segments from a folder of Parquet tables.

def run_carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carrier report and write it as a table; return the written table."""
    report = carrier_report(read_table(spark, data_dir, "flight_segments"))
    path = write_fresh_table(report, job_dir(spark, "carrier_report"))
    return spark.read.parquet(path)


def run_carrier_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report computed by one Spark SQL statement over a view of cleaned rows."""
    return carrier_report_sql(spark, read_table(spark, data_dir, "flight_segments"))


def run_carrier_report_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report with missing arrival delays skipped, over the declared table's types."""
    return carrier_report_observed(_declared_view(spark, data_dir))


def run_carrier_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the observed carrier report in key order, NULLs first."""
    return carrier_report_preview(_declared_view(spark, data_dir))


def run_carrier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight and delay statistics per carrier over all its airports."""
    return carrier_totals(read_table(spark, data_dir, "flight_segments"))


def run_carrier_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report per carrier and route (departure and arrival airport)."""
    return carrier_route_report(read_table(spark, data_dir, "flight_segments"))


def run_carrier_airport_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report per carrier, departure airport and stored month."""
    return carrier_airport_monthly_report(read_table(spark, data_dir, "flight_segments"))


def run_carrier_report_quadruple(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report over a fourfold copy built from one read of the segments."""
    return carrier_report(replicate_rows(read_table(spark, data_dir, "flight_segments"), 4))


def _declared_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed segments with the declared table's types (delays as float)."""
    seg = read_table(spark, data_dir, "flight_segments")
    return seg.select("op_unique_carrier", "origin", "cancelled",
                      F.col("arr_delay").cast("float").alias("arr_delay"))


# ------------------------------------------------------- DuckDB oracles
# Reference SQL for DuckDB over the same tables, used by the tests.

_D = "CASE WHEN arr_delay >= 1 THEN CAST(floor(arr_delay) AS INTEGER) ELSE 0 END"
_MONTHS = "CAST(list_sort(list_distinct(list(month))) AS INTEGER[])"
_RATE = "CAST(SUM(cancelled) AS DOUBLE) / COUNT(*)"


def _report_sql(keys: list[str], months: bool = True) -> str:
    cols = ", ".join(keys)
    month_col = f", {_MONTHS} AS months_active" if months else ""
    return (
        f"SELECT {cols}, CAST(COUNT(*) AS BIGINT) AS num_flights, "
        f"CAST(MIN(d) AS INTEGER) AS min_arr_delay, CAST(MAX(d) AS INTEGER) AS max_arr_delay, "
        f"CAST(AVG(d) AS DOUBLE) AS avg_arr_delay, {_RATE} AS cancellation_rate{month_col} "
        f"FROM (SELECT *, {_D} AS d FROM flight_segments) GROUP BY {cols}"
    )


CARRIER_REPORT_DUCKDB = _report_sql(CARRIER_KEY)
CARRIER_TOTALS_DUCKDB = _report_sql(["op_unique_carrier"])
CARRIER_ROUTE_REPORT_DUCKDB = _report_sql(ROUTE_KEY)
CARRIER_AIRPORT_MONTHLY_REPORT_DUCKDB = _report_sql(MONTHLY_KEY, months=False)
CARRIER_REPORT_QUADRUPLE_DUCKDB = (
    f"SELECT op_unique_carrier, origin, CAST(4 * COUNT(*) AS BIGINT) AS num_flights, "
    f"CAST(MIN(d) AS INTEGER) AS min_arr_delay, CAST(MAX(d) AS INTEGER) AS max_arr_delay, "
    f"CAST(AVG(d) AS DOUBLE) AS avg_arr_delay, {_RATE} AS cancellation_rate, "
    f"{_MONTHS} AS months_active "
    f"FROM (SELECT *, {_D} AS d FROM flight_segments) GROUP BY op_unique_carrier, origin"
)
CARRIER_REPORT_OBSERVED_DUCKDB = (
    "SELECT op_unique_carrier, origin, CAST(COUNT(*) AS BIGINT) AS num_flights, "
    "CAST(MIN(d) AS FLOAT) AS min_arr_delay, CAST(MAX(d) AS FLOAT) AS max_arr_delay, "
    f"CAST(AVG(d) AS DOUBLE) AS avg_arr_delay, {_RATE} AS cancellation_rate "
    "FROM (SELECT *, CASE WHEN arr_delay IS NULL THEN NULL WHEN arr_delay >= 1 "
    "THEN CAST(floor(arr_delay) AS INTEGER) ELSE 0 END AS d FROM flight_segments) "
    "GROUP BY op_unique_carrier, origin"
)
CARRIER_REPORT_PREVIEW_DUCKDB = (
    f"SELECT * FROM ({CARRIER_REPORT_OBSERVED_DUCKDB}) "
    "ORDER BY op_unique_carrier ASC NULLS FIRST, origin ASC NULLS FIRST LIMIT 10"
)
