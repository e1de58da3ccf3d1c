"""Preparing the study's extracts from raw text rows.

The raw rows hold every field as text, as a text reader sees the source
file.  The route extract keeps the 11 columns the carrier report needs; the
delay extract keeps the 5 the airport ranking needs.  Decimal parts are
stripped from the flight number, delays and distance ('12.9' -> 12,
'-0.5' -> 0), missing-value tokens become NULL and values are typed.

Extracts are restartable outputs (see :mod:`tarmac.sources.committed`):
a rerun over the same input reuses a complete extract and rebuilds a
missing or partial one.  The end-to-end jobs run a report over the written
extract, so the report reads exactly what was published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clean import (clamped_whole, is_missing, iso_date, missing_to_null, strip_decimals,
                                    stripped_int, text_to_int, whole_number)
from tarmac.operators.aggregate import carrier_airport_sums
from tarmac.operators.rank import rank_against_airport
from tarmac.plans.carrier import carrier_report
from tarmac.plans.ranking import airport_ranking, carrier_sums_duckdb, ranking_duckdb
from tarmac.schema import ROUTE_COLUMNS, table_path
from tarmac.session import input_fingerprint, job_dir
from tarmac.sources.committed import Committed, ensure_committed
from tarmac.sources.files import read_csv_strings


def _route_values(raw: DataFrame) -> list[Column]:
    """The typed columns of the route extract."""
    v = {c: missing_to_null(F.col(c)) for c in raw.columns}
    return [
        iso_date(v["fl_date"]).alias("fl_date"),
        text_to_int(v["month"]).alias("month"),
        v["op_unique_carrier"].alias("op_unique_carrier"),
        strip_decimals(v["op_carrier_fl_num"]).alias("op_carrier_fl_num"),
        v["origin"].alias("origin"),
        v["dest"].alias("dest"),
        stripped_int(v["dep_delay"]).alias("dep_delay"),
        stripped_int(v["arr_delay"]).alias("arr_delay"),
        whole_number(v["cancelled"]).alias("cancelled"),
        v["cancellation_code"].alias("cancellation_code"),
        stripped_int(v["distance"]).alias("distance"),
    ]


def prepare_route_extract(raw: DataFrame) -> DataFrame:
    """The 11-column route extract, typed, one row per raw row."""
    return raw.select(*_route_values(raw))


def prepare_delay_extract(raw: DataFrame) -> DataFrame:
    """The 5-column delay extract, typed, one row per raw row."""
    v = {c: missing_to_null(F.col(c)) for c in raw.columns}
    return raw.select(
        v["op_unique_carrier"].alias("op_unique_carrier"),
        v["origin"].alias("origin"),
        stripped_int(v["dep_delay"]).alias("dep_delay"),
        stripped_int(v["arr_delay"]).alias("arr_delay"),
        whole_number(v["cancelled"]).alias("cancelled"),
    )


_PREPARE = {"route": prepare_route_extract, "delay": prepare_delay_extract}


def extract_value_audit(raw: DataFrame) -> DataFrame:
    """Per column of the route extract: raw values that are missing, lost because they do not convert, and kept.

    A value is lost where the extract has NULL although the raw text is not
    missing.  All columns are counted in one pass over the raw rows.
    """
    wide = raw.select(*(is_missing(name).alias(f"{name}_missing") for name in ROUTE_COLUMNS), *_route_values(raw))
    counts = wide.agg(F.count(F.lit(1)).alias("rows"), *(F.count(name).alias(name) for name in ROUTE_COLUMNS), *(
        F.count_if(f"{name}_missing").alias(f"{name}_missing") for name in ROUTE_COLUMNS))
    return counts.select(F.inline(F.array(*(F.struct(
        F.lit(name).alias("column_name"), F.col(f"{name}_missing").alias("missing_count"),
        (F.col("rows") - F.col(f"{name}_missing") - F.col(name)).alias("lost_count"), F.col(name).alias("kept_count"))
        for name in ROUTE_COLUMNS))))


def study_report(routes: DataFrame, delays: DataFrame) -> DataFrame:
    """The carrier report of the route extract beside the airport ranking of the delay extract.

    Rows without an airport have no airport mean to be compared with, so
    their last three figures are NULL.
    """
    sums = carrier_airport_sums(delays, clamped_whole("dep_delay"), clamped_whole("arr_delay"), F.col("cancelled"))
    ranking = rank_against_airport(sums).select(
        F.col("op_unique_carrier").alias("_carrier"), F.col("origin").alias("_origin"), "avg_dep_delay",
        *(F.when(F.col("origin").isNotNull(), F.col(name)).alias(name) for name in ("airport_avg_dep_delay", "dep_delay_diff", "rank")))
    same = F.col("op_unique_carrier").eqNullSafe(F.col("_carrier")) & F.col("origin").eqNullSafe(F.col("_origin"))
    return carrier_report(routes).join(ranking, same).drop("_carrier", "_origin")


def extract_root(spark: SparkSession, raw_path: str, kind: str) -> str:
    """Output folder of one extract of one raw input."""
    return job_dir(spark, "extracts", input_fingerprint(spark, raw_path), kind)


def materialize_extract(spark: SparkSession, raw_path: str, kind: str) -> Committed:
    """Write the ``'route'`` or ``'delay'`` extract of a raw table once."""
    committed, _ = ensure_committed(
        spark, extract_root(spark, raw_path, kind),
        lambda: _PREPARE[kind](spark.read.parquet(raw_path)))
    return committed


def materialize_csv_extract(spark: SparkSession, csv_path: str, kind: str, multi_line: bool = False) -> Committed:
    """Write the ``'route'`` or ``'delay'`` extract of headed raw CSV files once.

    ``multi_line`` reads line breaks inside quotes; each file is then read by one task.
    """
    committed, _ = ensure_committed(
        spark, extract_root(spark, csv_path, kind),
        lambda: _PREPARE[kind](read_csv_strings(spark, csv_path, multi_line=multi_line)))
    return committed


# ---------------------------------------------------------------- jobs

def run_prepare_route_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed route extract of the raw text rows once; return it."""
    return materialize_extract(spark, table_path(data_dir, "segment_text"), "route").read(spark)


def run_prepare_delay_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed delay extract of the raw text rows once; return it."""
    return materialize_extract(spark, table_path(data_dir, "segment_text"), "delay").read(spark)


def run_carrier_report_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text rows -> written route extract -> carrier report over it."""
    extract = materialize_extract(spark, table_path(data_dir, "segment_text"), "route")
    return carrier_report(extract.read(spark))


def run_airport_ranking_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text rows -> written delay extract -> airport ranking over it."""
    extract = materialize_extract(spark, table_path(data_dir, "segment_text"), "delay")
    return airport_ranking(extract.read(spark))


def run_extract_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the route extract loses of the raw text rows, column by column."""
    return extract_value_audit(spark.read.parquet(table_path(data_dir, "segment_text")))


def study_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Headed raw CSV files -> both extracts, each written once -> both reports side by side.

    The files are read with line breaks inside quotes allowed, one task per file.
    """
    routes, delays = (materialize_csv_extract(spark, csv_path, kind, multi_line=True).read(spark) for kind in ("route", "delay"))
    return study_report(routes, delays)


# ------------------------------------------------------- DuckDB oracles

# The missing-value tokens as a SQL list, written out independently of the
# library's own list so that the reference queries check it.
MISSING_TOKENS_SQL = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
                      "'<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")


def _m(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {c} END)"


def _int(text: str) -> str:
    t = f"trim({text})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def _stripped(c: str) -> str:
    return _int(f"split_part({_m(c)}, '.', 1)")


def _whole(c: str) -> str:
    t = f"trim({_m(c)})"
    d = f"TRY_CAST({t} AS DECIMAL(38,10))"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') AND {d} = floor({d}) "
            f"THEN CAST({d} AS INTEGER) END)")


PREPARE_ROUTE_EXTRACT_DUCKDB = (
    f"SELECT CASE WHEN regexp_full_match(trim({_m('fl_date')}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN TRY_CAST(trim({_m('fl_date')}) AS DATE) END AS fl_date, "
    f"{_int(_m('month'))} AS month, {_m('op_unique_carrier')} AS op_unique_carrier, "
    f"split_part({_m('op_carrier_fl_num')}, '.', 1) AS op_carrier_fl_num, "
    f"{_m('origin')} AS origin, {_m('dest')} AS dest, {_stripped('dep_delay')} AS dep_delay, "
    f"{_stripped('arr_delay')} AS arr_delay, {_whole('cancelled')} AS cancelled, "
    f"{_m('cancellation_code')} AS cancellation_code, {_stripped('distance')} AS distance "
    "FROM segment_text"
)
PREPARE_DELAY_EXTRACT_DUCKDB = (
    f"SELECT {_m('op_unique_carrier')} AS op_unique_carrier, {_m('origin')} AS origin, "
    f"{_stripped('dep_delay')} AS dep_delay, {_stripped('arr_delay')} AS arr_delay, "
    f"{_whole('cancelled')} AS cancelled FROM segment_text"
)
CARRIER_REPORT_END_TO_END_DUCKDB = (
    "SELECT op_unique_carrier, origin, CAST(COUNT(*) AS BIGINT) AS num_flights, "
    "CAST(MIN(d) AS INTEGER) AS min_arr_delay, CAST(MAX(d) AS INTEGER) AS max_arr_delay, "
    "CAST(AVG(d) AS DOUBLE) AS avg_arr_delay, "
    "CAST(SUM(cancelled) AS DOUBLE) / COUNT(*) AS cancellation_rate, "
    "CAST(list_sort(list_distinct(list(month))) AS INTEGER[]) AS months_active "
    "FROM (SELECT *, CASE WHEN arr_delay > 0 THEN arr_delay ELSE 0 END AS d "
    f"FROM ({PREPARE_ROUTE_EXTRACT_DUCKDB})) GROUP BY op_unique_carrier, origin"
)
AIRPORT_RANKING_END_TO_END_DUCKDB = ranking_duckdb(carrier_sums_duckdb(
    f"({PREPARE_DELAY_EXTRACT_DUCKDB}) WHERE origin IS NOT NULL"))
EXTRACT_VALUE_AUDIT_DUCKDB = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (raw IS NULL) AS missing_count, "
    "COUNT(*) FILTER (raw IS NOT NULL AND value IS NULL) AS lost_count, COUNT(value) AS kept_count "
    f"FROM (SELECT {_m('r.' + c)} AS raw, e.{c} AS value FROM segment_text r POSITIONAL JOIN ({PREPARE_ROUTE_EXTRACT_DUCKDB}) e)"
    for c in ("fl_date", "month", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest", "dep_delay", "arr_delay",
              "cancelled", "cancellation_code", "distance"))
STUDY_FROM_CSV_DUCKDB = f"""
WITH means AS (
  SELECT op_unique_carrier, origin, COUNT(*) AS n, SUM(greatest(coalesce(dep_delay, 0), 0)) AS total
  FROM ({PREPARE_DELAY_EXTRACT_DUCKDB}) GROUP BY op_unique_carrier, origin),
compared AS (
  SELECT op_unique_carrier, origin, total / n AS dep, CASE WHEN origin IS NOT NULL THEN
         SUM(total) OVER (PARTITION BY origin) / SUM(n) OVER (PARTITION BY origin) END AS airport FROM means)
SELECT r.*, c.dep AS avg_dep_delay, c.airport AS airport_avg_dep_delay, c.dep - c.airport AS dep_delay_diff,
       CASE WHEN c.origin IS NOT NULL THEN CAST(1 + (SELECT COUNT(*) FROM compared o WHERE o.origin = c.origin AND o.dep < c.dep)
       AS INTEGER) END AS rank
FROM ({CARRIER_REPORT_END_TO_END_DUCKDB}) r JOIN compared c
ON r.op_unique_carrier IS NOT DISTINCT FROM c.op_unique_carrier AND r.origin IS NOT DISTINCT FROM c.origin"""
