"""Validating raw extract lines: positional fields, headers and rejects.

Two layouts exist.  A route line holds fl_date, month, carrier, flight
number, origin, dest, dep_delay, arr_delay, cancelled, cancellation_code and
distance; a delay line holds carrier, origin, dep_delay, arr_delay and
cancelled.  Every line gets exactly one outcome, so accepted rows, headers
and quarantined lines account for the input.  Lines are judged alone: no
step groups or orders them, so validation is a narrow map over the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clean import decimal_to_double, empty_to_null, is_decimal, is_integer
from tarmac.functions.csvline import field, with_fields
from tarmac.schema import ROUTE_COLUMNS

ACCEPTED = "accepted"
HEADER = "header"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def split_route_lines(lines: DataFrame) -> DataFrame:
    """Positional text fields of route lines; fields past the eleventh are ignored.

    ``n_fields`` counts all fields (an empty line has none); a field that is
    empty or absent is NULL.  Header lines are kept.
    """
    return (with_fields(lines.select("file_name", "line_no", "line"))
            .select("file_name", "line_no", F.size("_f").cast("int").alias("n_fields"),
                    *[empty_to_null(field("_f", i)).alias(c) for i, c in enumerate(ROUTE_COLUMNS)]))


def route_outcome(f: Column, line: Column) -> Column:
    """Outcome of one route line, tested in order.

    ``header`` when the line starts with ``fl_date``; ``short`` with fewer
    than 9 fields; ``bad_delay`` when field 6 or 7 is neither empty nor a
    decimal number; ``bad_flag`` when field 8 is neither empty nor an
    integer (``1.0`` is rejected); otherwise ``accepted``.
    """
    dep, arr, flag = field(f, 6), field(f, 7), field(f, 8)
    return (F.when(line.startswith("fl_date"), F.lit(HEADER))
            .when(F.size(f) < 9, F.lit("short"))
            .when(~(_blank(dep) | is_decimal(dep)) | ~(_blank(arr) | is_decimal(arr)),
                  F.lit("bad_delay"))
            .when(~(_blank(flag) | is_integer(flag)), F.lit("bad_flag"))
            .otherwise(F.lit(ACCEPTED)))


def delay_outcome(f: Column) -> Column:
    """Outcome of one delay line, tested in order.

    ``header`` when field 0 is ``op_unique_carrier``; ``short`` with fewer
    than 5 fields; ``incomplete`` when field 2, 3 or 4 is empty;
    ``bad_number`` when one of them is not a decimal number; otherwise
    ``accepted``.
    """
    dep, arr, flag = field(f, 2), field(f, 3), field(f, 4)
    return (F.when(field(f, 0).eqNullSafe(F.lit("op_unique_carrier")), F.lit(HEADER))
            .when(F.size(f) < 5, F.lit("short"))
            .when(_blank(dep) | _blank(arr) | _blank(flag), F.lit("incomplete"))
            .when(~is_decimal(dep) | ~is_decimal(arr) | ~is_decimal(flag), F.lit("bad_number"))
            .otherwise(F.lit(ACCEPTED)))


def judge_route_lines(lines: DataFrame) -> DataFrame:
    """Route lines with their split fields (``_f``) and ``outcome``."""
    return with_fields(lines).withColumn("outcome", route_outcome(F.col("_f"), F.col("line")))


def judge_delay_lines(lines: DataFrame) -> DataFrame:
    """Delay lines with their split fields (``_f``) and ``outcome``."""
    return with_fields(lines).withColumn("outcome", delay_outcome(F.col("_f")))


def route_row_columns(f: Column) -> list[tuple[str, Column]]:
    """Names and typed values of a route line's fields (no clamping or rounding)."""
    month = field(f, 1)
    return [("fl_date", empty_to_null(field(f, 0))),
            ("month", F.when(is_integer(month), month.try_cast("int"))),
            ("op_unique_carrier", empty_to_null(field(f, 2))),
            ("op_carrier_fl_num", empty_to_null(field(f, 3))),
            ("origin", empty_to_null(field(f, 4))),
            ("dest", empty_to_null(field(f, 5))),
            ("dep_delay", decimal_to_double(field(f, 6))),
            ("arr_delay", decimal_to_double(field(f, 7))),
            ("cancelled", F.when(is_integer(field(f, 8)), field(f, 8).try_cast("int"))),
            ("cancellation_code", empty_to_null(field(f, 9))),
            ("distance", decimal_to_double(field(f, 10)))]


def delay_row_columns(f: Column) -> list[tuple[str, Column]]:
    """Names and typed values of a delay line's fields (no clamping or rounding)."""
    return [("op_unique_carrier", empty_to_null(field(f, 0))),
            ("origin", empty_to_null(field(f, 1))),
            ("dep_delay", decimal_to_double(field(f, 2))),
            ("arr_delay", decimal_to_double(field(f, 3))),
            ("cancelled", decimal_to_double(field(f, 4)))]


def _typed(judged: DataFrame, row_columns) -> DataFrame:
    return (judged.where(F.col("outcome") == ACCEPTED)
            .select("file_name", "line_no",
                    *[value.alias(name) for name, value in row_columns(F.col("_f"))]))


def typed_route_rows(judged: DataFrame) -> DataFrame:
    """Accepted route lines as typed rows."""
    return _typed(judged, route_row_columns)


def typed_delay_rows(judged: DataFrame) -> DataFrame:
    """Accepted delay lines as typed rows."""
    return _typed(judged, delay_row_columns)


def validated_lines(judged: DataFrame, row_columns) -> DataFrame:
    """Every non-header line with its outcome, typed values and raw text.

    Accepted lines carry their typed values, rejected ones their raw line.
    Written partitioned by ``outcome``, one pass over the lines yields both
    the accepted table and the quarantine.
    """
    accepted = F.col("outcome") == ACCEPTED
    return (judged.where(F.col("outcome") != HEADER)
            .select("file_name", "line_no",
                    *[F.when(accepted, value).alias(name)
                      for name, value in row_columns(F.col("_f"))],
                    F.when(~accepted, F.col("line")).alias("line"), "outcome"))


def quarantined(judged: DataFrame) -> DataFrame:
    """Rejected non-header lines with the reason they were rejected."""
    return (judged.where(~F.col("outcome").isin(ACCEPTED, HEADER))
            .select("file_name", "line_no", "line", F.col("outcome").alias("reason")))


def outcome_counts(judged: DataFrame) -> DataFrame:
    """Lines per (file, outcome), for auditing what validation drops."""
    return (judged.groupBy("file_name", "outcome")
            .agg(F.count(F.lit(1)).alias("num_lines")))
