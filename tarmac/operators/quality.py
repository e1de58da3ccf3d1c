"""Data-quality operators: shape, NULL and distinct profiles, duplicate keys.

NULL profiles are one aggregation over the table with one NULL count per
column; the per-column results are turned into rows with ``inline`` on the
single aggregated row.  Exact distinct counts group each column separately
(see :func:`column_profile`).
Duplicate-key operators aggregate key counts first (partial aggregation
absorbs hot keys) and join the counts back only when rows must be listed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clean import round_half_even, safe_ratio


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``num_rows`` (repeats counted) and ``num_columns``."""
    return df.agg(F.count(F.lit(1)).alias("num_rows"),
                  F.lit(len(df.columns)).cast("int").alias("num_columns"))


def _profile(df: DataFrame, is_missing: Callable[[Column], Column],
             distinct: Callable[[Column], Column] | None) -> DataFrame:
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(is_missing(F.col(c))).alias(f"_null{i}"))
        if distinct is not None:
            aggs.append(distinct(F.col(c)).alias(f"_uniq{i}"))
    fields = []
    for i, c in enumerate(columns):
        parts = [F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("null_count")]
        if distinct is not None:
            parts.append(F.col(f"_uniq{i}").cast("bigint").alias("unique_values"))
        fields.append(F.struct(*parts))
    return df.agg(*aggs).select("_n", F.inline(F.array(*fields)))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and unrounded percentage of every column, in one pass."""
    prof = _profile(df, lambda c: c.isNull(), None)
    return prof.select("column_name", "null_count",
                       (F.lit(100.0) * safe_ratio(F.col("null_count"), F.col("_n"))).alias("null_pct"))


def _column_counts(df: DataFrame, name: str, missing: Callable[[Column], Column]) -> DataFrame:
    """One row for one column: rows, missing values and exact distinct values.

    The column alone is grouped by value (a scan of that column only, with
    map-side combining), then the groups are counted.  Grouping normalises
    numbers, so values compare by value; text compares by code point.
    """
    c = F.col(name)
    value = F.when(~missing(c), c)
    groups = df.groupBy(value.alias("v")).agg(F.count(F.lit(1)).alias("rows"))
    return groups.agg(
        F.lit(name).alias("column_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("_n"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("null_count"),
        F.count("v").cast("bigint").alias("unique_values"),
    )


def column_profile(df: DataFrame, approximate: bool = False, rsd: float = 0.02,
                   is_missing: Callable[[Column], Column] | None = None) -> DataFrame:
    """NULL and distinct statistics per column, emptiest columns first.

    ``unique_values`` counts distinct non-missing values and ``unique_pct``
    relates it to all rows, not only the non-missing ones.  Percentages are
    rounded to 2 places, halves to even.  ``is_missing`` widens what counts
    as missing (for text tables with missing-value tokens).

    Exact counts group each column by value on its own and union the
    per-column results: every column is read once and only its distinct
    values are shuffled, instead of expanding each row once per column.
    ``approximate`` replaces them by HyperLogLog++ sketches with relative
    standard deviation ``rsd``, computed in a single pass with one small
    sketch per column and task.
    """
    missing = is_missing or (lambda c: c.isNull())
    if approximate:
        prof = _profile(df, missing,
                        lambda c: F.approx_count_distinct(F.when(~missing(c), c), rsd))
    else:
        parts = [_column_counts(df, c, missing) for c in df.columns]
        prof = reduce(lambda a, b: a.unionByName(b), parts)
    null_pct = round_half_even(F.lit(100.0) * safe_ratio(F.col("null_count"), F.col("_n")), 2)
    unique_pct = round_half_even(F.lit(100.0) * safe_ratio(F.col("unique_values"), F.col("_n")), 2)
    return (prof.select("column_name", "null_count", null_pct.alias("null_pct"),
                        "unique_values", unique_pct.alias("unique_pct"))
            .orderBy(F.col("null_pct").desc(), F.col("column_name").asc()))


def key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows per key value; NULL parts of a key compare equal."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("key_rows"))


def duplicate_row_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows whose key value occurs at least twice, every such row counted.

    Nothing is removed; the first occurrence counts too, and NULL key parts
    compare equal.
    """
    return (key_counts(df, key).where(F.col("key_rows") > 1)
            .agg(F.coalesce(F.sum("key_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows")))


def duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row whose key repeats, unchanged, with the size of its key group.

    The repeated keys are found by aggregation and joined back with NULL-safe
    equality to the key counts: one row per repeated key, so a key holding a
    third of the rows adds one entry, not a third of the table.  Adaptive
    execution joins by hash where the counts of every partition are measured
    to be small, otherwise by sorting, which can spill, and splits a
    partition that a hot key makes large.  Spark broadcasts the counts only
    while they are below its size limit.
    """
    repeated = key_counts(df, key).where(F.col("key_rows") > 1)
    renamed = repeated.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)], "key_rows")
    condition = reduce(lambda a, b: a & b,
                       [df[k].eqNullSafe(renamed[f"_k{i}"]) for i, k in enumerate(key)])
    return df.join(renamed, condition, "inner").select(*df.columns, "key_rows")


def multi_row_keys(df: DataFrame, key: Sequence[str], part: Sequence[str]) -> DataFrame:
    """Keys on two or more rows, with their row count and distinct ``part`` values.

    Counted in two aggregation steps (key and part, then key) instead of a
    distinct aggregate, so each step is combined map-side and a hot key never
    gathers its rows in one task.  NULL parts count as one value.
    """
    per_part = df.groupBy(*key, *part).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_part.groupBy(*key)
            .agg(F.sum("_rows").cast("bigint").alias("num_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("num_segments"))
            .where(F.col("num_rows") >= 2))


def value_counts(df: DataFrame, column: str, count_name: str = "num_rows") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first, ties by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(column).asc()))
