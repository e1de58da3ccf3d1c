"""Grouped delay statistics.

Every aggregate here is algebraic (count, sum, min, max), so Spark computes
a partial aggregate in each map task and shuffles one row per group and
task; the month set is collected only from the aggregated state.  A
carrier or airport that holds a third of all rows therefore costs no more
shuffle than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clean import safe_ratio


def delay_state(rows: DataFrame, keys: Sequence[str], delay: Column,
                flag: Column | str = "cancelled", month: Column | str = "month") -> DataFrame:
    """Sums per key and stored month: the mergeable state of a delay report.

    Counts, sums, minima and maxima merge across months (and across stream
    batches), so the report is a roll-up of this state.  Grouping by month
    first keeps the months in a code-generated hash aggregation; the set of
    months is collected afterwards from the small state.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    month = F.col(month) if isinstance(month, str) else month
    return rows.groupBy(*keys, month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(delay).alias("d_min"), F.max(delay).alias("d_max"),
        F.sum(delay).alias("d_sum"), F.count(delay).alias("d_count"),
        F.sum(flag).alias("c_sum"))


def report_from_state(state: DataFrame, keys: Sequence[str], delay_type: str = "int",
                      months: bool = True) -> DataFrame:
    """Roll a :func:`delay_state` table up to one report row per key."""
    aggs = [
        F.sum("n").cast("bigint").alias("num_flights"),
        F.min("d_min").try_cast(delay_type).alias("min_arr_delay"),
        F.max("d_max").try_cast(delay_type).alias("max_arr_delay"),
        safe_ratio(F.sum("d_sum"), F.sum("d_count")).cast("double").alias("avg_arr_delay"),
        safe_ratio(F.sum("c_sum"), F.sum("n")).cast("double").alias("cancellation_rate"),
    ]
    if months:
        aggs.append(F.array_sort(F.collect_set("month")).alias("months_active"))
    return state.groupBy(*keys).agg(*aggs)


def delay_report(rows: DataFrame, keys: Sequence[str], delay: Column,
                 flag: Column | str = "cancelled", month: Column | str | None = "month",
                 delay_type: str = "int") -> DataFrame:
    """Flights, delay range and mean, cancellation rate and active months per key.

    ``delay`` is the per-row delay after cleaning (for example clamped to
    whole non-negative minutes).  A NULL delay is skipped by min, max and
    mean; ``num_flights`` counts every row.  ``cancellation_rate`` is the sum
    of the flag over all rows of the group, so a NULL flag adds nothing to
    the numerator but still counts in the denominator, and the rate is NULL
    when every flag of the group is NULL.  ``months_active`` lists the
    distinct non-NULL months in ascending order (empty when there are none);
    pass ``month=None`` to leave it out.

    With months the fact rows are aggregated per key and month first (see
    :func:`delay_state`) and rolled up; the roll-up's shuffle carries one row
    per key, month and task.
    """
    if month is not None:
        return report_from_state(delay_state(rows, keys, delay, flag, month), keys, delay_type)
    flag = F.col(flag) if isinstance(flag, str) else flag
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.min(delay).try_cast(delay_type).alias("min_arr_delay"),
        F.max(delay).try_cast(delay_type).alias("max_arr_delay"),
        F.avg(delay).alias("avg_arr_delay"),
        safe_ratio(F.sum(flag), F.count(F.lit(1))).cast("double").alias("cancellation_rate"),
    )


def carrier_airport_sums(rows: DataFrame, dep: Column, arr: Column, flag: Column,
                         origin: str = "origin",
                         carrier: str = "op_unique_carrier") -> DataFrame:
    """One pass of sums and counts per (origin, carrier).

    Both the carrier means and the airport means are derived from these
    sums, so the fact rows are scanned and shuffled once; the airport level
    is a window over the small aggregated result.
    """
    return rows.groupBy(origin, carrier).agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.sum(dep).alias("dep_sum"),
        F.count(dep).alias("dep_count"),
        F.sum(arr).alias("arr_sum"),
        F.count(arr).alias("arr_count"),
        F.sum(flag).alias("flag_sum"),
    )
