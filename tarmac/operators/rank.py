"""Ranking carriers against their airport's mean delay.

The input is the per-(origin, carrier) sums of
:func:`tarmac.operators.aggregate.carrier_airport_sums`: a table whose size
is bounded by the number of airport and carrier pairs, not by the number of
flights.  The airport mean is a window sum of those sums, which is the mean
over all the airport's flights (a busy carrier weighs more), not a mean of
carrier means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.functions.clean import round_half_even, safe_ratio


def rank_against_airport(sums: DataFrame, origin: str = "origin",
                         carrier: str = "op_unique_carrier", ties: str = "rank",
                         keep_airport_mean: bool = True, rounded: bool = False,
                         carrier_alias: str | None = None, wide: bool = False) -> DataFrame:
    """Means, difference from the airport mean and position within the airport.

    ``ties='rank'`` gives equal means the same rank (1, 1, 3); a NULL mean
    ranks after every number and NULL means tie.  ``ties='row_number'`` gives
    gapless positions 1..n, ties broken by carrier ascending with NULL first.
    Ranking uses the unrounded means, computed as one division of exact sums
    so that equal means compare equal whatever the partitioning.  With
    ``rounded``, delays and the difference are rounded to 2 places and the
    rate to 4, halves to even, after ranking.

    With ``wide``, a sum is NULL where its exact type cannot hold it, and
    ``dep_wide``, ``arr_wide`` and ``flag_wide`` hold every sum as a double,
    which then takes its place.
    """
    per_airport = Window.partitionBy(origin)

    def ratio(name: str, count: str, over: WindowSpec | None = None) -> tuple[Column, Column]:
        """A mean by its exact sum, and the same as a double."""
        total, wider, n = F.col(f"{name}_sum"), F.col(f"{name}_wide") if wide else None, F.col(count)
        if over is not None:
            # A carrier without an exact sum leaves its airport without one.
            complete = F.count(total).over(over) == F.count(F.lit(1)).over(over) if wide else F.lit(True)
            total = F.when(complete, F.try_sum(total).over(over))
            wider, n = F.sum(wider).over(over) if wide else None, F.sum(n).over(over)
        exact = safe_ratio(total, n)
        return exact, F.coalesce(exact.cast("double"), safe_ratio(wider, n)) if wide else exact.cast("double")

    avg_dep, airport_avg = ratio("dep", "dep_count"), ratio("dep", "dep_count", per_airport)
    ranked = sums.select(
        origin, carrier, "num_flights",
        avg_dep[0].alias("_avg_dep"), avg_dep[1].alias("_avg_dep_double"),
        ratio("arr", "arr_count")[1].alias("avg_arr_delay"),
        ratio("flag", "num_flights")[1].alias("cancellation_rate"),
        airport_avg[0].alias("_airport_avg"), airport_avg[1].alias("_airport_avg_double"),
    )
    # An exact mean is never greater than another whose double is smaller, so the doubles decide first.
    means = [F.col("_avg_dep_double").asc_nulls_last(), F.col("_avg_dep").asc_nulls_last()]
    if ties == "rank":
        order = Window.partitionBy(origin).orderBy(*means)
        position = F.rank().over(order)
    elif ties == "row_number":
        order = Window.partitionBy(origin).orderBy(*means, F.col(carrier).asc_nulls_first())
        position = F.row_number().over(order)
    else:
        raise ValueError(f"unknown ties rule: {ties!r}")
    ranked = ranked.select(
        "*",
        F.coalesce(F.try_subtract("_avg_dep", "_airport_avg").cast("double"),
                   F.col("_avg_dep_double") - F.col("_airport_avg_double")).alias("dep_delay_diff"),
        position.alias("rank"),
    )
    avg_dep_out, airport_out = F.col("_avg_dep_double"), F.col("_airport_avg_double")
    diff_out, arr_out, rate_out = F.col("dep_delay_diff"), F.col("avg_arr_delay"), F.col("cancellation_rate")
    if rounded:
        avg_dep_out = round_half_even(avg_dep_out, 2)
        arr_out = round_half_even(arr_out, 2)
        # Subtracting doubles leaves an error far below the 12th place, which must not decide exact halves.
        diff_out = round_half_even(F.bround(diff_out, 12), 2)
        rate_out = round_half_even(rate_out, 4)
        airport_out = round_half_even(airport_out, 2)
    columns = [
        F.col(origin).alias("origin"),
        F.col(carrier).alias(carrier_alias or carrier),
        "num_flights",
        avg_dep_out.alias("avg_dep_delay"),
        arr_out.alias("avg_arr_delay"),
        rate_out.alias("cancellation_rate"),
    ]
    if keep_airport_mean:
        columns.append(airport_out.alias("airport_avg_dep_delay"))
    columns += [diff_out.alias("dep_delay_diff"), F.col("rank")]
    return ranked.select(*columns)


def join_group_baseline(detail: DataFrame, baseline: DataFrame, key: str | list[str]) -> DataFrame:
    """Attach each group's baseline to its detail rows (many-to-one inner join).

    Rows whose key is NULL find no baseline and drop out, as in any equi-join.
    Spark chooses the join strategy from the sizes it measures; a baseline
    with one row per airport is small and is broadcast by adaptive execution
    only once its actual size is known.
    """
    return detail.join(baseline, on=key, how="inner")
