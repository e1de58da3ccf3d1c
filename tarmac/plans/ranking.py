"""Airport rankings: each carrier against its departure airport's mean delay.

The canonical ranking leaves out rows without a departure airport, counts
delays in whole minutes with early or missing as zero, and ranks carriers by
mean departure delay (equal means share a rank).  Variants skip missing
delays instead, keep only complete rows with gapless positions and rounded
figures, or run through Spark SQL.

Plan shape: one scan, one partial+final aggregation on (origin, carrier),
then a window over the aggregated pairs.  The only shuffle of fact rows is
the aggregation's, after map-side combining.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clean import clamped_whole, clamped_whole_or_null
from tarmac.operators.aggregate import carrier_airport_sums
from tarmac.operators.rank import rank_against_airport
from tarmac.operators.resize import replicate_rows
from tarmac.session import job_dir
from tarmac.sources.files import read_table, write_fresh_table

_SQL_DIR = Path(__file__).with_name("sql")


def airport_ranking(segments: DataFrame) -> DataFrame:
    """Carrier means, airport mean, difference and shared rank per airport."""
    rows = segments.where(F.col("origin").isNotNull())
    sums = carrier_airport_sums(rows, clamped_whole("dep_delay"), clamped_whole("arr_delay"),
                                F.col("cancelled"))
    return rank_against_airport(sums)


def airport_ranking_skip_missing(segments: DataFrame) -> DataFrame:
    """Ranking where missing delays are left out of the means.

    A carrier whose delays are all missing has a NULL mean and ranks after
    every carrier with a mean; the airport mean uses only known delays.
    """
    rows = segments.where(F.col("origin").isNotNull())
    sums = carrier_airport_sums(rows, clamped_whole_or_null("dep_delay"),
                                clamped_whole_or_null("arr_delay"), F.col("cancelled"))
    return rank_against_airport(sums)


def airport_ranking_positions(segments: DataFrame) -> DataFrame:
    """Complete-rows ranking of landed segments: gapless positions, rounded figures.

    Rows missing a delay or the cancelled flag are dropped; NULL airports and
    carriers stay as groups of their own.  Positions follow the unrounded
    mean, ties by carrier (NULL first).
    """
    rows = segments.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()
                          & F.col("cancelled").isNotNull())
    sums = carrier_airport_sums(rows, clamped_whole("dep_delay"), clamped_whole("arr_delay"),
                                F.col("cancelled"))
    return rank_against_airport(sums, ties="row_number", keep_airport_mean=False,
                                rounded=True, carrier_alias="carrier")


def airport_delay_means(segments: DataFrame) -> DataFrame:
    """Flights and mean departure delay per airport: the carriers' baseline."""
    return (segments.where(F.col("origin").isNotNull())
            .groupBy("origin")
            .agg(F.count(F.lit(1)).alias("num_flights"),
                 F.avg(clamped_whole("dep_delay")).alias("airport_avg_dep_delay")))


def airport_ranking_sql(spark: SparkSession, segments: DataFrame,
                        view: str | None = None) -> DataFrame:
    """The ranking as one Spark SQL statement over a named view of cleaned rows."""
    cleaned = segments.where(F.col("origin").isNotNull()).select(
        "origin", "op_unique_carrier", "cancelled",
        clamped_whole("dep_delay").alias("dep_delay"),
        clamped_whole("arr_delay").alias("arr_delay"))
    view = view or f"cleaned_departures_{uuid.uuid4().hex[:12]}"
    cleaned.createOrReplaceTempView(view)
    statement = (_SQL_DIR / "airport_ranking.sql").read_text().format(view=view)
    return spark.sql(statement)


# ---------------------------------------------------------------- jobs

def run_airport_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranking and write it as a table; return the written table."""
    ranking = airport_ranking(read_table(spark, data_dir, "flight_segments"))
    path = write_fresh_table(ranking, job_dir(spark, "airport_ranking"))
    return spark.read.parquet(path)


def run_airport_ranking_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport ranking computed by one Spark SQL statement over a view of cleaned rows."""
    return airport_ranking_sql(spark, read_table(spark, data_dir, "flight_segments"))


def run_airport_ranking_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport ranking with missing delays left out of the means."""
    return airport_ranking_skip_missing(read_table(spark, data_dir, "flight_segments"))


def run_airport_ranking_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-rows ranking of landed segments with gapless positions, rounded."""
    return airport_ranking_positions(read_table(spark, data_dir, "flight_segments"))


def run_airport_delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean departure delay per departure airport."""
    return airport_delay_means(read_table(spark, data_dir, "flight_segments"))


def run_airport_ranking_quadruple(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking over a fourfold copy built from one read of the segments."""
    return airport_ranking(replicate_rows(read_table(spark, data_dir, "flight_segments"), 4))


# ------------------------------------------------------- DuckDB oracles
# Each figure is written as its definition says: a carrier's rank is one more
# than the number of carriers at its airport with a smaller mean delay.

WHOLE_MINUTES = "CASE WHEN {0} >= 1 THEN CAST(floor({0}) AS BIGINT) ELSE 0 END"
OBSERVED_MINUTES = "CASE WHEN {0} IS NOT NULL THEN " + WHOLE_MINUTES + " END"


def carrier_sums_duckdb(rows: str, minutes: str = WHOLE_MINUTES) -> str:
    """Sums and counts per airport and carrier, and the carrier's mean departure delay."""
    return f"""
SELECT origin, op_unique_carrier, COUNT(*) AS flights, SUM(cancelled) AS cancelled,
       SUM({minutes.format("dep_delay")}) AS dep, COUNT({minutes.format("dep_delay")}) AS dep_flights,
       SUM({minutes.format("arr_delay")}) AS arr, COUNT({minutes.format("arr_delay")}) AS arr_flights,
       CAST(dep AS DOUBLE) / nullif(dep_flights, 0) AS mean_dep
FROM {rows} GROUP BY origin, op_unique_carrier"""


AIRPORT_MEAN_DUCKDB = """(SELECT CAST(SUM(o.dep) AS DOUBLE) / nullif(SUM(o.dep_flights), 0) FROM sums o
        WHERE o.origin IS NOT DISTINCT FROM sums.origin)"""
SMALLER_MEANS_DUCKDB = """(SELECT COUNT(*) FROM sums o WHERE o.origin IS NOT DISTINCT FROM sums.origin
        AND (o.mean_dep < sums.mean_dep OR o.mean_dep IS NOT NULL AND sums.mean_dep IS NULL))"""


def ranking_duckdb(sums: str, factor: int = 1, keep_airport_mean: bool = True) -> str:
    """The airport ranking over the rows of ``carrier_sums_duckdb``."""
    return f"""
WITH sums AS ({sums})
SELECT origin, op_unique_carrier, {factor} * flights AS num_flights, mean_dep AS avg_dep_delay,
       CAST(arr AS DOUBLE) / nullif(arr_flights, 0) AS avg_arr_delay,
       CAST(cancelled AS DOUBLE) / flights AS cancellation_rate,
       {AIRPORT_MEAN_DUCKDB + " AS airport_avg_dep_delay," if keep_airport_mean else ""}
       mean_dep - {AIRPORT_MEAN_DUCKDB} AS dep_delay_diff,
       1 + {SMALLER_MEANS_DUCKDB} AS rank
FROM sums"""


def half_even_duckdb(number: str, count: str, places: int) -> str:
    """``number / count`` rounded in whole numbers, so that exact halves go to the even neighbour."""
    scaled, count = f"(abs(CAST({number} AS HUGEINT)) * {10 ** places})", f"CAST({count} AS HUGEINT)"
    whole, rest = f"({scaled} // {count})", f"(2 * ({scaled} % {count}))"
    return (f"(sign({number}) * ({whole} + CASE WHEN {rest} > {count} OR {rest} = {count} AND {whole} % 2 = 1 "
            f"THEN 1 ELSE 0 END) / {10.0 ** places} + 0.0)")


def rounded_duckdb(sums: str, unit: int = 1) -> str:
    """The ranking in rounded figures, with shared ranks and gapless positions.

    Delays and flags in ``sums`` count in whole ``unit``-ths.  Positions put
    equal means in carrier order, NULL first.
    """
    return f"""
WITH sums AS ({sums}),
airports AS (SELECT *, (SELECT SUM(o.dep) FROM sums o WHERE o.origin IS NOT DISTINCT FROM sums.origin) AS all_dep,
                    (SELECT SUM(o.flights) FROM sums o WHERE o.origin IS NOT DISTINCT FROM sums.origin) AS all_flights,
                    1 + {SMALLER_MEANS_DUCKDB} AS rank,
                    (SELECT COUNT(*) FROM sums o
                     WHERE o.origin IS NOT DISTINCT FROM sums.origin AND o.mean_dep = sums.mean_dep
                     AND coalesce(o.op_unique_carrier < sums.op_unique_carrier, o.op_unique_carrier IS NULL
                                  AND sums.op_unique_carrier IS NOT NULL)) AS tied_before FROM sums)
SELECT origin, op_unique_carrier, flights AS num_flights,
       {half_even_duckdb("dep", f"{unit} * flights", 2)} AS avg_dep_delay,
       {half_even_duckdb("arr", f"{unit} * flights", 2)} AS avg_arr_delay,
       {half_even_duckdb("cancelled", f"{unit} * flights", 4)} AS cancellation_rate,
       {half_even_duckdb("all_dep", f"{unit} * all_flights", 2)} AS airport_avg_dep_delay,
       {half_even_duckdb("(dep * all_flights - all_dep * flights)", f"({unit} * flights * all_flights)", 2)}
         AS dep_delay_diff, rank, rank + tied_before AS position
FROM airports"""


def positions_duckdb(sums: str, unit: int = 1) -> str:
    """Rounded figures with gapless positions as rank."""
    return f"""SELECT origin, op_unique_carrier, num_flights, avg_dep_delay, avg_arr_delay, cancellation_rate,
       dep_delay_diff, position AS rank FROM ({rounded_duckdb(sums, unit)})"""


_KNOWN_ORIGIN = "flight_segments WHERE origin IS NOT NULL"
AIRPORT_RANKING_DUCKDB = ranking_duckdb(carrier_sums_duckdb(_KNOWN_ORIGIN))
AIRPORT_RANKING_SQL_DUCKDB = ranking_duckdb(carrier_sums_duckdb(_KNOWN_ORIGIN), keep_airport_mean=False)
AIRPORT_RANKING_QUADRUPLE_DUCKDB = ranking_duckdb(carrier_sums_duckdb(_KNOWN_ORIGIN), factor=4)
AIRPORT_RANKING_SKIP_MISSING_DUCKDB = ranking_duckdb(carrier_sums_duckdb(_KNOWN_ORIGIN, OBSERVED_MINUTES))
AIRPORT_RANKING_ROUNDED_DUCKDB = rounded_duckdb(carrier_sums_duckdb(_KNOWN_ORIGIN))
AIRPORT_RANKING_POSITIONS_DUCKDB = positions_duckdb(carrier_sums_duckdb(
    "flight_segments WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL"))

AIRPORT_DELAY_MEANS_DUCKDB = """
SELECT origin, CAST(COUNT(*) AS BIGINT) AS num_flights,
       AVG(CASE WHEN dep_delay >= 1 THEN CAST(floor(dep_delay) AS BIGINT) ELSE 0 END)
         AS airport_avg_dep_delay
FROM flight_segments WHERE origin IS NOT NULL GROUP BY origin
"""
