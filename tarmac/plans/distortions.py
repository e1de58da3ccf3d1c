"""What distorts the reports: missing delays, repeated rows, and where and when a carrier flies.

Every job aggregates the fact rows once into sums per carrier, airport and
sometimes month; means, ranks and differences are windows over those few sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clean import clamped_whole, clamped_whole_or_null, empty_to_null, safe_ratio
from tarmac.plans.segments import LATEST_SEGMENT_VERSIONS_DUCKDB, latest_segment_versions
from tarmac.sources.files import read_table

PAIR = ["origin", "op_unique_carrier"]
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _rank(mean: Column, *group: str) -> Column:
    """1 + the rows of ``group`` with a smaller mean; NULL for a NULL mean."""
    return F.when(mean.isNotNull(), F.rank().over(Window.partitionBy(*group).orderBy(mean.asc_nulls_last())))


def monthly_rank_changes(segments: DataFrame) -> DataFrame:
    """Each carrier's rank at an airport by month, and its change since the carrier's last active month there.

    Months are the stored ones; a carrier's months may have gaps.  Rows
    without an airport or month are left out.  Per carrier and airport the
    changes add up to the last rank minus the first.
    """
    months = (segments.dropna(subset=["origin", "month"]).groupBy(*PAIR, "month")
              .agg(F.count(F.lit(1)).alias("num_flights"), F.sum(clamped_whole("dep_delay")).alias("total")))
    before = Window.partitionBy(*PAIR).orderBy("month")
    return (months.withColumn("avg_dep_delay", F.col("total") / F.col("num_flights"))
            .withColumn("rank", _rank(F.col("avg_dep_delay"), "origin", "month"))
            .select(*PAIR, "month", "num_flights", "avg_dep_delay", "rank", F.lag("month").over(before).alias("previous_month"),
                    (F.col("rank") - F.lag("rank").over(before)).alias("rank_change")))


def missing_rule_comparison(segments: DataFrame) -> DataFrame:
    """Mean departure delay and rank of each carrier at an airport under three rules for missing delays.

    ``zero`` counts a missing delay as none, ``skip`` leaves it out of the
    mean, and ``drop`` leaves out every row without both delays and the
    cancelled flag.  As cancelled flights rarely have delays, ``drop`` also
    lowers the cancellation rate.
    """
    complete = F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull() & F.col("cancelled").isNotNull()
    dep = clamped_whole_or_null("dep_delay")
    sums = segments.where("origin IS NOT NULL").groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("num_flights"), F.count_if(complete).alias("complete_flights"),
        F.count("dep_delay").alias("known"), F.sum(dep).alias("total"), F.sum(F.when(complete, dep)).alias("complete_total"),
        F.sum("cancelled").alias("flags"), F.sum(F.when(complete, F.col("cancelled"))).alias("complete_flags"))
    means = sums.select(
        "*", (F.coalesce("total", F.lit(0)) / F.col("num_flights")).alias("avg_zero"), safe_ratio("total", "known").alias("avg_skip"),
        safe_ratio("complete_total", "complete_flights").alias("avg_drop"))
    return means.select(
        *PAIR, "num_flights", "complete_flights", "avg_zero", "avg_skip", "avg_drop",
        *(_rank(F.col(f"avg_{rule}"), "origin").alias(f"rank_{rule}") for rule in ("zero", "skip", "drop")),
        safe_ratio("flags", "num_flights").alias("cancellation_rate"),
        safe_ratio("complete_flags", "complete_flights").alias("cancellation_rate_drop"))


def carrier_report_restatement(segments: DataFrame) -> DataFrame:
    """The carrier report's figures as landed beside those of each segment's latest version.

    Both are summed per carrier and airport before they are brought together,
    so no fact row is joined.  A group all of whose rows were replaced has 0
    latest flights and no latest mean or rate.
    """
    def sums(rows: DataFrame, latest: bool) -> DataFrame:
        return (rows.groupBy("op_unique_carrier", "origin")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(clamped_whole("arr_delay")).alias("total"), F.sum("cancelled").alias("flags"))
                .withColumn("latest", F.lit(latest)))

    both = sums(segments, False).unionByName(sums(latest_segment_versions(segments), True))
    columns = []
    for prefix, chosen in (("", ~F.col("latest")), ("latest_", F.col("latest"))):
        n, total, flags = (F.sum(F.when(chosen, F.col(name))) for name in ("n", "total", "flags"))
        columns.append([F.coalesce(n, F.lit(0)).alias(f"{prefix}num_flights"), safe_ratio(total, n).alias(f"{prefix}avg_arr_delay"),
                        safe_ratio(flags, n).alias(f"{prefix}cancellation_rate")])
    return both.groupBy("op_unique_carrier", "origin").agg(*(column for pair in zip(*columns, strict=True) for column in pair))


def carrier_network_ranking(segments: DataFrame) -> DataFrame:
    """Carriers by how much later they depart than all flights from the same airports in the same months.

    A carrier at busy airports in bad months is compared with what was usual
    there, not with the whole network.  Codes count without outer spaces and
    in capitals.  Equal differences, to 6 decimals, share a rank.
    """
    code = {name: empty_to_null(F.trim(F.translate(name, _LOWER, _UPPER))) for name in PAIR}
    sums = (segments.withColumns(code).dropna(subset=["origin", "month"]).groupBy(*PAIR, "month")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(clamped_whole("dep_delay")).alias("total")))
    usual = Window.partitionBy("origin", "month")
    carriers = (sums.withColumn("expected", F.col("n") * (F.sum("total").over(usual) / F.sum("n").over(usual)))
                .groupBy("op_unique_carrier").agg(
                    F.sum("n").alias("num_flights"), (F.sum("total") / F.sum("n")).alias("avg_dep_delay"),
                    (F.sum("expected") / F.sum("n")).alias("expected_dep_delay")))
    return (carriers.withColumn("dep_delay_diff", F.col("avg_dep_delay") - F.col("expected_dep_delay"))
            .withColumn("rank", F.rank().over(Window.orderBy(F.round("dep_delay_diff", 6)))))


def airport_monthly_disruption(segments: DataFrame, top: int = 3) -> DataFrame:
    """Per airport and stored month: departures by length of delay, cancellations and their commonest reasons.

    Delays are short below 15 minutes, medium up to 60 and long above; a
    missing one is none of them.  Reasons on flights that were not cancelled
    are ignored; equally common ones come in alphabetical order.
    """
    dep, cancelled = clamped_whole_or_null("dep_delay"), F.col("cancelled") == 1
    counts = segments.groupBy("origin", "month", F.when(cancelled, F.col("cancellation_code")).alias("code")).agg(
        F.count(F.lit(1)).alias("num_flights"), F.count_if(dep < 15).alias("short_delays"),
        F.count_if(dep.between(15, 60)).alias("medium_delays"), F.count_if(dep > 60).alias("long_delays"),
        F.count_if(cancelled).alias("cancelled_flights"))
    codes = F.array_sort(F.collect_list(F.when(F.col("code").isNotNull(), F.struct((-F.col("num_flights")).alias("order"), "code"))))
    sums = ("num_flights", "short_delays", "medium_delays", "long_delays", "cancelled_flights")
    return counts.groupBy("origin", "month").agg(
        *(F.sum(name).alias(name) for name in sums),
        F.transform(F.slice(codes, 1, top), lambda found: found["code"]).alias("top_cancellation_codes"))


def airport_delay_periods(segments: DataFrame) -> DataFrame:
    """Runs of consecutive days on which an airport's mean departure delay was more than twice its usual one.

    A day without departures ends a run; a new month does not.  The sums per
    day are compared as exact decimals, so a day at exactly twice the usual
    mean is never counted.
    """
    days = segments.dropna(subset=["origin", "fl_date"]).groupBy("origin", "fl_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(clamped_whole("dep_delay")).alias("total"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("flags"))
    airport, exact = Window.partitionBy("origin"), "decimal(19,0)"
    late = (F.col("total").cast(exact) * F.sum("n").over(airport).cast(exact)
            > 2 * F.sum("total").over(airport).cast(exact) * F.col("n").cast(exact))
    run = F.date_sub("fl_date", F.row_number().over(airport.orderBy("fl_date")))
    return (days.withColumn("late", late).where("late").withColumn("run", run).groupBy("origin", "run").agg(
        F.min("fl_date").alias("start_date"), F.max("fl_date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("num_days"),
        F.sum("n").alias("num_flights"), (F.sum("total") / F.sum("n")).alias("avg_dep_delay"),
        F.sum("flags").alias("cancelled_flights")).drop("run"))


# ---------------------------------------------------------------- jobs

def run_monthly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How carriers move in the ranking of each airport from month to month."""
    return monthly_rank_changes(read_table(spark, data_dir, "flight_segments"))


def run_missing_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What three rules for missing delays do to means and ranks."""
    return missing_rule_comparison(read_table(spark, data_dir, "flight_segments"))


def run_carrier_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated and re-sent segments do to the carrier report."""
    return carrier_report_restatement(read_table(spark, data_dir, "flight_segments"))


def run_carrier_network_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked over the whole network against what was usual where and when they flew."""
    return carrier_network_ranking(read_table(spark, data_dir, "flight_segments"))


def run_airport_monthly_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays and cancellations per airport and month."""
    return airport_monthly_disruption(read_table(spark, data_dir, "flight_segments"))


def run_airport_delay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of unusually late days per airport."""
    return airport_delay_periods(read_table(spark, data_dir, "flight_segments"))


# ------------------------------------------------------- DuckDB oracles

_DEP = "CASE WHEN dep_delay >= 1 THEN CAST(floor(dep_delay) AS BIGINT) ELSE 0 END"
_KNOWN_DEP = f"CASE WHEN dep_delay IS NOT NULL THEN {_DEP} END"
MONTHLY_RANK_CHANGES_DUCKDB = f"""
WITH months AS (
  SELECT origin, op_unique_carrier, month, COUNT(*) AS num_flights, AVG({_DEP}) AS avg_dep_delay
  FROM flight_segments WHERE origin IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(1 + (SELECT COUNT(*) FROM months o WHERE o.origin = m.origin AND o.month = m.month
                      AND o.avg_dep_delay < m.avg_dep_delay) AS INTEGER) AS rank FROM months m)
SELECT m.*, p.month AS previous_month, m.rank - p.rank AS rank_change FROM ranked m LEFT JOIN ranked p
ON p.origin = m.origin AND p.op_unique_carrier IS NOT DISTINCT FROM m.op_unique_carrier AND p.month = (
  SELECT MAX(o.month) FROM months o WHERE o.origin = m.origin AND o.op_unique_carrier IS NOT DISTINCT FROM m.op_unique_carrier
  AND o.month < m.month)"""
MISSING_RULE_COMPARISON_DUCKDB = f"""
WITH means AS (
  SELECT origin, op_unique_carrier, COUNT(*) AS num_flights, COUNT(*) FILTER (complete) AS complete_flights,
         AVG(coalesce(dep, 0)) AS avg_zero, AVG(dep) AS avg_skip, AVG(dep) FILTER (complete) AS avg_drop,
         CAST(SUM(cancelled) AS DOUBLE) / COUNT(*) AS cancellation_rate, AVG(cancelled) FILTER (complete) AS cancellation_rate_drop
  FROM (SELECT *, {_KNOWN_DEP} AS dep, dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL AS complete
        FROM flight_segments WHERE origin IS NOT NULL) GROUP BY origin, op_unique_carrier)
SELECT origin, op_unique_carrier, num_flights, complete_flights, avg_zero, avg_skip, avg_drop,
       {', '.join(f'''CASE WHEN avg_{rule} IS NOT NULL THEN CAST(1 + (SELECT COUNT(*) FROM means o WHERE o.origin = m.origin
       AND o.avg_{rule} < m.avg_{rule}) AS INTEGER) END AS rank_{rule}''' for rule in ('zero', 'skip', 'drop'))},
       cancellation_rate, cancellation_rate_drop FROM means m"""
_ARR = "CASE WHEN arr_delay >= 1 THEN CAST(floor(arr_delay) AS BIGINT) ELSE 0 END"
_FIGURES = f"COUNT(*) AS n, AVG({_ARR}) AS delay, CAST(SUM(cancelled) AS DOUBLE) / COUNT(*) AS rate"
CARRIER_REPORT_RESTATEMENT_DUCKDB = f"""
SELECT a.op_unique_carrier, a.origin, a.n AS num_flights, coalesce(b.n, 0) AS latest_num_flights, a.delay AS avg_arr_delay,
       b.delay AS latest_avg_arr_delay, a.rate AS cancellation_rate, b.rate AS latest_cancellation_rate
FROM (SELECT op_unique_carrier, origin, {_FIGURES} FROM flight_segments GROUP BY ALL) a
LEFT JOIN (SELECT op_unique_carrier, origin, {_FIGURES} FROM ({LATEST_SEGMENT_VERSIONS_DUCKDB}) GROUP BY ALL) b
ON a.op_unique_carrier IS NOT DISTINCT FROM b.op_unique_carrier AND a.origin IS NOT DISTINCT FROM b.origin"""
CARRIER_NETWORK_RANKING_DUCKDB = f"""
WITH cleaned AS (
  SELECT nullif(trim(translate(op_unique_carrier, '{_LOWER}', '{_UPPER}'), ' '), '') AS op_unique_carrier,
         nullif(trim(translate(origin, '{_LOWER}', '{_UPPER}'), ' '), '') AS origin, month, {_DEP} AS dep FROM flight_segments),
compared AS (SELECT *, AVG(dep) OVER (PARTITION BY origin, month) AS expected FROM cleaned WHERE origin IS NOT NULL AND month IS NOT NULL)
SELECT op_unique_carrier, COUNT(*) AS num_flights, AVG(dep) AS avg_dep_delay, AVG(expected) AS expected_dep_delay,
       AVG(dep) - AVG(expected) AS dep_delay_diff,
       CAST(rank() OVER (ORDER BY round(AVG(dep) - AVG(expected), 6)) AS INTEGER) AS rank
FROM compared GROUP BY op_unique_carrier"""
AIRPORT_MONTHLY_DISRUPTION_DUCKDB = f"""
WITH codes AS (
  SELECT origin, month, cancellation_code AS code, row_number() OVER (PARTITION BY origin, month ORDER BY COUNT(*) DESC, code) AS place
  FROM flight_segments WHERE cancelled = 1 AND cancellation_code IS NOT NULL GROUP BY origin, month, code)
SELECT origin, month, COUNT(*) AS num_flights, COUNT(*) FILTER (dep < 15) AS short_delays,
       COUNT(*) FILTER (dep >= 15 AND dep <= 60) AS medium_delays, COUNT(*) FILTER (dep > 60) AS long_delays,
       COUNT(*) FILTER (cancelled = 1) AS cancelled_flights,
       coalesce((SELECT list(code ORDER BY place) FROM codes c WHERE place <= 3 AND c.origin IS NOT DISTINCT FROM s.origin
                 AND c.month IS NOT DISTINCT FROM s.month), []) AS top_cancellation_codes
FROM (SELECT *, {_KNOWN_DEP} AS dep FROM flight_segments) s GROUP BY origin, month"""
AIRPORT_DELAY_PERIODS_DUCKDB = f"""
WITH days AS (
  SELECT origin, fl_date, COUNT(*) AS n, SUM({_DEP}) AS total, SUM(coalesce(cancelled, 0)) AS flags
  FROM flight_segments WHERE origin IS NOT NULL AND fl_date IS NOT NULL GROUP BY origin, fl_date),
late AS (
  SELECT d.* FROM days d JOIN (SELECT origin, SUM(n) AS n, SUM(total) AS total FROM days GROUP BY origin) a USING (origin)
  WHERE d.total * a.n > 2 * a.total * d.n),
starts AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM late y WHERE y.origin = late.origin AND y.fl_date = late.fl_date - 1) AS starts FROM late),
runs AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY origin ORDER BY fl_date) AS run FROM starts)
SELECT origin, MIN(fl_date) AS start_date, MAX(fl_date) AS end_date, CAST(COUNT(*) AS INTEGER) AS num_days,
       CAST(SUM(n) AS BIGINT) AS num_flights, CAST(SUM(total) AS DOUBLE) / SUM(n) AS avg_dep_delay,
       CAST(SUM(flags) AS BIGINT) AS cancelled_flights FROM runs GROUP BY origin, run"""
