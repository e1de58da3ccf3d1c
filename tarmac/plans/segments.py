"""Landed segments put in order before they are reported.

Monthly files repeat rows and send some segments again with other delays.
The jobs here keep the latest version of each segment, build one clean table
for all reports, and rejoin the two segments of a flight with a stop.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clean import empty_to_null, strip_decimals
from tarmac.operators.versions import even_tasks, latest_versions
from tarmac.schema import LANDED_COLUMNS, SEGMENT_KEY
from tarmac.session import job_dir
from tarmac.sources.files import read_table

#: What makes one version of a segment newer than another.
NEWEST = ["loaded_at", "source_file"]
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def latest_segment_versions(segments: DataFrame) -> DataFrame:
    """One row per segment key, from the latest loaded file; nothing is filled in from earlier versions."""
    return latest_versions(segments, SEGMENT_KEY, NEWEST)


def stopover_flights(segments: DataFrame) -> DataFrame:
    """One row per flight of two segments that meet at a stop, with the delays before and after it.

    Flight numbers compare without their decimal part, and of repeated
    segments the latest counts.  Flights with one segment, with three or more,
    or back to where they began give no row; neither do segments without a
    date, carrier, number or city.

    Of two rows the smaller and the greater are both, so a flight is put
    together by one aggregation, without joining the table to itself.  The
    latest segments are already dealt by flight, so they stay where they are.
    """
    flight = ["fl_date", "op_unique_carrier", "flight_number"]
    key = [*flight, "origin_city_name", "dest_city_name"]
    legs = latest_versions(segments.withColumn("flight_number", strip_decimals("op_carrier_fl_num")).dropna(subset=key), key, NEWEST,
                           tasks=even_tasks(segments), together=flight)
    leg = F.struct("origin_city_name", "dest_city_name", "dep_delay", "arr_delay")
    pairs = (legs.groupBy(*flight).agg(F.count(F.lit(1)).alias("n"), F.min(leg).alias("one"), F.max(leg).alias("two"))
             .where("n = 2"))
    in_order = pairs.select(*flight, F.explode(F.array(
        F.struct(F.col("one").alias("a"), F.col("two").alias("b")),
        F.struct(F.col("two").alias("a"), F.col("one").alias("b")))).alias("leg")).select(*flight, "leg.a", "leg.b")
    return (in_order.where("a.dest_city_name = b.origin_city_name AND b.dest_city_name <> a.origin_city_name")
            .select(*flight, "a.origin_city_name", F.col("b.origin_city_name").alias("stop_city_name"), "b.dest_city_name",
                    "a.dep_delay", F.col("a.arr_delay").alias("stop_arr_delay"),
                    F.col("b.dep_delay").alias("stop_dep_delay"), "b.arr_delay"))


def _one_spelling(name: str, kind: str) -> Column:
    """A landed column in its one spelling: no outer or repeated spaces, codes in capitals, empty text as NULL."""
    value = F.col(name)
    if kind != "string" or name == "source_file":
        return value
    if name == "op_carrier_fl_num":
        value = strip_decimals(value)
    if name in ("op_unique_carrier", "origin", "dest"):
        value = F.translate(value, _LOWER, _UPPER)
    # Few values hold repeated spaces, and finding that out costs far less than the replacement.
    single = F.when(F.contains(value, F.lit("  ")), F.regexp_replace(value, " {2,}", " ")).otherwise(value)
    return empty_to_null(F.trim(single))


def _filled(name: str, kind: str) -> Column:
    """Whether a landed column has a value in its one spelling, told without spelling it."""
    value = strip_decimals(name) if name == "op_carrier_fl_num" else F.col(name)
    return (empty_to_null(F.trim(value)) if kind == "string" else value).isNotNull()


def clean_segments(segments: DataFrame) -> DataFrame:
    """Landed segments with every text column in its one spelling; all rows stay."""
    return segments.select(*(_one_spelling(name, kind).alias(name) for name, kind in segments.dtypes))


def trusted_segments(segments: DataFrame) -> DataFrame:
    """One clean row per segment with a full key: its latest version, and in ``num_landed_rows`` how many rows it had."""
    kinds = dict(segments.dtypes)
    usable = segments.where(reduce(and_, (_filled(name, kinds[name]) for name in SEGMENT_KEY)))
    return latest_versions(clean_segments(usable), SEGMENT_KEY, NEWEST, "num_landed_rows", tasks=even_tasks(segments))


def quarantined_segments(segments: DataFrame) -> DataFrame:
    """Rows as landed whose cleaned key is not full; ``reason`` names the columns without a usable value."""
    kinds = dict(segments.dtypes)
    missing = F.concat_ws(", ", *(F.when(~_filled(name, kinds[name]), name) for name in SEGMENT_KEY))
    return segments.select("*", missing.alias("_missing")).where("_missing <> ''").select(
        *segments.columns, F.concat(F.lit("missing "), "_missing").alias("reason"))


# ---------------------------------------------------------------- jobs

def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_segments").select(*LANDED_COLUMNS)


def run_latest_segment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every landed segment."""
    return latest_segment_versions(_landed(spark, data_dir))


def run_stopover_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a stop, one row each, from the landed segments."""
    return stopover_flights(_landed(spark, data_dir))


def run_trusted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trusted table and, beside it, the quarantined rows; return the trusted table."""
    segments, target = _landed(spark, data_dir), job_dir(spark, "trusted_segments", uuid.uuid4().hex[:12])
    quarantined_segments(segments).write.parquet(f"{target}/quarantine")
    trusted_segments(segments).write.parquet(f"{target}/trusted")
    return spark.read.parquet(f"{target}/trusted")


# ------------------------------------------------------- DuckDB oracles

def latest_duckdb(source: str, key: str = ", ".join(SEGMENT_KEY)) -> str:
    """Rows of ``source`` with their place ``nth`` by age among those with an equal key, newest first."""
    order = ", ".join(f"{name} DESC NULLS LAST" for name in [*NEWEST, *LANDED_COLUMNS[:-2]])
    return f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS nth, COUNT(*) OVER (PARTITION BY {key}) AS n FROM {source}"


_COLUMNS = ", ".join(LANDED_COLUMNS)
LATEST_SEGMENT_VERSIONS_DUCKDB = f"SELECT {_COLUMNS} FROM ({latest_duckdb('flight_segments')}) WHERE nth = 1"
STOPOVER_FLIGHTS_DUCKDB = f"""
WITH legs AS (
  SELECT * FROM ({latest_duckdb(
      "(SELECT *, split_part(op_carrier_fl_num, '.', 1) AS flight_number FROM flight_segments WHERE fl_date IS NOT NULL AND "
      "op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin_city_name IS NOT NULL AND dest_city_name IS NOT NULL)",
      "fl_date, op_unique_carrier, flight_number, origin_city_name, dest_city_name")}) WHERE nth = 1),
flights AS (SELECT *, COUNT(*) OVER (PARTITION BY fl_date, op_unique_carrier, flight_number) AS num_legs FROM legs)
SELECT a.fl_date, a.op_unique_carrier, a.flight_number, a.origin_city_name, b.origin_city_name AS stop_city_name,
       b.dest_city_name, a.dep_delay, a.arr_delay AS stop_arr_delay, b.dep_delay AS stop_dep_delay, b.arr_delay
FROM flights a JOIN flights b USING (fl_date, op_unique_carrier, flight_number)
WHERE a.num_legs = 2 AND a.dest_city_name = b.origin_city_name AND b.dest_city_name <> a.origin_city_name
  AND (a.origin_city_name, a.dest_city_name) <> (b.origin_city_name, b.dest_city_name)"""


def _spelt_duckdb(name: str) -> str:
    if name not in ("op_unique_carrier", "op_carrier_fl_num", "origin", "origin_city_name", "dest", "dest_city_name", "cancellation_code"):
        return name
    value = f"split_part({name}, '.', 1)" if name == "op_carrier_fl_num" else name
    if name in ("op_unique_carrier", "origin", "dest"):
        value = f"translate({value}, '{_LOWER}', '{_UPPER}')"
    return f"nullif(trim(regexp_replace({value}, ' +', ' ', 'g'), ' '), '') AS {name}"


TRUSTED_SEGMENTS_DUCKDB = (
    f"SELECT {_COLUMNS}, n AS num_landed_rows FROM ("
    + latest_duckdb(f"(SELECT * FROM (SELECT {', '.join(map(_spelt_duckdb, LANDED_COLUMNS))} FROM flight_segments) WHERE "
                    + " AND ".join(f"{name} IS NOT NULL" for name in SEGMENT_KEY) + ")") + ") WHERE nth = 1")
