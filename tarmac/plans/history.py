"""The history of landed segments: every version with the time it was valid.

Segments are sent again with other delays, so a report from last month cannot
be repeated from today's rows.  The history keeps each version that was ever
loaded, with the version that replaced it, and any report can be rerun as of a
past moment by reading the versions that were valid then.

Files are merged one load at a time.  A load rewrites only the flight months
that it has rows for; other months stay where earlier loads wrote them.  Only
segments that were sent more than once are brought together and numbered; all
other rows are copied by the task that reads them.  Each
load is one committed output, so a stop leaves either the whole load or none
of it, and a rerun goes on with the first load that is missing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import LANDED_COLUMNS, LANDED_SCHEMA, SEGMENT_KEY
from tarmac.session import input_fingerprint, job_dir
from tarmac.sources.committed import find_committed, write_committed
from tarmac.sources.files import read_table

#: What puts the versions of a segment in order, oldest first; all other columns settle ties.
_AGE = ["loaded_at", "source_file"]


def _period() -> Column:
    """The flight month that a row is stored under; rows without a date have one of their own."""
    return F.coalesce(F.date_format("fl_date", "yyyy-MM"), F.lit("undated"))


def number_versions(segments: DataFrame) -> DataFrame:
    """All distinct rows with ``version`` (from 1, oldest first, per segment key) and ``valid_to``.

    ``valid_to`` is when the next version was loaded, NULL for the last one.
    NULL key values are equal to each other; when comparing, NULL is the
    smallest value.  Copies of a row are dropped before the rows of a key meet,
    so a row that was sent very often costs no more than any other.
    """
    order = Window.partitionBy(*SEGMENT_KEY).orderBy(*_AGE, *(name for name in LANDED_COLUMNS if name not in {*_AGE, *SEGMENT_KEY}))
    return segments.select(*LANDED_COLUMNS).distinct().select(
        "*", F.row_number().over(order).alias("version"), F.lead("loaded_at").over(order).alias("valid_to"))


def _merged(stored: DataFrame, landed: DataFrame, known: list[str], keys_root: str) -> DataFrame:
    """``stored`` versions and the ``landed`` rows of one load as one history.

    A landed segment may have other versions if it repeats within the load or
    its month is ``known``, that is, has stored rows.  The hashes of such keys
    are written below ``keys_root``, so that Spark knows their size and can
    send them to the rows instead of shuffling the months.  Keys that share a
    hash are numbered together, each by itself.
    """
    key = F.xxhash64(*SEGMENT_KEY).alias("_key")
    sent = landed.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max(_period().isin(known)).alias("known"))
    again = write_committed(sent.where("n > 1 OR known").select("_key"), keys_root).read(landed.sparkSession)
    rows = stored.unionByName(landed.select("*", F.lit(1).alias("version"), F.lit(None).cast("timestamp").alias("valid_to"))).select("*", key)
    return rows.join(again, "_key", "left_anti").drop("_key").unionByName(number_versions(rows.join(again, "_key", "left_semi")))


def merge_loads(segments: DataFrame, root: str) -> DataFrame:
    """Merge each source file of ``segments`` into the history below ``root``, oldest first, and return the history.

    Loads that are already there are not merged again.  Files may repeat rows,
    overlap in time or come late: the versions of a segment that is sent again are
    numbered anew, and a version that a newer one replaces is closed.  The filter on
    source_file reaches the scan, which skips the row groups of other files.
    One row per file, with its months, reaches the Spark driver.  Without rows
    the history is empty.
    """
    spark = segments.sparkSession
    loads = (segments.groupBy("source_file").agg(F.min("loaded_at").alias("first"), F.collect_set(_period()).alias("periods"))
             .orderBy("first", "source_file").collect())
    schema = T.StructType([*LANDED_SCHEMA, T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.TimestampType())])
    stored: dict[str, str] = {}

    def history(periods: list[str]) -> DataFrame:
        paths = [stored[period] for period in periods if period in stored]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    for place, (name, _, periods) in enumerate(loads):
        output = f"{root.rstrip('/')}/load-{place:06d}"
        done = find_committed(spark, output)
        if done is None:
            landed = segments.where(F.col("source_file") == name).select(*LANDED_COLUMNS)
            merged = _merged(history(periods), landed, [period for period in periods if period in stored], f"{output}-keys")
            # With one open file per month, no task sorts its rows by month to write them.
            writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(len(periods)))
            try:
                done = write_committed(merged.withColumn("period", _period()), output, ["period"])
            finally:
                spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", writers)
        stored |= {period: f"{done.data}/period={period}" for period in periods}
    return history(list(stored))


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The segments as they were known at ``moment``: at most one row per segment key, with the landed columns."""
    at = F.lit(moment)
    return history.where((F.col("loaded_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*LANDED_COLUMNS)


def run_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed files, load by load; a rerun over the same files goes on where the last one stopped."""
    tag = input_fingerprint(spark, f"{data_dir.rstrip('/')}/flight_segments.parquet")
    return merge_loads(read_table(spark, data_dir, "flight_segments"), job_dir(spark, "segment_history", tag))


_ORDER = ", ".join(f"{name} NULLS FIRST" for name in [*_AGE, *LANDED_COLUMNS])
SEGMENT_HISTORY_DUCKDB = f"""
SELECT *, row_number() OVER age AS version, lead(loaded_at) OVER age AS valid_to
FROM (SELECT DISTINCT {', '.join(LANDED_COLUMNS)} FROM flight_segments)
WINDOW age AS (PARTITION BY {', '.join(SEGMENT_KEY)} ORDER BY {_ORDER})"""
