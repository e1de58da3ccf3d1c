"""Carrier report and airport ranking kept current as monthly files land.

Landed files are read as a file stream, one file per micro-batch in arrival
(modification-time) order.  No watermark is set: a late or re-sent row
counts in full, since the reports are defined over every row ever landed.
The running state is a streaming aggregation whose keys are report keys
(carrier, airport, month), so it is bounded by their number, not by the
rows landed.  After every batch the whole updated report is derived from
that state and published as a committed output named after the batch, so
readers always see a complete report.  The stream checkpoint records which
files were consumed: a restart after a stop continues with the next file,
and a batch replayed after a failure republishes the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clean import clamped_whole
from tarmac.operators.aggregate import carrier_airport_sums, delay_state, report_from_state
from tarmac.operators.rank import rank_against_airport
from tarmac.plans.carrier import CARRIER_KEY
from tarmac.schema import LANDED_SCHEMA
from tarmac.sources.committed import latest_per_output, write_committed

# Longer than any landed file is old.
ANY_FILE_AGE = "36500d"

#: Tasks that share the running state.  Each one saves its part in every batch, and the
#: state has one row per report key however many rows land, so more tasks only add saves.
STATE_PARTITIONS = 8


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1,
                  schema=LANDED_SCHEMA) -> DataFrame:
    """Landed Parquet files as a stream, oldest file first, whatever their age.

    Copied or restored files keep old modification times; without
    ``maxFileAge`` Spark would skip them after newer files.  With None as
    ``files_per_batch``, all files that have landed form one batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def carrier_month_state(rows: DataFrame) -> DataFrame:
    """Running sums per (carrier, origin, month): the carrier report's state."""
    return delay_state(rows, CARRIER_KEY, clamped_whole("arr_delay"))


def carrier_report_from_state(state: DataFrame) -> DataFrame:
    """The carrier report rolled up from per-month state rows."""
    return report_from_state(state, CARRIER_KEY)


def airport_pair_state(rows: DataFrame) -> DataFrame:
    """Running sums per (origin, carrier): the airport ranking's state."""
    return carrier_airport_sums(rows.where(F.col("origin").isNotNull()),
                                clamped_whole("dep_delay"), clamped_whole("arr_delay"),
                                F.col("cancelled"))


def _run_published(state: DataFrame, report_of_state, publish_dir: str,
                   checkpoint_dir: str) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_committed(report_of_state(batch), f"{publish_dir.rstrip('/')}/batch-{batch_id:010d}")

    # A stream takes the session's settings when it starts.
    conf = state.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), STATE_PARTITIONS)))
    try:
        query = (state.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()


def latest_published(spark: SparkSession, publish_dir: str) -> DataFrame | None:
    """The report published after the most recent batch, or None before any."""
    outputs = latest_per_output(spark, publish_dir).orderBy(F.col("output").desc()).limit(1).collect()
    if not outputs:
        return None
    return spark.read.parquet(outputs[0]["data"])


def _current(spark: SparkSession, publish_dir: str, state_of, report_of_state) -> DataFrame:
    """The latest published report, or an empty report before any file landed."""
    published = latest_published(spark, publish_dir)
    if published is not None:
        return published
    return report_of_state(state_of(spark.createDataFrame([], LANDED_SCHEMA)))


def run_carrier_report_stream(spark: SparkSession, landing_dir: str, publish_dir: str,
                              checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Consume every landed file not yet consumed and return the current report."""
    state = carrier_month_state(landed_stream(spark, landing_dir, files_per_batch))
    _run_published(state, carrier_report_from_state, publish_dir, checkpoint_dir)
    return _current(spark, publish_dir, carrier_month_state, carrier_report_from_state)


def run_airport_ranking_stream(spark: SparkSession, landing_dir: str, publish_dir: str,
                               checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Consume every landed file not yet consumed and return the current ranking."""
    state = airport_pair_state(landed_stream(spark, landing_dir, files_per_batch))
    _run_published(state, rank_against_airport, publish_dir, checkpoint_dir)
    return _current(spark, publish_dir, airport_pair_state, rank_against_airport)
