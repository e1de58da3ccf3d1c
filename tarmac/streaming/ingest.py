"""Exactly-once ingestion of extract files as they arrive.

Each landed file of raw lines (columns file_name, line_no, line) is one
micro-batch, in arrival order.  Every line is judged alone by the same
validators as the batch jobs, and each batch is appended once to one table
with an ``outcome`` column: accepted rows form the table, the others the
quarantine (raw line and reason).  The table's log names the files of every
finished batch, so a batch replayed after a failure is counted once, and the
stream checkpoint makes a restart continue with the next file.  A batch costs
the same however many files came before it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lines import (ACCEPTED, delay_row_columns, judge_delay_lines,
                                    judge_route_lines, route_row_columns, validated_lines)
from tarmac.schema import LINES_SCHEMA
from tarmac.streaming.reports import landed_stream

def _ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
            judge, row_columns, files_per_batch: int | None) -> None:
    stream = landed_stream(spark, landing_dir, files_per_batch, LINES_SCHEMA)
    query = (validated_lines(judge(stream), row_columns).writeStream.format("parquet")
             .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batches(spark: SparkSession, table_dir: str, judge, row_columns) -> DataFrame:
    """Every finished batch of an ingest, all outcomes."""
    schema = validated_lines(judge(spark.createDataFrame([], LINES_SCHEMA)), row_columns).schema
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_ingested(spark: SparkSession, table_dir: str, judge, row_columns) -> DataFrame:
    """The accepted rows of every finished batch."""
    names = [name for name, _ in row_columns(F.col("_f"))]
    return (_batches(spark, table_dir, judge, row_columns)
            .where(F.col("outcome") == ACCEPTED).select("file_name", "line_no", *names))


def read_ingest_quarantine(spark: SparkSession, table_dir: str, judge, row_columns) -> DataFrame:
    """The rejected non-header lines of every finished batch, with their reason."""
    return (_batches(spark, table_dir, judge, row_columns)
            .where(F.col("outcome") != ACCEPTED)
            .select("file_name", "line_no", "line", F.col("outcome").alias("reason")))


def run_route_lines_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Ingest every route-extract file not yet ingested; return the whole table."""
    _ingest(spark, landing_dir, table_dir, checkpoint_dir, judge_route_lines,
            route_row_columns, files_per_batch)
    return read_ingested(spark, table_dir, judge_route_lines, route_row_columns)


def run_delay_lines_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Ingest every delay-extract file not yet ingested; return the whole table."""
    _ingest(spark, landing_dir, table_dir, checkpoint_dir, judge_delay_lines,
            delay_row_columns, files_per_batch)
    return read_ingested(spark, table_dir, judge_delay_lines, delay_row_columns)
