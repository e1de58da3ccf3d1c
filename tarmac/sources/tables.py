"""The declared flights table and its file-by-file load.

The table has the declared 11 columns (dates as text, delays and distance
as float) and one partition per landed file.  Each landed file is one load:
its rows replace that file's partition, so loading a file twice (a rerun
after a stop between the load and its log record) leaves its rows present
once.  A load log records the loaded files, and a rerun loads only the rest.
Header lines repeated inside a file and rows that do not fit the declared
layout are written to a quarantine folder instead of the table; each load
attempt writes its own quarantine folder and the log names the one that
belongs to the recorded load.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import DECLARED_TABLE_DDL, RAW_COLUMNS

LOAD_COLUMN = "load_file"
_LOG_SCHEMA = "file_name string, num_rows bigint, quarantine string, loaded_at timestamp"
_DECLARED_NAMES = [part.split()[0] for part in DECLARED_TABLE_DDL.split(", ")]
_NAME_PATTERN = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Landed monthly files: the raw columns, read as text first so that a row
# that does not fit the layout can be quarantined instead of loaded.
_LANDED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
                                   + [T.StructField("_corrupt", T.StringType())])


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def create_flights_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the declared table at ``location`` unless the catalog has it."""
    if not _NAME_PATTERN.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({DECLARED_TABLE_DDL}, {LOAD_COLUMN} STRING) "
        f"USING parquet PARTITIONED BY ({LOAD_COLUMN}) LOCATION '{_quoted(location)}'")
    try:
        # A catalog that forgot the table (a new session) re-registers the
        # partitions already present at the location.
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except Exception as error:
        if "does not exist" not in str(error):
            raise


def list_landed_files(spark: SparkSession, landing_dir: str, glob: str = "*.csv") -> list[tuple[str, str]]:
    """``(name, path)`` of everything landed in ``landing_dir``, oldest first, then by name.

    A landed file is a single file, or a folder of part files that bears its
    name and counts as landed with its last part.  ``glob`` chooses among the
    single files and the parts.  Only the file listing is read (no file
    content), and one row for each landed file reaches the Spark driver.
    """
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", landing_dir).rstrip("/")
    below = F.split_part("path", F.lit(f"{root}/"), F.lit(2))
    found = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .load(landing_dir).groupBy(F.substring_index(below, "/", 1).alias("name"))
             .agg(F.max("modificationTime").alias("landed_at")).orderBy("landed_at", "name"))
    return [(row["name"], f"{landing_dir.rstrip('/')}/{row['name']}") for row in found.collect()]


def loaded_files(spark: SparkSession, log_dir: str) -> set[str]:
    """Names of files the load log records as loaded."""
    try:
        return {r["file_name"] for r in
                spark.read.schema(_LOG_SCHEMA).json(log_dir).select("file_name").collect()}
    except AnalysisException:
        return set()


def read_landed_file(spark: SparkSession, path: str) -> DataFrame:
    """Rows of one headed landed file, as text, with malformed rows marked."""
    return (spark.read.schema(_LANDED_TEXT_SCHEMA).option("header", True)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def declared_rows(landed: DataFrame, counts: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into declared-table rows and quarantined rows.

    A header line repeated inside the file is dropped.  A row is quarantined
    when the reader marked it malformed or a numeric field does not convert.
    Writing the declared rows fills ``counts`` with how many rows were
    ``accepted`` and how many ``rejected``.
    """
    def num(c, t):
        return F.col(c).try_cast(t)
    typed = landed.select(
        "*",
        F.col("fl_date").alias("_fl_date"),
        num("month", "int").alias("_month"),
        num("dep_delay", "double").cast("float").alias("_dep"),
        num("arr_delay", "double").cast("float").alias("_arr"),
        num("cancelled", "int").alias("_cancelled"),
        num("distance", "double").cast("float").alias("_distance"),
    )
    header = F.col("fl_date").eqNullSafe(F.lit("fl_date"))
    bad = (header | F.col("_corrupt").isNotNull()
           | (F.col("month").isNotNull() & F.col("_month").isNull())
           | (F.col("dep_delay").isNotNull() & F.col("_dep").isNull())
           | (F.col("arr_delay").isNotNull() & F.col("_arr").isNull())
           | (F.col("cancelled").isNotNull() & F.col("_cancelled").isNull())
           | (F.col("distance").isNotNull() & F.col("_distance").isNull()))
    checked = typed.select(
        F.col("_fl_date").alias("fl_date"), F.col("_month").alias("month"),
        "op_unique_carrier", "op_carrier_fl_num", "origin", "dest",
        F.col("_dep").alias("dep_delay"), F.col("_arr").alias("arr_delay"),
        F.col("_cancelled").alias("cancelled"), "cancellation_code",
        F.col("_distance").alias("distance"),
        (~bad).alias("_accepted"), (bad & ~header).alias("_rejected"))
    if counts:
        checked = checked.observe(counts, F.count_if("_accepted").alias("accepted"), F.count_if("_rejected").alias("rejected"))
    good = checked.where("_accepted").drop("_accepted", "_rejected")
    quarantine = typed.where(bad & ~header).select(*RAW_COLUMNS, "_corrupt")
    return good, quarantine


def load_flights_table(spark: SparkSession, table: str, location: str, landing_dir: str,
                       glob: str = "*.csv") -> DataFrame:
    """Create the table if absent, load every landed file not yet loaded, one
    load per file in landing order, and return the table's declared columns."""
    create_flights_table(spark, table, location)
    log_dir = f"{location.rstrip('/')}_loads"
    quarantine_dir = f"{location.rstrip('/')}_quarantine"
    done = loaded_files(spark, log_dir)
    for name, path in list_landed_files(spark, landing_dir, glob):
        if name in done:
            continue
        # Only a file with rejected rows is parsed again, for its quarantine: its rows as text
        # take many times the room of the file, in memory or on disk, if they are kept between.
        counts = Observation(f"loaded_{uuid.uuid4().hex[:12]}")
        good, quarantine = declared_rows(read_landed_file(spark, path), counts)
        view = f"_landed_{uuid.uuid4().hex[:12]}"
        good.select(*_DECLARED_NAMES).createOrReplaceTempView(view)
        # A static partition spec replaces only this file's partition.
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({LOAD_COLUMN} = '{_quoted(name)}') "
                  f"SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
        rejected = f"{quarantine_dir}/{name}/attempt-{uuid.uuid4().hex[:12]}"
        found = counts.get
        (quarantine if found["rejected"] else quarantine.limit(0)).write.parquet(rejected)
        record = spark.createDataFrame(
            [(name, found["accepted"], rejected, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            _LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(log_dir)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*_DECLARED_NAMES)
