"""Readers and writers for tables and delimited files.

Parquet is the working format: Spark prunes its columns and pushes filters
into the scan.  Delimited text is read with declared schemas wherever the
layout is known, since inference costs an extra pass over the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.clean import missing_to_null
from tarmac.schema import MISSING_TOKENS, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_row_identity(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with two extra columns that identify each stored row.

    ``_row_file`` is the path below the table of the file holding the row
    (partition folders may hold files of the same name) and ``_row_index`` its
    position in that file.  A table copied elsewhere keeps both.  Unlike a generated id they do not depend on how
    the scan is split into partitions, so seeded per-row choices made from
    them repeat exactly on any cluster.
    """
    df = spark.read.parquet(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    below = F.substring_index(F.col("_metadata.file_path"), f"/{name}", -1)
    return df.select("*", below.alias("_row_file"),
                     F.col("_metadata.row_index").alias("_row_index"))


def read_csv_inferred(spark: SparkSession, path: str, date_format: str | None = None,
                      multi_line: bool = False) -> DataFrame:
    """Headed comma-separated files with column types inferred from their text.

    Inference reads the files once more before the query; prefer a declared
    schema for production jobs.  Dates are recognised in ISO form unless
    ``date_format`` says otherwise.  ``multi_line`` reads line breaks inside
    quotes; each file is then read by one task.
    """
    reader = (spark.read.option("header", True).option("inferSchema", True)
              .option("multiLine", multi_line).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("preferDate", True))
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                     null_tokens: Sequence[str] = MISSING_TOKENS, multi_line: bool = False) -> DataFrame:
    """Headed comma-separated files with every column kept as text.

    A field that is empty or exactly one of ``null_tokens`` becomes NULL;
    every other value is returned as written, spaces and decimals included.
    With ``columns`` the header is not inferred: those names are declared as
    strings in file order.  ``multi_line`` reads line breaks inside quotes;
    each file is then read by one task.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    df = reader.csv(path)
    return df.select(*[missing_to_null(F.col(c), null_tokens).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Headed CSV part files; NULL as an empty field, text quoted only when needed.

    ``partition_by`` writes them as a partitioned folder.
    """
    (df.write.mode(mode).partitionBy(*partition_by).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON record per row, with NULL fields written as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_fresh_table(df: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Write ``df`` into a new folder below ``base`` and return that folder.

    Each call writes a folder of its own, so a published result is never
    replaced in place while a reader may be using it.
    """
    path = f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).option("ignoreNullFields", False).save(path)
    return path
