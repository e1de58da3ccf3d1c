"""Session settings and the shared work folder.

The reports are written for large clusters: adaptive query execution
re-plans shuffles at run time, splits skewed join partitions and coalesces
small ones.  ``build_session`` is a convenience for scripts and tests; a
cluster job normally receives a session that was configured by its launcher.
"""

from __future__ import annotations

import hashlib
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job of this package relies on; a launcher may override them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins by hash where every measured partition is at most this large.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tarmac",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and published
    results below this folder, so that every executor and a restarted job see
    them.  A folder registered with ``SparkContext.setCheckpointDir`` counts
    too.  On a local master with neither, a fresh folder is created and
    registered once for the session; on a cluster the setting is required,
    because a machine-local folder would not survive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (for example on HDFS "
            "or object storage) before running tarmac jobs on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder for one job's outputs."""
    return "/".join([shared_dir(spark), *[p.strip("/") for p in parts if p]])


def _code_version() -> str:
    """Digest of this package's source files, computed once per process."""
    global _CODE_VERSION
    if _CODE_VERSION is None:
        digest = hashlib.sha1()
        root = Path(__file__).parent
        for path in sorted(root.rglob("*")):
            if path.suffix in (".py", ".sql"):
                digest.update(path.read_bytes())
        _CODE_VERSION = digest.hexdigest()
    return _CODE_VERSION


_CODE_VERSION: str | None = None


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short stable tag for a set of inputs and this code version.

    Jobs that are restartable keep their outputs under this tag, so that a
    rerun of the same code over the same inputs finds its earlier work while
    a run over other inputs, or by changed code, starts fresh.  Each input
    contributes its path and a summary of its file listing (file count, total
    bytes, newest modification time), aggregated by Spark from the listing
    alone, so a rewritten input is not mistaken for the old one on any file
    system and no file content is read.
    """
    digest = hashlib.sha1(_code_version().encode())
    for path in paths:
        digest.update(path.encode())
        listing = (spark.read.format("binaryFile").load(path)
                   .agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"))
                   .collect()[0])
        digest.update(repr(tuple(listing)).encode())
    return digest.hexdigest()[:16]
