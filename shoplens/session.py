"""Session helpers: a sane local session for tests and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "shoplens",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume.

    UTC session time zone, adaptive execution with partition coalescing and
    skew-join splitting, Arrow transfer for pandas UDFs and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _context_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (session conf, else the context's
    checkpoint folder). Jobs write materialized tables, quarantines and stream
    state under it, so it must be on storage every executor can reach.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or _context_checkpoint_dir(spark)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a shared mount) before running jobs that write")
    return path.rstrip("/")


def dataset_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths, used to key written tables."""
    h = hashlib.sha1("|".join(paths).encode()).hexdigest()
    return h[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the shared folder."""
    path = shared_dir(spark)
    if not _context_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path
