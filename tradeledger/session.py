"""Spark session settings the jobs are written for.

The jobs only need a session whose time zone is UTC (business dates and
recording times are UTC) and with adaptive execution on, so that joins
against small master tables become broadcast joins after Spark has measured
them and skewed shuffle partitions are split at run time.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  They are applied to sessions we build and
# checked (not overridden) on sessions handed to us by a cluster.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark measures a join side before broadcasting it; 32 MB keeps every
    # broadcast small whatever the size of the fact tables.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tradeledger", extra: dict | None = None) -> SparkSession:
    """A local session for tests and benchmarks (clusters bring their own)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**REQUIRED_CONF, **RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Business dates are UTC days; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor
    can reach, or the folder that ``setCheckpointDir`` was given.  Only a local
    session without either gets a private temporary folder; a cluster without one
    is an error, as its machines could not read each other's files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tradeledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, *parts)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system it names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
