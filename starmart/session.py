"""Session helpers: the shared folder for written tables and a local builder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins and aggregations from
# runtime sizes, converts joins with a small side to broadcast joins, and
# splits skewed partitions (one seller holds a tenth of all items).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def shared_dir(spark: SparkSession) -> str:
    """Return the folder every executor can reach, from ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system.  Only when it
    is unset and Spark runs in local mode is a fresh local folder taken.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; name a shared folder for "
                "written tables and checkpoints")
        path = tempfile.mkdtemp(prefix="starmart-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended adaptive-execution settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def local_session(cores: int = 8, app: str = "starmart") -> SparkSession:
    """A local session for tests and small runs, with its own checkpoint folder
    when the environment names none."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(cores))
               .config("spark.driver.memory", "8g")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir",
                       tempfile.mkdtemp(prefix="starmart-ckpt-", dir=os.environ.get("TMPDIR", "/tmp")))
    shared_dir(spark)
    return spark
