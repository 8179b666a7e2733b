"""Spark session and working-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts, adaptive execution with skew
# handling, dynamic partition overwrite for keyed Parquet tables, and the
# RocksDB state store, which keeps streaming state on local disk rather than
# in executor memory.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so that spark-submit decides. Size
    ``shuffle_partitions`` so that one partition of the largest shuffle fits
    comfortably in executor memory (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and stream checkpoints must be readable by every
    executor, so a cluster session without that setting is an error. Only a
    local session, whose tasks all share one disk, gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all "
                               "executors share; intermediate tables are written there")
        root = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new folder under the checkpoint root for one run of ``job``.

    Nothing is created here: Spark's writers make the folder when they write.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/shoplens/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, name: str = "intermediate"):
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Used where several branches of one job read the same derived table (for
    example qualified sessions feeding a curve, an hourly profile and a
    comparison): the raw topic is then scanned and parsed once instead of
    once per branch. Unlike ``Dataset.checkpoint``, which runs the plan once
    to count and again to save, the write computes it once; the table sits on
    the shared checkpoint storage, so a lost executor does not lose it.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
