"""Session helpers: input tables and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their staged tables and stream checkpoints below it, so every
    executor sees them and a lost executor loses nothing.  A local session
    that names no such folder gets a temporary one; on a cluster each machine
    would have its own, so there the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="brewlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/brewlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a configured folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


# Target input bytes per initial shuffle partition; adaptive execution then
# merges small partitions, so starting fine-grained costs little.
BYTES_PER_SHUFFLE_PARTITION = 128 * 1024 * 1024
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (missing paths count 0)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += int(fs.getContentSummary(path).getLength())
    return total


def size_shuffles(spark: SparkSession, paths: list[str]) -> int:
    """Start shuffles with about one partition per 128 MB of input.

    Adaptive execution coalesces partitions that turn out small, so the
    initial count only has to be large enough that no partition of a large
    input overflows a task.  A value the session already sets is kept.
    """
    current = spark.conf.get(INITIAL_PARTITIONS_CONF, None)
    if current:
        return int(current)
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes(spark, paths) // BYTES_PER_SHUFFLE_PARTITION))
    spark.conf.set(INITIAL_PARTITIONS_CONF, str(wanted))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return wanted
