"""Arrival log of snapshot files and the late arrivals it reveals.

Each micro-batch records the snapshots it saw (one row per snapshot, keyed
by batch, so a replayed batch rewrites the same rows).  A snapshot is late
when its name is not greater than the processing mark and every snapshot
that arrived before it; that is read from the log with one ordered window
over its rows -- one row per fetch run, a short table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.streaming.sources import run_until_drained


def _record_arrivals(log_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = batch.groupBy("snapshot_id").agg(F.min("landed_at").alias("landed_at")).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            log_path
        )

    return apply


def run_arrival_log(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(_record_arrivals(log_path)).option("checkpointLocation", checkpoint)
    return run_until_drained(writer, available_now)


def late_arrivals(spark: SparkSession, log_path: str, mark: str | None) -> DataFrame:
    """Arrivals named at or before ``max(mark, every earlier arrival)``."""
    log = spark.read.parquet(log_path)
    before = Window.orderBy("batch_id", "landed_at", "snapshot_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("snapshot_id").over(before)
    m = F.lit(mark).cast("string")
    greatest = F.when(prior.isNull(), m).when(m.isNull(), prior).otherwise(F.greatest(prior, m))
    return (
        log.withColumn("greatest_before", greatest)
        .where(F.col("snapshot_id") <= F.col("greatest_before"))
        .select("snapshot_id", "landed_at", "greatest_before")
    )
