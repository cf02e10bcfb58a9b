"""Streams over API responses: fetch health per minute and typed bronze records.

Both sinks are idempotent, so a micro-batch replayed after a restart leaves
the same tables behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.schema import RECORD_FIELDS
from brewlake.sources import landing
from brewlake.sources.files import exists
from brewlake.sources.tables import replace_table
from brewlake.session import ensure_checkpoint_dir
from brewlake.streaming.sources import run_until_drained

RECORD_COLUMNS = ["snapshot_id", "page", "request_id", "ordinal", *RECORD_FIELDS]


def status_per_minute(responses: DataFrame) -> DataFrame:
    """Responses per status in each minute of request time (UTC minutes)."""
    counts = responses.groupBy(F.window("requested_at", "1 minute").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "requests"
    )


def run_status_per_minute(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Maintain the per-minute status table from a response stream.

    No watermark: a response arriving late still counts in its own minute.
    The state holds one count per (minute, status), and each trigger
    republishes the whole (small) table.
    """
    counts = status_per_minute(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_until_drained(writer, available_now)


def _upsert_records(records_path: str, quarantine_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        # Unparsable successful responses go to the quarantine, keyed by batch.
        bad = landing.corrupt_bodies(batch).drop("recovered").withColumn("batch_id", F.lit(batch_id))
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            quarantine_path
        )
        used = landing.used_responses(batch)
        fresh = landing.exploded_elements(used)
        fresh = landing.typed_records(fresh).join(
            used.select("snapshot_id", "page", "requested_at"), ["snapshot_id", "page"]
        )
        touched = [r["snapshot_id"] for r in used.select("snapshot_id").distinct().collect()]
        if not touched:
            return
        if exists(spark, records_path):
            stored = spark.read.parquet(records_path).where(F.col("snapshot_id").isin(touched))
            both = stored.select(*RECORD_COLUMNS, "requested_at").unionByName(fresh.select(*RECORD_COLUMNS, "requested_at"))
        else:
            both = fresh.select(*RECORD_COLUMNS, "requested_at")
        # Per page, only the records of its latest used response survive.
        w = Window.partitionBy("snapshot_id", "page")
        latest = F.max(F.struct("requested_at", "request_id")).over(w)
        kept = both.withColumn("_latest", latest).where(F.struct("requested_at", "request_id") == F.col("_latest")).drop("_latest").dropDuplicates(
            ["snapshot_id", "page", "request_id", "ordinal"]
        )
        # Materialise before overwriting the partitions this batch also read.
        kept = kept.checkpoint()
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(
            records_path
        )

    return apply


def run_record_ingest(
    stream: DataFrame, records_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
):
    """Parse responses into typed records as they arrive.

    Records are stored partitioned by snapshot; a batch rewrites only the
    snapshots it touched (dynamic partition overwrite), and a page whose used
    response is superseded by a later one keeps only the later records.
    """
    writer = stream.writeStream.foreachBatch(_upsert_records(records_path, quarantine_path)).option(
        "checkpointLocation", checkpoint
    )
    return run_until_drained(writer, available_now)


def read_records(spark: SparkSession, records_path: str) -> DataFrame:
    return spark.read.parquet(records_path).select(*RECORD_COLUMNS)
