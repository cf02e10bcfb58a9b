"""Keep the silver history (and optionally gold) current as snapshots arrive.

Each micro-batch is handed to the incremental refresh in arrival order: a
snapshot is applied when its name is after the processing mark (the greatest
recorded file) and after every snapshot applied before it, the others are
skipped as late.  A batch may carry many snapshots; they are applied in one
pass and one publish, with the same result as applying them one by one.  The refresh publishes the applied snapshot names inside the table
before the ledger append and repairs the ledger on start, so a batch that is
replayed after a crash changes nothing: each snapshot is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.plans import gold, silver
from brewlake.streaming.sources import run_until_drained


def _apply_batch(lake: dict, refresh_gold: bool, report: list | None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        result = silver.refresh_incremental(spark, batch, lake["silver"], lake["ledger"], arrival_order=True)
        if report is not None and result.late:
            report.extend(result.late)
        if refresh_gold and result.applied:
            history = silver.read_history(spark, lake["silver"])
            gold.refresh_gold(history, lake["gold"])

    return apply


def run_silver_stream(
    stream: DataFrame,
    lake: dict,
    checkpoint: str,
    refresh_gold: bool = False,
    skipped: list | None = None,
    available_now: bool = True,
):
    """Run the silver (and gold) refresh over ``stream`` until it is drained.

    ``lake`` holds the ``silver``, ``ledger`` and ``gold`` paths; ``skipped``
    collects the names of late snapshots that were not applied.
    """
    writer = stream.writeStream.foreachBatch(_apply_batch(lake, refresh_gold, skipped)).option(
        "checkpointLocation", checkpoint
    )
    return run_until_drained(writer, available_now)


def current_history(spark: SparkSession, lake: dict) -> DataFrame | None:
    return silver.read_history(spark, lake["silver"])
