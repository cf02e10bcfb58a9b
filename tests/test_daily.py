"""The daily run by layers, the bronze catalogue, and changes to an applied history, on small lakes built here."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from brewlake.plans import  silver
from brewlake.schema import HISTORY_SCHEMA, LANDING_SCHEMA, RECORD_FIELDS, SNAPSHOT_SCHEMA
from brewlake.session import new_work_dir, read_input
from brewlake.sources import ledger
from tests.support import data_dir, spark_rows
from tests.test_scd2 import hist_row, snap_row, snapshot_name

D = dt.date
RECORD = {f: None for f in RECORD_FIELDS}


def response(name, page, status=200, records=(), request=1, body=None):
    """A made-up API response."""
    text = json.dumps([RECORD | r for r in records]) if body is None else body
    return (request, name, page, 1, dt.datetime(2025, 3, 1, 6), status, "u", text if status == 200 else None)


def responses(spark, *rows):
    return spark.createDataFrame(list(rows), LANDING_SCHEMA)


def counts(df):
    return {(r["brewery_type"], r["country"]): r["brewery_count"] for r in df.collect()}


def test_late_snapshots_take_their_place(spark):
    folder = data_dir("sf0.001")
    assert spark_rows(silver.late_snapshot_backfill(spark, folder)) == spark_rows(silver.snapshot_replay(spark, folder))


def test_withdrawal_of_a_recorded_snapshot(spark):
    folder = data_dir("sf0.001")
    pending = silver.pending_snapshots(spark, folder)
    name = silver.first_snapshot(pending, "2025_03")
    want = silver.scd2.merge(read_input(spark, folder, "silver_history"), pending.where(F.col("snapshot_id") != name))
    assert spark_rows(silver.snapshot_withdrawal(spark, folder)) == spark_rows(want)


def test_log_in_a_text_file_is_continued(spark):
    path = new_work_dir(spark, "test-log") + "/execution_log.csv"
    at = dt.datetime(2025, 3, 1, 6, 0, 1, tzinfo=dt.timezone.utc)
    ledger.append_entries(spark, path, ["a"], at)
    ledger.append_entries(spark, path, ["b"], at)
    assert ledger.files.read_text(spark, path).splitlines() == [ledger.LOG_HEADER, "2025-03-01 06:00:01,a.json", "2025-03-01 06:00:01,b.json"]
    assert ledger.recorded_files(ledger.read_ledger(spark, path)) == {"a.json", "b.json"}


def test_replaying_keys_joins_versions_and_not_landed_rows(spark, tmp_path):
    names = [snapshot_name(D(2025, 2, d)) for d in (1, 2)]
    spark.createDataFrame([snap_row(n, key) for n in names for key in "ab"], SNAPSHOT_SCHEMA).write.parquet(f"{tmp_path}/snaps")
    snaps = spark.read.parquet(f"{tmp_path}/snaps")
    base = spark.createDataFrame([hist_row("a", start=D(2025, 1, 1))], HISTORY_SCHEMA)
    replayed = silver._replay_keys(base, base, snaps, names, names[1:], silver.DEFAULT_SPEC)
    scans = [line for line in replayed._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and not any("phone#" in line for line in scans)
