"""The run ledger: one row per snapshot file the silver job applied.

It is an append-only Parquet table (``processed_at``, ``snapshot_file``);
rows are only ever added.  A path that ends in ``.csv`` is a log in one text
file instead, as older lakes keep it, with the columns ``data_de_execucao`` and
``nome_do_arquivo``; it is read and continued in that form.  The processing mark is its greatest
``snapshot_file``; snapshots named after it are pending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.naming import FILE_EXTENSION
from brewlake.schema import LEDGER_SCHEMA
from brewlake.sources import files
from brewlake.sources.tables import append_rows, read_table_or_empty


LOG_HEADER = "data_de_execucao,nome_do_arquivo"
LOG_TIME = "%Y-%m-%d %H:%M:%S"


def _log_lines(spark: SparkSession, path: str) -> list[str]:
    """The log's lines; a copy left by an append that stopped midway takes its place."""
    if not files.exists(spark, path) and files.exists(spark, f"{path}.new"):
        files.rename(spark, f"{path}.new", path)
    return files.read_text(spark, path).splitlines() if files.exists(spark, path) else [LOG_HEADER]


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    entries = [line.split(",", 1) for line in _log_lines(spark, path)[1:] if line]
    rows = [(dt.datetime.strptime(at, LOG_TIME).replace(tzinfo=dt.timezone.utc), file) for at, file in entries]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _append_to_log(spark: SparkSession, path: str, names: list[str], at: dt.datetime) -> None:
    lines = _log_lines(spark, path) + [f"{at.strftime(LOG_TIME)},{name}{FILE_EXTENSION}" for name in names]
    files.write_text(spark, f"{path}.new", "".join(f"{line}\n" for line in lines))
    files.delete(spark, path)
    files.rename(spark, f"{path}.new", path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty when it does not exist yet."""
    if path.endswith(".csv"):
        return _read_log(spark, path)
    return read_table_or_empty(spark, path, LEDGER_SCHEMA)


def last_file(ledger: DataFrame) -> str | None:
    """The processing mark: the greatest recorded file name, or None."""
    row = ledger.agg(F.max("snapshot_file").alias("m")).first()
    return None if row is None else row["m"]


def recorded_files(ledger: DataFrame) -> set[str]:
    """Recorded file names.  The ledger holds one row per applied snapshot
    file, so it grows with the number of runs, not with the data."""
    return {r["snapshot_file"] for r in ledger.select("snapshot_file").distinct().collect()}


def append_entries(spark: SparkSession, path: str, snapshot_ids: list[str], at: dt.datetime | None = None) -> None:
    """Record ``snapshot_ids`` as applied at ``at`` (now by default), creating the ledger if needed."""
    if not snapshot_ids:
        return
    at = at or dt.datetime.now(dt.timezone.utc)
    if path.endswith(".csv"):
        _append_to_log(spark, path, sorted(snapshot_ids), at)
        return
    rows = [(at, f"{s}{FILE_EXTENSION}") for s in sorted(snapshot_ids)]
    append_rows(spark.createDataFrame(rows, LEDGER_SCHEMA), path)
