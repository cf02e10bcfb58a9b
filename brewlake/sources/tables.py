"""Lake tables: typed reads and safe replacement.

Replacing a table that the same query reads cannot overwrite it in place
(Spark would empty the path it is still reading).  :func:`replace_table`
writes the new table aside, moves the live table to a backup, moves the new
one into place and only then drops the backup; a failure at any step leaves
the old table readable (or restores it).  :func:`read_table` restores a
stranded backup before deciding a table is missing, and only a missing path
means "no table yet" -- an unreadable table is an error.

A small ``_applied`` folder inside the table (ignored by Parquet readers)
publishes a processing mark together with the data it describes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brewlake.sources import files

BACKUP_SUFFIX = ".backup"
STAGING_SUFFIX = ".staging-"
MARK_FOLDER = "_applied"
MARK_FILE = "snapshots.txt"
DESCRIPTION_FILE = "table.json"


def _new_backup_path(path: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{path}{BACKUP_SUFFIX}-{stamp}-{uuid.uuid4().hex[:8]}"


def restore_backup(spark: SparkSession, path: str) -> None:
    """Put back the latest backup left by a swap that stopped midway.

    Only when the table itself is missing; backups next to a live table are
    left alone.
    """
    if files.exists(spark, path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    prefix = f"{name}{BACKUP_SUFFIX}-"
    backups = [n for n in files.list_names(spark, parent) if n.startswith(prefix)]
    if backups:
        files.rename(spark, f"{parent}/{backups[-1]}", path)
        _forget_listing(spark, path)


def _forget_listing(spark: SparkSession, path: str) -> None:
    """Drop the session's cached file listing of ``path`` after it changed."""
    spark.catalog.refreshByPath(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    restore_backup(spark, path)
    return files.exists(spark, path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` with the declared schema and column order, or
    None if there is no table yet.

    Passing the schema keeps a partition column typed as declared: a country
    such as ``'007'`` stays text.
    """
    if not table_exists(spark, path):
        return None
    _forget_listing(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = read_table(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists") -> None:
    """Write Parquet, partitioned if asked.

    Before a partitioned write the rows are rebalanced on the partition
    columns: adaptive execution splits a dominant value (one country can hold
    most rows) into several tasks instead of one, and merges small ones, so
    files come out evenly sized.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _write_mark(spark: SparkSession, folder: str, marks: list[str]) -> None:
    files.write_text(spark, f"{folder}/{MARK_FOLDER}/{MARK_FILE}", "".join(f"{m}\n" for m in marks))


def read_mark(spark: SparkSession, path: str) -> list[str]:
    """Marks published with the table at ``path`` (empty if none)."""
    mark = f"{path}/{MARK_FOLDER}/{MARK_FILE}"
    if not files.exists(spark, mark):
        return []
    return sorted(line for line in files.read_text(spark, mark).splitlines() if line)


def read_description(spark: SparkSession, path: str) -> str | None:
    """The description published with the table at ``path``, if any."""
    restore_backup(spark, path)
    file = f"{path}/{MARK_FOLDER}/{DESCRIPTION_FILE}"
    return files.read_text(spark, file) if files.exists(spark, file) else None


def replace_table(
    df: DataFrame,
    path: str,
    partition_by=(),
    marks: list[str] | None = None,
    fault=None,
    description: str | None = None,
) -> None:
    """Publish ``df`` as the table at ``path``, replacing any old one safely.

    ``marks`` and the ``description`` are written inside the new table before it is
    swapped in, so data and mark appear together.  ``fault(step)`` is called at each step
    (``staged``, ``backed_up``) so tests can stop the job there.
    """
    spark = df.sparkSession
    staging = f"{path}{STAGING_SUFFIX}{uuid.uuid4().hex[:12]}"
    backup = _new_backup_path(path)
    restore_backup(spark, path)
    try:
        write_table(df, staging, partition_by)
        if marks is not None:
            _write_mark(spark, staging, marks)
        if description is not None:
            files.write_text(spark, f"{staging}/{MARK_FOLDER}/{DESCRIPTION_FILE}", description)
        if fault:
            fault("staged")
    except BaseException:
        files.delete(spark, staging)
        raise
    had_old = files.exists(spark, path)
    if had_old:
        files.rename(spark, path, backup)
    try:
        if fault:
            fault("backed_up")
        files.rename(spark, staging, path)
    except BaseException:
        if had_old and not files.exists(spark, path):
            files.rename(spark, backup, path)
        files.delete(spark, staging)
        raise
    _forget_listing(spark, path)
    if had_old:
        files.delete(spark, backup)


def append_rows(df: DataFrame, path: str) -> None:
    """Append to a table, creating it if missing; old files are never rewritten."""
    df.write.mode("append").parquet(path)
