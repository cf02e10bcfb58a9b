"""Quarantine side tables: rows withheld from the lake, kept for inspection.

Each write goes to its own folder below the session's shared folder, named
by what it holds, so a job's quarantine never overwrites another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from brewlake.session import new_work_dir


def write_quarantine(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as the side table ``name`` and return it read back."""
    spark = rows.sparkSession
    path = f"{new_work_dir(spark, 'quarantine')}/{name}"
    rows.write.parquet(path)
    return spark.read.parquet(path)
