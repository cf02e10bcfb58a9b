"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brewlake.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    This cuts the lineage and survives lost executors; what reads it later
    also knows its size, so Spark can broadcast it when it is small.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
