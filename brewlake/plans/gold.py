"""Gold jobs: counts of current breweries per type and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.history import current
from brewlake.operators.marts import count_by
from brewlake.plans import silver
from brewlake.session import new_work_dir, read_input
from brewlake.sources.tables import read_table, replace_table

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("brewery_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("brewery_count", T.LongType()),
    ]
)

CURRENT_COUNTS_BY_TYPE_COUNTRY_SQL = """
SELECT brewery_type, NULLIF(country, '') AS country, count(id) AS brewery_count
FROM silver_history WHERE flag = 1 GROUP BY 1, 2
"""


def gold_counts(history: DataFrame) -> DataFrame:
    """Current breweries per type and country (rows with a non-NULL id, repeats counted)."""
    return count_by(current(history))


def refresh_gold(history: DataFrame, gold_path: str) -> None:
    """Publish the gold table, keeping the old one until the new one is in place."""
    replace_table(gold_counts(history), gold_path)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return read_table(spark, gold_path, GOLD_SCHEMA)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the gold counts over the stored history."""
    path = f"{new_work_dir(spark, 'gold-refresh')}/gold/brewery"
    refresh_gold(read_input(spark, data_dir, "silver_history"), path)
    return read_gold(spark, path)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per group present in either: before and after counts and their difference.

    A union and one aggregate align the groups, so NULL groups match NULL
    without a null-safe outer join.
    """
    keys = ["brewery_type", "country"]
    both = before.select(*keys, F.col("brewery_count").alias("_b"), F.lit(0).cast("long").alias("_a")).unionByName(
        after.select(*keys, F.lit(0).cast("long").alias("_b"), F.col("brewery_count").alias("_a"))
    )
    per = both.groupBy(*keys).agg(F.sum("_b").alias("before_count"), F.sum("_a").alias("after_count"))
    return per.select(
        *keys,
        F.col("before_count").cast("long").alias("before_count"),
        F.col("after_count").cast("long").alias("after_count"),
        (F.col("after_count") - F.col("before_count")).cast("long").alias("delta"),
    )


def gold_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How counts per type and country move when the pending snapshots are merged."""
    before = gold_counts(read_input(spark, data_dir, "silver_history"))
    after = gold_counts(silver.silver_incremental_refresh(spark, data_dir))
    return count_changes(before, after)


def gold_after_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts once every pending snapshot is merged, computed without
    publishing anything: the history plus the snapshots after the ledger mark
    in one merge pass, then current rows counted per type and country."""
    from brewlake.operators import scd2
    from brewlake.plans.snapshot_reports import pending_filter, processing_mark

    mark = processing_mark(read_input(spark, data_dir, "run_ledger"))
    snaps = read_input(spark, data_dir, "brewery_snapshots").where(pending_filter(mark))
    history = scd2.merge(read_input(spark, data_dir, "silver_history"), snaps)
    return gold_counts(history)
