"""Gold marts: counts of breweries per type and location.

Grouping is exact (case, white space and Unicode form matter), NULL is a
group of its own and ``''`` country counts as NULL.  A count counts rows
with a non-NULL id, so a row stored twice counts twice and a group whose
rows all lack an id reports 0.  All counts are hash aggregates with a
map-side partial step, so a dominant group costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.values import blank_to_null
from brewlake.schema import DEFAULT_SPEC, TableSpec


def normalized_dims(df: DataFrame, dims) -> list:
    return [blank_to_null(F.col(d)).alias(d) if d == "country" else F.col(d) for d in dims]


def count_by(df: DataFrame, dims=("brewery_type", "country"), key: str = "id", name: str = "brewery_count") -> DataFrame:
    """Rows with a non-NULL ``key`` per group of ``dims``."""
    return df.groupBy(*normalized_dims(df, dims)).agg(F.count(F.col(key)).alias(name))


def daily_counts(
    history: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    dims=("brewery_type", "country"),
    spec: TableSpec = DEFAULT_SPEC,
    key: str = "id",
    name: str = "brewery_count",
) -> DataFrame:
    """Counts per group at the end of every day in ``[first_day, last_day]``.

    A row valid on ``[start, end)`` adds one from ``start`` and removes one
    from ``end``.  Changes are summed per (group, day) -- at most one row per
    day of the range per group -- then turned into running totals and spread
    over the days until the next change.  The work grows with the number of
    distinct change days, never with rows times days.  A group appears on a
    day when at least one row is valid there, even if none has an id.
    """
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start, end = F.col(spec.start), F.col(spec.end)
    has_days = end.isNull() | (end > start)
    id_one = F.when(F.col(key).isNotNull(), 1).otherwise(0)
    rows = history.where(has_days & (start <= hi) & (end.isNull() | (end > lo))).select(
        *normalized_dims(history, dims), start.alias("_s"), end.alias("_e"), id_one.alias("_k")
    )
    opens = rows.select(*dims, F.greatest(F.col("_s"), lo).alias("_day"), F.lit(1).alias("_dr"), F.col("_k").alias("_dk"))
    closes = rows.where(F.col("_e").isNotNull() & (F.col("_e") <= hi)).select(
        *dims, F.col("_e").alias("_day"), F.lit(-1).alias("_dr"), (-F.col("_k")).alias("_dk")
    )
    changes = (
        opens.unionByName(closes)
        .groupBy(*dims, "_day")
        .agg(F.sum("_dr").alias("_dr"), F.sum("_dk").alias("_dk"))
    )
    group = [F.col(d) for d in dims]
    w = Window.partitionBy(*group).orderBy("_day")
    running = (
        changes.withColumn("_rows", F.sum("_dr").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_ids", F.sum("_dk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_until", F.coalesce(F.date_sub(F.lead("_day").over(w), 1), hi))
        .where(F.col("_rows") > 0)
    )
    return running.select(
        F.explode(F.sequence(F.col("_day"), F.col("_until"))).alias("as_of_date"),
        *dims,
        F.col("_ids").cast("long").alias(name),
    )
