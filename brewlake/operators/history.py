"""Reads of a type-2 history: current rows, point-in-time state, integrity
checks, per-key statistics, compaction and repair.

A version is valid on ``[eff_start_date, eff_end_date)``; an open end is
NULL.  The state "at the end of day D" is every row with ``start <= D`` and
``(end IS NULL OR D < end)``, whatever its flag, so a zero-length version
``[D, D)`` is never visible and two changes on one day show the later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.values import blank_to_null
from brewlake.schema import DEFAULT_SPEC, TableSpec


def _day(day) -> Column:
    return day if isinstance(day, Column) else F.lit(day).cast("date")


def current(history: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows flagged current, as stored (repeats and NULL keys kept)."""
    return history.where(F.col(spec.flag) == 1)


def valid_at(day, spec: TableSpec = DEFAULT_SPEC) -> Column:
    d = _day(day)
    return (F.col(spec.start) <= d) & (F.col(spec.end).isNull() | (d < F.col(spec.end)))


def as_of(history: DataFrame, day: dt.date | str, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows valid at the end of ``day``, regardless of flag, repeats kept."""
    return history.where(valid_at(day, spec))


def as_of_range(history: DataFrame, first: dt.date, last: dt.date, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Every row valid at the end of each day from ``first`` to ``last``, once per day as ``as_of_date``.

    Validity is clipped to the range before it is spread over days, so a
    version makes no more rows than the range has days.
    """
    begin = F.greatest(F.col(spec.start), F.lit(first))
    end = F.least(F.coalesce(F.date_sub(F.col(spec.end), 1), F.lit(last)), F.lit(last))
    rows = history.where((F.col(spec.start) <= F.lit(last)) & (begin <= end))
    return rows.select(F.explode(F.sequence(begin, end)).alias("as_of_date"), *history.columns)


def diff_between(history: DataFrame, day1, day2, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys whose set of distinct records differs between the end of two days.

    ``kind``: ``added`` (records only at day2), ``removed`` (only at day1),
    ``changed`` (at both, but different sets).
    """
    keys = list(spec.keys)
    fields = list(spec.fields)
    d1, d2 = _day(day1), _day(day2)
    in1 = valid_at(d1, spec)
    in2 = valid_at(d2, spec)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    # One row per distinct record with its membership at each date.
    records = (
        history.where(has_key & (in1 | in2))
        .groupBy(*fields)
        .agg(F.max(in1).alias("_at1"), F.max(in2).alias("_at2"))
    )
    per_key = records.groupBy(*keys).agg(
        F.max(F.col("_at1")).alias("_any1"),
        F.max(F.col("_at2")).alias("_any2"),
        F.max(F.col("_at1") != F.col("_at2")).alias("_differs"),
    )
    kind = (
        F.when(~F.col("_any1"), F.lit("added"))
        .when(~F.col("_any2"), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_key.where(F.col("_differs")).select(*keys, kind.alias("kind"))


def version_stats(history: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Per key: versions, distinct versions, first/last start, current rows,
    zero-length versions."""
    keys = list(spec.keys)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    rows = (
        history.where(has_key)
        .groupBy(*spec.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return rows.groupBy(*keys).agg(
        F.sum("_copies").alias("versions"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min(spec.start).alias("first_start"),
        F.max(spec.start).alias("last_start"),
        F.sum(F.when(F.col(spec.flag) == 1, F.col("_copies")).otherwise(0)).alias("current_rows"),
        F.sum(F.when(F.col(spec.end) == F.col(spec.start), F.col("_copies")).otherwise(0)).alias(
            "zero_length"
        ),
    )


def integrity_problems(history: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys whose stored history breaks type-2 rules, one row per (key, problem).

    ``many_current``: more than one flag-1 row; ``flag_mismatch``: flag 0 with
    an open end or flag 1 with an end; ``bad_interval``: end before start;
    ``overlap``: two different rows whose intervals share a day (``rows``
    counts rows in such a pair); ``no_current``: no flag-1 row.
    """
    keys = list(spec.keys)
    start, end, flag = F.col(spec.start), F.col(spec.end), F.col(spec.flag)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    rows = history.where(has_key)

    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_all"),
        F.sum(F.when(flag == 1, 1).otherwise(0)).alias("_cur"),
        F.sum(
            F.when(((flag == 0) & end.isNull()) | ((flag == 1) & end.isNotNull()), 1).otherwise(0)
        ).alias("_mismatch"),
        F.sum(F.when(end < start, 1).otherwise(0)).alias("_bad"),
    )
    simple = counts.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("many_current").alias("problem"), F.when(F.col("_cur") > 1, F.col("_cur")).alias("rows")),
                F.struct(F.lit("flag_mismatch").alias("problem"), F.when(F.col("_mismatch") > 0, F.col("_mismatch")).alias("rows")),
                F.struct(F.lit("bad_interval").alias("problem"), F.when(F.col("_bad") > 0, F.col("_bad")).alias("rows")),
                F.struct(F.lit("no_current").alias("problem"), F.when(F.col("_cur") == 0, F.col("_all")).alias("rows")),
            )
        ).alias("p"),
    ).select(*keys, "p.problem", F.col("p.rows").cast("long").alias("rows")).where(F.col("rows").isNotNull())

    overlap = _overlapping_rows(rows, spec)
    return simple.unionByName(overlap)


def _overlapping_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that share a day with a different row of the same key.

    Without pairing rows: distinct rows of a key are sorted by start; a row
    overlaps an earlier one when its start is before the greatest end seen so
    far (an open end being infinite), and a later one when the next distinct
    start is before its own end.  Copies of a row count as rows.
    """
    keys = list(spec.keys)
    start, end = F.col(spec.start), F.col(spec.end)
    far = F.lit("9999-12-31").cast("date")
    # Zero-length and reversed intervals hold no day and overlap nothing.
    with_days = rows.where(end.isNull() | (end > start))
    distinct = with_days.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Rows identical in every column are one row for pairing purposes.
    order = Window.partitionBy(*keys).orderBy(start, F.coalesce(end, far), *spec.fields, spec.flag)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    effective_end = F.coalesce(end, far)
    marked = (
        distinct.withColumn("_max_prev_end", F.max(effective_end).over(before))
        .withColumn("_next_start", F.lead(start).over(order))
        .withColumn(
            "_overlaps",
            (F.col("_max_prev_end").isNotNull() & (start < F.col("_max_prev_end")))
            | (F.col("_next_start").isNotNull() & (F.col("_next_start") < effective_end)),
        )
    )
    return (
        marked.where(F.col("_overlaps"))
        .groupBy(*keys)
        .agg(F.sum("_copies").cast("long").alias("rows"))
        .select(*keys, F.lit("overlap").alias("problem"), "rows")
    )


def compact(history: DataFrame) -> DataFrame:
    """Distinct rows, every column compared, NULL equal to NULL."""
    return history.distinct()


def repair(history: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Rebuild a damaged history into one chain of versions per key.

    Identical rows count once; rows without a key are dropped (they cannot be
    versioned).  A key's versions are ordered by start; neighbours with equal
    tracked values fold into the earlier one; each version then ends where
    the next one starts, and only the last stays current.  The result has one
    current row per key and contiguous, non-overlapping versions.
    """
    keys = list(spec.keys)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    cols = []
    for f in spec.tracked:
        c = F.col(f)
        if f == "country":
            c = blank_to_null(c)
        cols.append(c.alias(f))
    vals = F.struct(*cols)
    distinct = history.where(has_key).select(*spec.columns).distinct()
    far = F.lit("9999-12-31").cast("date")
    order = Window.partitionBy(*keys).orderBy(
        F.col(spec.start), F.coalesce(F.col(spec.end), far), *[F.col(f) for f in spec.tracked]
    )
    chained = (
        distinct.withColumn("_vals", vals)
        .withColumn("_prev", F.lag("_vals").over(order))
        .where(~F.col("_vals").eqNullSafe(F.col("_prev")))
    )
    nxt = F.lead(spec.start).over(order)
    return chained.select(
        *spec.fields,
        F.col(spec.start),
        nxt.alias(spec.end),
        F.when(nxt.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(spec.flag),
    )
