"""Type-2 slowly changing dimension: fold snapshots into a versioned history.

Rules, for each key (``spec.keys``):

* A key with no current version opens one at the snapshot's date ``d``.
* A key whose single distinct current version equals the snapshot on every
  tracked field stays as it is; otherwise its current versions close at
  ``d`` (``end = d``, ``flag = 0``) and the snapshot opens a new version.
* A key absent from a snapshot stays current: absence is not deletion.
* Closed versions and rows without a key pass through untouched; identical
  current rows of a key are kept once.
* Values compare exactly, NULL equal to NULL, with ``''`` country as NULL.
* A snapshot dated before the start of a version it would close is an error.

Any number of snapshots is applied in one pass, equal to merging them one by
one in ascending ``snapshot_id`` order.  Snapshot rows and the distinct current
rows of the history are repartitioned by key once.  There the rows of a key and
snapshot become one, conflicting ones drop out, and every version is decided by
windows over the key, which reuse the partitioning and the sort.  Only keys
with a large share of all rows are reduced before that.  Two changes on one day
leave a zero-length version ``[d, d)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.naming import snapshot_date
from brewlake.functions.values import blank_to_null
from brewlake.operators.clean import agreeing_rows, at_keys, one_row_per_key, reduce_large_keys
from brewlake.schema import DEFAULT_SPEC, TableSpec

LANDED_AT = "landed_at"
_SIDE, _ORD, _D, _ROW = "_side", "_ord", "_d", "_row_number"
_VALS, _NCUR, _RN, _PREV, _OPENS = "_vals", "_ncur", "_rn", "_prev", "_opens"
_FIRST_OPEN, _FIRST_ORD, _NEXT, _NEXT_ORD = "_first_open", "_first_ord", "_next", "_next_ord"
HISTORY_SIDE, SNAPSHOT_SIDE = 0, 1
# Text of the error raised when a snapshot is dated before a version it closes.
MERGE_DATE_ERROR = "precedes the start of the version it would close"


class MissingColumnsError(ValueError):
    """A snapshot lacks fields the history holds."""


def conform(source: DataFrame, spec: TableSpec = DEFAULT_SPEC, extra: tuple[str, ...] = ()) -> DataFrame:
    """Reject a source lacking a record field (naming it); drop fields beyond them."""
    have = set(source.columns)
    missing = [c for c in spec.fields if c not in have]
    if missing:
        raise MissingColumnsError(f"snapshot lacks record field(s): {', '.join(missing)}")
    return source.select(*extra, *spec.fields)


def _keys_present(spec: TableSpec) -> Column:
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _comparable(spec: TableSpec) -> Column:
    cols = []
    for f in spec.tracked:
        c = F.col(f)
        if f == "country":
            c = blank_to_null(c)
        cols.append(c.alias(f))
    return F.struct(*cols)


def _snapshot_side(snapshots: DataFrame, spec: TableSpec, effective_date) -> DataFrame:
    landed = [c for c in (LANDED_AT,) if c in snapshots.columns]
    snaps = conform(snapshots, spec, extra=("snapshot_id", *landed))
    if effective_date is None:
        name = F.col("snapshot_id")
        d = F.coalesce(snapshot_date(name), F.raise_error(F.concat(F.lit("no valid date in snapshot name "), name)).cast("date"))
    else:
        d = F.lit(effective_date).cast("date") if not isinstance(effective_date, Column) else effective_date
    return snaps.where(_keys_present(spec)).select(
        *spec.fields,
        F.lit(SNAPSHOT_SIDE).alias(_SIDE),
        F.col("snapshot_id").alias(_ORD),
        d.alias(_D),
        F.lit(None).cast("date").alias(spec.start),
        F.lit(None).cast("date").alias(spec.end),
        *landed,
    )


def _history_side(current: DataFrame, spec: TableSpec) -> DataFrame:
    return current.select(
        *spec.fields,
        F.lit(HISTORY_SIDE).alias(_SIDE),
        F.lit("").alias(_ORD),
        F.lit(None).cast("date").alias(_D),
        F.col(spec.start),
        F.col(spec.end),
    )


def _one_row_per_key_and_snapshot(snap_side: DataFrame, keys: list[str]) -> DataFrame:
    """Snapshot rows with identical copies once and conflicting keys left out."""
    group = [*keys, _SIDE, _ORD]
    payload = [c for c in snap_side.columns if c not in group]
    return one_row_per_key(snap_side, keys, group, payload).select(*snap_side.columns).drop(LANDED_AT)


def split_history(history: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """(current rows with a key, every other row).  The second passes through."""
    is_current = (F.col(spec.flag) == 1) & _keys_present(spec)
    cols = list(spec.columns)
    return (
        history.where(is_current).select(*cols),
        history.where(~F.coalesce(is_current, F.lit(False))).select(*cols),
    )


def _versions(
    history: DataFrame | None, snapshots: DataFrame, spec: TableSpec, effective_date, check_dates: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """History current rows and opening snapshot rows of every key, with the
    first opening date and snapshot of the key and the next opening after
    each row; plus the rows that pass through untouched (or None).

    The date check is a filter, so it holds whatever columns are read later.
    """
    keys = list(spec.keys)
    rows = _snapshot_side(snapshots, spec, effective_date)
    group = [*keys, _SIDE, _ORD]
    payload = [c for c in rows.columns if c not in group]
    rows, n_rows = reduce_large_keys(rows, keys, group, payload)
    rows = rows.withColumn(_ROW, F.lit(-1).cast("long"))
    passthrough = None
    if history is not None:
        current, passthrough = split_history(history, spec)
        # Identical current rows of a key are kept once, different ones all stay.
        current = _history_side(current, spec).distinct().withColumn(_ROW, F.monotonically_increasing_id())
        rows = current.unionByName(rows, allowMissingColumns=True)
    rows = agreeing_rows(at_keys(rows, keys, n_rows), [*group, _ROW], payload).drop(LANDED_AT, _ROW)

    by_key = Window.partitionBy(*keys)
    in_order = Window.partitionBy(*keys).orderBy(_SIDE, _ORD)
    # Ordered windows first: the per-key ones then reuse the same sort.
    rows = (
        rows.withColumn(_VALS, _comparable(spec))
        .withColumn(_RN, F.row_number().over(in_order))
        .withColumn(_PREV, F.lag(_VALS).over(in_order))
        .withColumn(_NCUR, F.sum(1 - F.col(_SIDE)).over(by_key))
    )
    first_appearance = F.col(_RN) == F.col(_NCUR) + 1
    opens = (F.col(_SIDE) == SNAPSHOT_SIDE) & (
        (first_appearance & (F.col(_NCUR) >= 2)) | ~F.col(_VALS).eqNullSafe(F.col(_PREV))
    )
    versions = rows.withColumn(_OPENS, opens).where((F.col(_SIDE) == HISTORY_SIDE) | F.col(_OPENS))

    versions = (
        versions.withColumn(_NEXT, F.lead(_D).over(in_order))
        .withColumn(_NEXT_ORD, F.lead(_ORD).over(in_order))
        .withColumn(_FIRST_OPEN, F.min(F.when(F.col(_SIDE) == SNAPSHOT_SIDE, F.col(_D))).over(by_key))
        .withColumn(_FIRST_ORD, F.min(F.when(F.col(_SIDE) == SNAPSHOT_SIDE, F.col(_ORD))).over(by_key))
    )
    if check_dates:
        versions = versions.where(F.when(_bad_close(spec), _date_error(keys)).otherwise(F.lit(True)))
    return versions, passthrough


def _date_error(keys: list[str]) -> Column:
    key_text = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    first_open = F.col(_FIRST_OPEN).cast("string")
    return F.raise_error(
        F.concat(F.lit("snapshot date "), first_open, F.lit(f" {MERGE_DATE_ERROR}, key "), key_text)
    ).cast("boolean")


def merge(
    history: DataFrame | None,
    snapshots: DataFrame,
    spec: TableSpec = DEFAULT_SPEC,
    effective_date: dt.date | str | Column | None = None,
    diagnose: bool = False,
) -> DataFrame:
    """Apply raw snapshot rows to a history; returns the whole new history.

    ``snapshots`` holds ``snapshot_id`` and the record fields of
    one or more landed snapshots, uncleaned: identical rows count once, and
    rows without a key or of a key with two distinct rows in one snapshot are
    left out.  Rows that carry ``landed_at`` must agree in that as well.  Each snapshot takes effect on the date in its name unless
    ``effective_date`` is given.  ``history=None`` is a first load.

    With ``diagnose=True`` nothing is merged; the result is one row holding
    the first ``snapshot_id`` whose date precedes the start of a version it
    would close (NULL when the merge is valid).
    """
    versions, passthrough = _versions(history, snapshots, spec, effective_date, check_dates=not diagnose)
    if diagnose:
        return versions.where(_bad_close(spec)).agg(F.min(_FIRST_ORD).alias("snapshot_id"))

    is_hist = F.col(_SIDE) == HISTORY_SIDE
    closes = is_hist & F.col(_FIRST_OPEN).isNotNull()
    end = (
        F.when(closes, F.col(_FIRST_OPEN))
        .when(is_hist, F.col(spec.end))
        .otherwise(F.col(_NEXT))
    )
    start = F.when(is_hist, F.col(spec.start)).otherwise(F.col(_D))
    flag = (
        F.when(is_hist & ~closes, F.lit(1))
        .when(is_hist, F.lit(0))
        .when(F.col(_NEXT).isNull(), F.lit(1))
        .otherwise(F.lit(0))
    )
    merged = versions.select(
        *spec.fields,
        start.cast("date").alias(spec.start),
        end.cast("date").alias(spec.end),
        flag.cast("int").alias(spec.flag),
    )
    if passthrough is not None:
        merged = passthrough.unionByName(merged)
    # An empty country is stored as NULL, in older rows too.
    return merged.withColumn("country", blank_to_null(F.col("country"))) if "country" in spec.fields else merged


def change_log(
    history: DataFrame | None,
    snapshots: DataFrame,
    spec: TableSpec = DEFAULT_SPEC,
    effective_date: dt.date | str | Column | None = None,
) -> DataFrame:
    """What each applied snapshot changed: one row per version it opened or
    closed, from the same pass as :func:`merge`.

    Columns: ``snapshot_id``, the keys, ``action`` (``opened`` or
    ``closed``), and the version's ``eff_start_date`` and ``eff_end_date``
    after the merge.  Snapshots that change nothing leave no rows.
    """
    versions, _ = _versions(history, snapshots, spec, effective_date)
    keys = list(spec.keys)
    is_hist = F.col(_SIDE) == HISTORY_SIDE
    opened = versions.where(~is_hist).select(
        F.col(_ORD).alias("snapshot_id"), *keys, F.lit("opened").alias("action"),
        F.col(_D).alias(spec.start), F.col(_NEXT).alias(spec.end),
    )
    closed_history = versions.where(is_hist & F.col(_FIRST_OPEN).isNotNull()).select(
        F.col(_FIRST_ORD).alias("snapshot_id"), *keys, F.lit("closed").alias("action"),
        F.col(spec.start), F.col(_FIRST_OPEN).alias(spec.end),
    )
    closed_opened = versions.where(~is_hist & F.col(_NEXT_ORD).isNotNull()).select(
        F.col(_NEXT_ORD).alias("snapshot_id"), *keys, F.lit("closed").alias("action"),
        F.col(_D).alias(spec.start), F.col(_NEXT).alias(spec.end),
    )
    return opened.unionByName(closed_history).unionByName(closed_opened)


def _bad_close(spec: TableSpec) -> Column:
    closes = (F.col(_SIDE) == HISTORY_SIDE) & F.col(_FIRST_OPEN).isNotNull()
    return closes & (F.col(_FIRST_OPEN) < F.col(spec.start))


def first_invalid_snapshot(history: DataFrame | None, snapshots: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> str | None:
    """The first snapshot that cannot be merged (dated before a version it would close)."""
    if history is None:
        return None
    row = merge(history, snapshots, spec, diagnose=True).first()
    return None if row is None else row["snapshot_id"]


def initial_load(snapshot: DataFrame, spec: TableSpec = DEFAULT_SPEC, effective_date=None) -> DataFrame:
    """First history from one snapshot: every clean record opens a current version."""
    return merge(None, snapshot, spec, effective_date)


def classify_changes(history: DataFrame, snapshot: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """How one snapshot differs from the current history, per key.

    ``change``: ``new`` (snapshot only), ``absent`` (history only),
    ``unchanged`` (one distinct current row equal on every tracked field),
    else ``changed``, with ``changed_fields`` naming the tracked fields, in
    table order, on which the snapshot differs from at least one current row.
    """
    keys = list(spec.keys)
    current, _ = split_history(history, spec)
    snap = _one_row_per_key_and_snapshot(_snapshot_side(snapshot, spec, F.lit(None).cast("date")), keys)
    rows = _history_side(current, spec).distinct().unionByName(snap).repartition(*keys)
    by_key = Window.partitionBy(*keys)
    rows = rows.withColumn(_VALS, _comparable(spec)).withColumn(
        "_src", F.max(F.when(F.col(_SIDE) == SNAPSHOT_SIDE, F.col(_VALS))).over(by_key)
    )
    is_hist = F.col(_SIDE) == HISTORY_SIDE
    has_src = F.col("_src").isNotNull()
    diffs = [
        F.max(is_hist & has_src & ~F.col(_VALS)[f].eqNullSafe(F.col("_src")[f])).alias(f)
        for f in spec.tracked
    ]
    per_key = rows.groupBy(*keys).agg(
        F.sum(1 - F.col(_SIDE)).alias(_NCUR),
        F.max(F.col(_SIDE)).alias("_has_src"),
        *diffs,
    )
    any_diff = F.lit(False)
    for f in spec.tracked:
        any_diff = any_diff | F.col(f)
    change = (
        F.when(F.col(_NCUR) == 0, F.lit("new"))
        .when(F.col("_has_src") == HISTORY_SIDE, F.lit("absent"))
        .when((F.col(_NCUR) == 1) & ~any_diff, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    names = F.array(*[F.when(F.col(f), F.lit(f)) for f in spec.tracked])
    changed_fields = F.when(change == "changed", F.filter(names, lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<string>")
    )
    return per_key.select(*keys, change.alias("change"), changed_fields.alias("changed_fields"))
