"""Silver jobs: fold landed snapshots into the type-2 history and publish it.

The published history is Parquet partitioned by ``country``.  Every publish
goes through :func:`brewlake.sources.tables.replace_table`, so the old table
stays readable until the new one is in place, and the snapshots a publish
applied are written inside it (the processing mark) before the swap.  The
run ledger is appended after each publish; a run that stopped between the
two repairs the ledger from the published mark when it starts again, so no
snapshot is applied twice and none is lost.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.naming import file_name, has_valid_date
from brewlake.operators import scd2
from brewlake.operators.clean import one_snapshot
from brewlake.schema import DEFAULT_SPEC, HISTORY_COLUMNS, KEY, LEDGER_SCHEMA, SNAPSHOT_COLUMNS, TableSpec
from brewlake.session import ensure_checkpoint_dir, new_work_dir, read_input
from brewlake.sources import ledger as ledger_table
from brewlake.sources.tables import read_description, read_mark, read_table, replace_table, write_table

log = logging.getLogger("brewlake")

# Snapshot-name prefix of the first snapshot merged by default (February 2025).
DEFAULT_MERGE_PREFIX = "2025_02"


class SnapshotFailedError(RuntimeError):
    """A snapshot could not be applied; the ones before it were published."""

    def __init__(self, snapshot_id: str, applied: list[str], reason: str = "it precedes a version it would close"):
        super().__init__(f"snapshot {snapshot_id} could not be merged: {reason}; applied before it: {len(applied)}")
        self.snapshot_id = snapshot_id
        self.applied = applied


@dataclass
class RefreshResult:
    applied: list[str]
    late: list[str] = field(default_factory=list)
    repaired_ledger: list[str] = field(default_factory=list)


def _arrivals(snapshots: DataFrame) -> list[str]:
    """Snapshot names in landing order."""
    rows = snapshots.groupBy("snapshot_id").agg(F.min("landed_at").alias("landed_at")).collect()
    return [r["snapshot_id"] for r in sorted(rows, key=lambda r: (r["landed_at"], r["snapshot_id"]))]


def _in_arrival_order(arrivals: list[str], mark: str | None, recorded: set) -> tuple[list[str], list[str]]:
    """(applied, late) names when snapshots are applied as they arrive."""
    applied, late, running = [], [], mark
    for name in arrivals:
        f = f"{name}.json"
        if running is None or f > running:
            applied.append(name)
            running = f
        elif f not in recorded:
            late.append(name)
    return sorted(applied), late


def _snapshot_ids(df: DataFrame) -> list[str]:
    """Names of the snapshots in ``df``: one row per fetch run, a short list."""
    return sorted(r["snapshot_id"] for r in df.select("snapshot_id").distinct().collect())


def _description(spark: SparkSession, path: str) -> dict:
    text = read_description(spark, path)
    return json.loads(text) if text else {}


def spec_of(spark: SparkSession, path: str, spec: TableSpec | None = None) -> TableSpec:
    """How the history at ``path`` is keyed, tracked and named.

    A published history carries its own description, so later runs need not
    repeat it; asking for another one is an error.  Without either, the
    default applies.
    """
    stored = _description(spark, path).get("spec")
    if stored is None:
        return spec or DEFAULT_SPEC
    stored = TableSpec(**{name: tuple(v) if isinstance(v, list) else v for name, v in stored.items()})
    if spec is not None and spec != stored:
        raise ValueError(f"the history at {path} is kept as {stored}, not as {spec}")
    return stored


def withdrawn_snapshots(spark: SparkSession, path: str) -> list[str]:
    """Snapshots taken back out of the history at ``path``."""
    return _description(spark, path).get("withdrawn", [])


def publish_history(
    history: DataFrame, path: str, spec: TableSpec = DEFAULT_SPEC, marks=None, fault=None, withdrawn: list[str] | None = None
) -> None:
    """Replace the history at ``path``, with its description and the snapshots just applied."""
    if withdrawn is None:
        withdrawn = withdrawn_snapshots(history.sparkSession, path)
    description = json.dumps({"spec": asdict(spec), "withdrawn": withdrawn})
    replace_table(history.select(*spec.columns), path, spec.partition_by, marks=marks, fault=fault, description=description)


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The history at ``path`` under its own column names, or None before the first load."""
    return read_table(spark, path, spec_of(spark, path).schema)


def refresh_snapshot(
    spark: SparkSession,
    snapshots: DataFrame,
    snapshot_id: str | None,
    silver_path: str,
    spec: TableSpec | None = None,
) -> None:
    """Merge one named snapshot into the history at ``silver_path`` and publish.

    No name is an error, and so is one that no row carries: marking it as
    applied would hide the real snapshot later.  A snapshot lacking a record field is rejected
    (naming it) before anything is written; extra fields are dropped.  A
    missing table is a first load; an unreadable one is an error.
    """
    if not snapshot_id:
        raise ValueError("a snapshot name is required")
    spec = spec_of(spark, silver_path, spec)
    source = one_snapshot(snapshots, snapshot_id)
    scd2.conform(source, spec)
    if source.isEmpty():
        raise ValueError(f"no rows of snapshot {snapshot_id}")
    history = read_history(spark, silver_path)
    merged = scd2.merge(history, source, spec)
    publish_history(merged, silver_path, spec, marks=[snapshot_id])


def refresh_from_bronze(
    spark: SparkSession, bronze_root: str, snapshot_id: str | None, silver_path: str, spec: TableSpec | None = None
) -> None:
    """Merge one landed bronze snapshot into the history and publish.

    A snapshot in which no record carries some record field is rejected,
    naming the fields, before anything is written: reading it would turn the
    missing field into NULLs and close every version.
    """
    from brewlake.sources import bronze

    if not snapshot_id:
        raise ValueError("a snapshot name is required")
    fields = spec_of(spark, silver_path, spec).fields
    missing = [f for e in bronze.catalogue(spark, bronze_root) if e["snapshot_id"] == snapshot_id for f in bronze.lacking(e, fields)]
    if missing:
        raise scd2.MissingColumnsError(f"snapshot {snapshot_id} lacks record field(s): {', '.join(missing)}")
    refresh_snapshot(spark, bronze.read_bronze(spark, bronze_root, [snapshot_id]), snapshot_id, silver_path, spec)


def refresh_incremental(
    spark: SparkSession,
    snapshots: DataFrame,
    silver_path: str,
    ledger_path: str,
    spec: TableSpec | None = None,
    history: DataFrame | None = None,
    fault=None,
    arrival_order: bool = False,
    arrivals: list[str] | None = None,
    names: list[str] | None = None,
    unfit: dict[str, str] | None = None,
) -> RefreshResult:
    """Apply every snapshot named after the ledger mark, in one pass, and publish.

    ``history`` overrides the table at ``silver_path`` as the starting point.
    Snapshots named at or before the mark that the ledger never recorded are
    skipped and reported in ``late``.  If a snapshot cannot be merged, those
    before it are published and recorded, then :class:`SnapshotFailedError`
    names it.  That holds for a name without a valid date too, and for those in
    ``unfit``, which gives the reason for each.  With ``arrival_order`` snapshots
    count in landing order, or in that of ``arrivals``, and one named before
    another applied earlier is late.  ``names`` are all landed
    snapshots, where they are known without reading ``snapshots``.
    ``fault(step)`` lets tests stop the run at ``staged``, ``backed_up`` and
    ``published``.
    """
    spec = spec_of(spark, silver_path, spec)
    ledger = ledger_table.read_ledger(spark, ledger_path)
    recorded = ledger_table.recorded_files(ledger)
    # A publish whose ledger append never happened: record it now.
    published = read_mark(spark, silver_path) if history is None else []
    repaired = [s for s in published if f"{s}.json" not in recorded]
    ledger_table.append_entries(spark, ledger_path, repaired)
    recorded |= {f"{s}.json" for s in repaired}
    mark = max(recorded) if recorded else None

    if arrival_order or arrivals is not None:
        pending, late = _in_arrival_order(_arrivals(snapshots) if arrivals is None else arrivals, mark, recorded)
    else:
        names = _snapshot_ids(snapshots) if names is None else sorted(names)
        pending = [s for s in names if mark is None or f"{s}.json" > mark]
        late = [s for s in names if mark is not None and f"{s}.json" <= mark and f"{s}.json" not in recorded]
    if late:
        log.warning("silver: late, not applied: %s", ", ".join(late))
    result = RefreshResult(applied=[], late=late, repaired_ledger=repaired)
    reasons = {s: "its name has no valid date" for s in pending if not has_valid_date(s)} | (unfit or {})
    stop = min((s for s in pending if s in reasons), default=None)
    if stop is not None:
        pending = [s for s in pending if s < stop]
    if not pending:
        if stop is not None:
            raise SnapshotFailedError(stop, [], reasons[stop])
        return result

    start = history if history is not None else read_history(spark, silver_path)
    todo = snapshots.where(F.col("snapshot_id").isin(pending))
    try:
        publish_history(scd2.merge(start, todo, spec), silver_path, spec, marks=pending, fault=fault)
    except Exception as error:
        if scd2.MERGE_DATE_ERROR not in str(error):
            raise
        # Find the first snapshot that cannot be merged; publish those before it.
        bad = scd2.first_invalid_snapshot(start, todo, spec)
        if bad is None:
            raise
        before = [s for s in pending if s < bad]
        if before:
            prefix = snapshots.where(F.col("snapshot_id").isin(before))
            publish_history(scd2.merge(start, prefix, spec), silver_path, spec, marks=before, fault=fault)
            _record(spark, before, ledger_path, fault)
        result.applied = before
        raise SnapshotFailedError(bad, before) from error
    _record(spark, pending, ledger_path, fault)
    result.applied = pending
    if stop is not None:
        raise SnapshotFailedError(stop, pending, reasons[stop])
    return result


def _record(spark, names, ledger_path, fault) -> None:
    if fault:
        fault("published")
    ledger_table.append_entries(spark, ledger_path, names)


def rebuild(spark: SparkSession, snapshots: DataFrame, silver_path: str, spec: TableSpec | None = None) -> None:
    """Rebuild the history from every landed snapshot, late ones included."""
    spec = spec_of(spark, silver_path, spec)
    names = _snapshot_ids(snapshots)
    publish_history(scd2.merge(None, snapshots, spec), silver_path, spec, marks=names, withdrawn=[])


def _replay_keys(
    history: DataFrame, base: DataFrame | None, snapshots: DataFrame, applied: list[str], changed: list[str], spec: TableSpec
) -> DataFrame:
    """``history`` with every key that the ``changed`` snapshots mention built anew.

    Those keys start from ``base`` and see the ``applied`` snapshots; all other
    rows stay as they are.  Keys are picked from the merged versions, which are
    few; picking them from the snapshots would move and sort every landed row
    once more.
    """
    ensure_checkpoint_dir(snapshots.sparkSession)
    keys = list(spec.keys)
    touched = snapshots.where(F.col("snapshot_id").isin(changed)).select(*keys).distinct()
    # The checkpoint keeps Spark from moving the join back to the snapshot rows.
    merged = scd2.merge(base, snapshots.where(F.col("snapshot_id").isin(applied)), spec).checkpoint()
    replayed = merged.join(touched, keys, "left_semi")
    return history.join(touched, keys, "left_anti").select(*spec.columns).unionByName(replayed.select(*spec.columns))


def withdraw(
    spark: SparkSession, snapshots: DataFrame, snapshot_id: str, silver_path: str, ledger_path: str, base: DataFrame | None = None
) -> None:
    """Take an applied snapshot back out of the history, as if it had never been merged.

    ``snapshots`` holds every landed snapshot and ``base`` the history before
    the first of them, if there was one.  Only keys that the snapshot mentions
    are merged again, without it.  The ledger keeps the snapshot, so later runs
    do not apply it again; withdrawing it twice changes nothing.  A name that
    was never applied is an error.
    """
    spec = spec_of(spark, silver_path)
    recorded = ledger_table.recorded_files(ledger_table.read_ledger(spark, ledger_path))
    applied = [s for s in _snapshot_ids(snapshots) if f"{s}.json" in recorded]
    if snapshot_id not in applied:
        raise ValueError(f"snapshot {snapshot_id} was never applied")
    withdrawn = withdrawn_snapshots(spark, silver_path)
    if snapshot_id in withdrawn:
        return
    withdrawn = sorted([*withdrawn, snapshot_id])
    left = [s for s in applied if s not in withdrawn]
    history = _replay_keys(read_history(spark, silver_path), base, snapshots, left, [snapshot_id], spec)
    publish_history(history, silver_path, spec, marks=read_mark(spark, silver_path), withdrawn=withdrawn)


def backfill(
    spark: SparkSession, snapshots: DataFrame, late: list[str], silver_path: str, ledger_path: str, base: DataFrame | None = None
) -> list[str]:
    """Put late snapshots into their place in the history, as if they had arrived in time.

    ``snapshots`` and ``base`` are as for :func:`withdraw`.  Snapshots that the
    ledger has already are left alone.  Returns the names put in place.
    """
    spec = spec_of(spark, silver_path)
    recorded = ledger_table.recorded_files(ledger_table.read_ledger(spark, ledger_path))
    names = _snapshot_ids(snapshots)
    new = [s for s in names if s in late and f"{s}.json" not in recorded]
    if new:
        withdrawn = withdrawn_snapshots(spark, silver_path)
        applied = [s for s in names if s in new or (f"{s}.json" in recorded and s not in withdrawn)]
        history = _replay_keys(read_history(spark, silver_path), base, snapshots, applied, new, spec)
        publish_history(history, silver_path, spec, marks=sorted({*read_mark(spark, silver_path), *new}))
        ledger_table.append_entries(spark, ledger_path, new)
    return new


# -- named jobs over the input tables -------------------------------------------------


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brewery_snapshots")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_history")


def first_snapshot(snapshots: DataFrame, prefix: str = "") -> str | None:
    """The smallest snapshot name starting with ``prefix``."""
    rows = snapshots.where(F.col("snapshot_id").startswith(prefix)) if prefix else snapshots
    row = rows.agg(F.min("snapshot_id").alias("s")).first()
    return None if row is None else row["s"]


def scd2_initial_load(spark: SparkSession, data_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """The first history built from one snapshot (default: the earliest)."""
    snaps = _snapshots(spark, data_dir)
    snapshot_id = snapshot_id or first_snapshot(snaps)
    return scd2.initial_load(one_snapshot(snaps, snapshot_id)).select(*HISTORY_COLUMNS)


def scd2_merge(spark: SparkSession, data_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """The history after merging one snapshot (default: the first of February 2025)."""
    snaps = _snapshots(spark, data_dir)
    snapshot_id = snapshot_id or first_snapshot(snaps, DEFAULT_MERGE_PREFIX)
    return scd2.merge(_history(spark, data_dir), one_snapshot(snaps, snapshot_id)).select(*HISTORY_COLUMNS)


def change_classification(spark: SparkSession, data_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """How one snapshot differs from the current history, per brewery."""
    snaps = _snapshots(spark, data_dir)
    snapshot_id = snapshot_id or first_snapshot(snaps, DEFAULT_MERGE_PREFIX)
    return scd2.classify_changes(_history(spark, data_dir), one_snapshot(snaps, snapshot_id))


def _seed_lake(spark: SparkSession, data_dir: str, name: str, history: bool = True, ledger: bool = True) -> dict:
    """A fresh lake folder holding copies of the stored history and ledger."""
    root = new_work_dir(spark, name)
    paths = {"root": root, "silver": f"{root}/silver/brewery", "ledger": f"{root}/silver/run_ledger",
             "gold": f"{root}/gold/brewery", "bronze": f"{root}/bronze"}
    if history:
        write_table(_history(spark, data_dir).select(*HISTORY_COLUMNS), paths["silver"], ("country",))
    if ledger:
        write_table(read_input(spark, data_dir, "run_ledger").select(*LEDGER_SCHEMA.fieldNames()), paths["ledger"])
    return paths


def silver_snapshot_refresh(spark: SparkSession, data_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """Publish the history after merging one named snapshot (default: first of February 2025)."""
    snaps = _snapshots(spark, data_dir)
    snapshot_id = snapshot_id or first_snapshot(snaps, DEFAULT_MERGE_PREFIX)
    lake = _seed_lake(spark, data_dir, "silver-snapshot-refresh", ledger=False)
    refresh_snapshot(spark, snaps, snapshot_id, lake["silver"])
    return read_history(spark, lake["silver"])


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history after applying every snapshot named after the ledger mark."""
    lake = _seed_lake(spark, data_dir, "silver-incremental-refresh", history=False)
    refresh_incremental(spark, _snapshots(spark, data_dir), lake["silver"], lake["ledger"],
                        history=_history(spark, data_dir))
    out = read_history(spark, lake["silver"])
    return out if out is not None else _history(spark, data_dir).select(*HISTORY_COLUMNS)


def snapshot_withdrawal(spark: SparkSession, data_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """The published history after one applied snapshot is taken back (default: the first of March 2025)."""
    snaps, history = _snapshots(spark, data_dir), _history(spark, data_dir)
    lake = _seed_lake(spark, data_dir, "snapshot-withdrawal", history=False)
    refresh_incremental(spark, snaps, lake["silver"], lake["ledger"], history=history)
    withdraw(spark, snaps, snapshot_id or first_snapshot(snaps, "2025_03"), lake["silver"], lake["ledger"], base=history)
    return read_history(spark, lake["silver"])


def late_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after snapshots that a refresh in arrival order skipped are put in their place."""
    snaps, history = _snapshots(spark, data_dir), _history(spark, data_dir)
    lake = _seed_lake(spark, data_dir, "late-backfill", history=False)
    mark = ledger_table.last_file(ledger_table.read_ledger(spark, lake["ledger"]))
    result = refresh_incremental(spark, snaps, lake["silver"], lake["ledger"], history=history, arrival_order=True)
    late = [s for s in result.late if mark is None or f"{s}.json" > mark]
    log.warning("silver: late and before the mark, stay out: %s", ", ".join(s for s in result.late if s not in late) or "none")
    backfill(spark, snaps, late, lake["silver"], lake["ledger"], base=history)
    return read_history(spark, lake["silver"])


# Fields of a brewery that tell how to reach it.
CONTACT_FIELDS = ("name", "phone", "website_url")


def contact_history(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[str, ...] = (KEY,),
    tracked: tuple[str, ...] = CONTACT_FIELDS,
    names: tuple[str, str, str] = ("valid_from", "valid_to", "is_current"),
) -> DataFrame:
    """A history of the chosen fields under the chosen column names, built from every snapshot.

    It is published in two runs; the second takes keys, fields and names from the table itself.
    """
    spec = TableSpec(keys=keys, fields=keys + tracked, start=names[0], end=names[1], flag=names[2], partition_by=())
    snaps = _snapshots(spark, data_dir)
    scd2.conform(snaps, spec)
    chosen = snaps.select("snapshot_id", *spec.fields)
    root = new_work_dir(spark, "contact-history")
    first = first_snapshot(snaps)
    refresh_incremental(spark, one_snapshot(chosen, first), f"{root}/contacts", f"{root}/ledger", spec)
    refresh_incremental(spark, chosen, f"{root}/contacts", f"{root}/ledger")
    return read_history(spark, f"{root}/contacts")


def snapshot_replay_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that two ways of applying the pending snapshots give, with how often each has it.

    One way merges all of them in one pass, the other one after the other.
    Unequal counts in a row are a difference between the two.
    """
    pending = pending_snapshots(spark, data_dir)
    at_once = scd2.merge(_history(spark, data_dir), pending)
    stepwise = _history(spark, data_dir)
    root = new_work_dir(spark, "stepwise")
    path = f"{root}/history"
    # With a folder for each snapshot, a step reads the rows of its own snapshot only.
    pending.write.partitionBy("snapshot_id").parquet(f"{root}/pending")
    apart = spark.read.schema(pending.schema).parquet(f"{root}/pending")
    for name in _snapshot_ids(pending):
        # Publishing each step cuts the plan, which would double with every merge.
        publish_history(scd2.merge(stepwise, one_snapshot(apart, name)), path)
        stepwise = read_history(spark, path)
    return compare_rows(at_once, stepwise, "one_pass_rows", "stepwise_rows")


def compare_rows(left: DataFrame, right: DataFrame, left_count: str, right_count: str) -> DataFrame:
    """Each different row of two histories with its number of copies in either."""
    def counted(df: DataFrame, n_left: int, n_right: int) -> DataFrame:
        return df.select(*HISTORY_COLUMNS, F.lit(n_left).alias(left_count), F.lit(n_right).alias(right_count))

    both = counted(left, 1, 0).unionByName(counted(right, 0, 1))
    return both.groupBy(*HISTORY_COLUMNS).agg(F.sum(left_count).alias(left_count), F.sum(right_count).alias(right_count))


def ledger_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run ledger after an incremental run: old rows plus one per applied snapshot."""
    lake = _seed_lake(spark, data_dir, "ledger-after-refresh", history=False)
    refresh_incremental(spark, _snapshots(spark, data_dir), lake["silver"], lake["ledger"],
                        history=_history(spark, data_dir))
    return ledger_table.read_ledger(spark, lake["ledger"])


def silver_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rebuilt from every landed snapshot, without earlier history."""
    root = new_work_dir(spark, "silver-full-rebuild")
    rebuild(spark, _snapshots(spark, data_dir), f"{root}/silver/brewery")
    return read_history(spark, f"{root}/silver/brewery")


class StopRun(Exception):
    """Raised by a fault hook to stop a run at a chosen step."""


def silver_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """An incremental run stopped during the write, between the swap's renames
    and between publishing and the ledger append, restarted until it completes."""
    lake = _seed_lake(spark, data_dir, "silver-restart")
    snaps = _snapshots(spark, data_dir)
    for stop_at in ("staged", "backed_up", "published", None):
        def fault(step, stop_at=stop_at):
            if step == stop_at:
                raise StopRun(step)
        try:
            refresh_incremental(spark, snaps, lake["silver"], lake["ledger"], fault=fault)
        except StopRun:
            continue
    return read_history(spark, lake["silver"])


def history_partition_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history written partitioned by country and read back with its declared schema."""
    root = new_work_dir(spark, "history-roundtrip")
    write_table(_history(spark, data_dir).select(*HISTORY_COLUMNS), f"{root}/history", ("country",))
    return read_history(spark, f"{root}/history")


def compact_in_place(spark: SparkSession, silver_path: str, partition_by=("country",)) -> None:
    """Replace the history at ``silver_path`` by its distinct rows, swapping safely.

    ``partition_by`` is the table's layout, kept as it is.
    """
    history = read_history(spark, silver_path)
    if history is None:
        raise FileNotFoundError(silver_path)
    replace_table(
        history.distinct(), silver_path, partition_by, marks=read_mark(spark, silver_path), description=read_description(spark, silver_path)
    )


def history_compaction_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history without exact duplicate rows, published over itself."""
    root = new_work_dir(spark, "history-compaction")
    path = f"{root}/silver/brewery"
    # The stored history is one unpartitioned table; compaction keeps that layout.
    write_table(_history(spark, data_dir).select(*HISTORY_COLUMNS), path)
    compact_in_place(spark, path, partition_by=())
    return read_history(spark, path)


# -- reference SQL ---------------------------------------------------------------------

def _merge_sql() -> str:
    from brewlake.plans._sql import CLEAN_CTE, FIELDS, HISTORY, any_distinct, prefixed

    return f"""
WITH {CLEAN_CTE},
src AS (SELECT * FROM clean WHERE snapshot_id = (SELECT min(snapshot_id) FROM brewery_snapshots
                                                 WHERE starts_with(snapshot_id, '{DEFAULT_MERGE_PREFIX}'))),
dd AS (SELECT CAST(strptime(substr(min(snapshot_id), 1, 10), '%Y_%m_%d') AS DATE) AS d
       FROM brewery_snapshots WHERE starts_with(snapshot_id, '{DEFAULT_MERGE_PREFIX}')),
cur AS (SELECT DISTINCT {HISTORY} FROM silver_history WHERE flag = 1 AND id IS NOT NULL),
pass AS (SELECT {HISTORY} FROM silver_history WHERE NOT (flag = 1 AND id IS NOT NULL)),
ncur AS (SELECT id, count(*) AS n FROM cur GROUP BY id),
same AS (SELECT c.id FROM cur AS c JOIN ncur ON ncur.id = c.id JOIN src AS s ON s.id = c.id
         WHERE ncur.n = 1 AND NOT {any_distinct("c", "s", blank_country=True)}),
closing AS (SELECT * FROM cur WHERE id IN (SELECT id FROM src) AND id NOT IN (SELECT id FROM same)),
kept AS (SELECT * FROM cur WHERE id NOT IN (SELECT id FROM closing))
SELECT * FROM pass
UNION ALL SELECT * FROM kept
UNION ALL SELECT {FIELDS}, eff_start_date, (SELECT d FROM dd), 0 FROM closing
UNION ALL SELECT {prefixed("src")}, (SELECT d FROM dd), CAST(NULL AS DATE), 1 FROM src
          WHERE id NOT IN (SELECT id FROM same)
"""


def _rebuild_sql(first_only: bool = False) -> str:
    from brewlake.plans._sql import CLEAN_CTE, FIELDS, TRACKED_FIELDS

    changed = " OR ".join(f"{f} IS DISTINCT FROM lag({f}) OVER w" for f in TRACKED_FIELDS)
    scope = "WHERE snapshot_id = (SELECT min(snapshot_id) FROM clean)" if first_only else ""
    return f"""
WITH {CLEAN_CTE},
s AS (SELECT *, CAST(strptime(substr(snapshot_id, 1, 10), '%Y_%m_%d') AS DATE) AS d FROM clean {scope}),
m AS (SELECT *, (lag(snapshot_id) OVER w IS NULL OR {changed}) AS opens FROM s
      WINDOW w AS (PARTITION BY id ORDER BY snapshot_id)),
o AS (SELECT * FROM m WHERE opens)
SELECT {FIELDS}, d AS eff_start_date, lead(d) OVER v AS eff_end_date,
       CAST(CASE WHEN lead(d) OVER v IS NULL THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM o WINDOW v AS (PARTITION BY id ORDER BY snapshot_id)
"""


def _classification_sql() -> str:
    from brewlake.plans._sql import CLEAN_CTE, HISTORY, TRACKED_FIELDS

    diffs = ", ".join(
        f"bool_or(c.id IS NOT NULL AND s.id IS NOT NULL AND {'NULLIF(c.country, {q}{q})'.format(q=chr(39)) if f == 'country' else 'c.' + f} IS DISTINCT FROM s.{f}) AS d_{f}"
        for f in TRACKED_FIELDS
    )
    names = ", ".join(f"CASE WHEN d_{f} THEN '{f}' END" for f in TRACKED_FIELDS)
    return f"""
WITH {CLEAN_CTE},
src AS (SELECT * FROM clean WHERE snapshot_id = (SELECT min(snapshot_id) FROM brewery_snapshots
                                                 WHERE starts_with(snapshot_id, '{DEFAULT_MERGE_PREFIX}'))),
cur AS (SELECT DISTINCT {HISTORY} FROM silver_history WHERE flag = 1 AND id IS NOT NULL),
j AS (SELECT coalesce(c.id, s.id) AS id, count(c.id) AS n, bool_or(s.id IS NOT NULL) AS has_src, {diffs}
      FROM cur AS c FULL JOIN src AS s ON c.id = s.id GROUP BY 1),
k AS (SELECT id, CASE WHEN n = 0 THEN 'new' WHEN NOT has_src THEN 'absent'
                      WHEN n = 1 AND NOT ({" OR ".join(f"d_{f}" for f in TRACKED_FIELDS)}) THEN 'unchanged'
                      ELSE 'changed' END AS change,
             list_filter([{names}], lambda x: x IS NOT NULL) AS fields FROM j)
SELECT id, change, CASE WHEN change = 'changed' THEN fields ELSE CAST([] AS VARCHAR[]) END AS changed_fields FROM k
"""


# An empty country is stored as NULL, in rows of the old history too.
MERGED_HISTORY_SQL = (
    "SELECT " + ", ".join("NULLIF(country, '') AS country" if c == "country" else c for c in HISTORY_COLUMNS)
    + f" FROM ({_merge_sql()}) AS merged"
)
REBUILT_HISTORY_SQL = _rebuild_sql()
FIRST_LOAD_SQL = _rebuild_sql(first_only=True)
CHANGE_CLASSES_SQL = _classification_sql()
PARTITION_ROUNDTRIP_SQL = (
    "SELECT " + ", ".join("NULLIF(country, '') AS country" if c == "country" else c for c in HISTORY_COLUMNS)
    + " FROM silver_history"
)
DISTINCT_HISTORY_SQL = "SELECT DISTINCT * FROM silver_history"
PUBLISHED_MERGE_SQL = MERGED_HISTORY_SQL


def pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the snapshots named after the ledger mark (all when the ledger is empty)."""
    snaps = _snapshots(spark, data_dir)
    mark = ledger_table.last_file(read_input(spark, data_dir, "run_ledger"))
    return snaps if mark is None else snaps.where(file_name(F.col("snapshot_id")) > F.lit(mark))


def snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after applying every pending snapshot in one pass, unpublished.

    Equal to merging the pending snapshots one at a time in name order.
    """
    return scd2.merge(_history(spark, data_dir), pending_snapshots(spark, data_dir)).select(*HISTORY_COLUMNS)


def new_keys_in_snapshot(spark: SparkSession, data_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """Clean rows of one snapshot whose id has no version at all in the history
    (default snapshot: the first of February 2025).

    The history's ids are deduplicated before the anti-join, so the join
    shuffles one row per id.
    """
    from brewlake.operators.clean import clean_snapshots

    snaps = _snapshots(spark, data_dir)
    snapshot_id = snapshot_id or first_snapshot(snaps, DEFAULT_MERGE_PREFIX)
    known = _history(spark, data_dir).where(F.col("id").isNotNull()).select("id").distinct()
    return clean_snapshots(one_snapshot(snaps, snapshot_id)).join(known, "id", "left_anti").select(*SNAPSHOT_COLUMNS)


def _new_keys_sql() -> str:
    from brewlake.plans._sql import CLEAN_CTE, SNAPSHOT

    return f"""
WITH {CLEAN_CTE}
SELECT {SNAPSHOT} FROM clean
WHERE snapshot_id = (SELECT min(snapshot_id) FROM brewery_snapshots WHERE starts_with(snapshot_id, '{DEFAULT_MERGE_PREFIX}'))
  AND id NOT IN (SELECT id FROM silver_history WHERE id IS NOT NULL)
"""


NEW_KEYS_SQL = _new_keys_sql()


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the pending snapshots changes: one row per version each
    snapshot opens or closes (the audit trail of an incremental run)."""
    return scd2.change_log(_history(spark, data_dir), pending_snapshots(spark, data_dir))
