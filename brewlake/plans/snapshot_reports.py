"""Reports over landed snapshots: cleaning, profiling, change counts,
presence, quality, naming and the processing mark.

Snapshots are ordered by name (``snapshot_id``), which is time order.  The
list of snapshots has one row per fetch run, so it grows with time, not with
the data; joins against it are left to adaptive execution, which broadcasts
it once its measured size is known to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.naming import file_name, snapshot_date, snapshot_time, strip_extension
from brewlake.functions.rules import REQUIRED_FIELDS, failed_rules, is_missing, record_rules
from brewlake.functions.values import blank_to_null, record_struct
from brewlake.operators.clean import (
    COPIES,
    clean_snapshots,
    distinct_rows,
    key_counts,
    quarantined_rows,
)
from brewlake.plans._sql import CLEAN_CTE, SNAPSHOT, any_distinct
from brewlake.schema import SNAPSHOT_COLUMNS, TRACKED_FIELDS
from brewlake.session import read_input
from brewlake.sources.quarantine import write_quarantine


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brewery_snapshots")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_ledger")


def snapshot_order(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id`` and its 1-based ``position`` in name order."""
    ids = snapshots.select("snapshot_id").distinct()
    return ids.withColumn("position", F.row_number().over(Window.orderBy("snapshot_id")))


def _changed_vs_previous(clean: DataFrame) -> DataFrame:
    """Clean rows with ``_prev_sid`` and ``_prev`` (tracked values) of the
    previous appearance of the same id.  Clean rows are already partitioned
    by id, so the window adds no shuffle."""
    w = Window.partitionBy("id").orderBy("snapshot_id")
    vals = record_struct(TRACKED_FIELDS)
    return (
        clean.withColumn("_vals", vals)
        .withColumn("_prev_sid", F.lag("snapshot_id").over(w))
        .withColumn("_prev", F.lag("_vals").over(w))
    )


# -- cleaning ---------------------------------------------------------------------

CLEAN_ROWS_SQL = f"WITH {CLEAN_CTE} SELECT {SNAPSHOT} FROM clean"


def snapshot_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per (snapshot_id, id), the form the merge accepts; the
    withheld rows go to the ``snapshot_rows`` quarantine side table."""
    snaps = _snapshots(spark, data_dir)
    write_quarantine(quarantined_rows(snaps), "snapshot_rows")
    return clean_snapshots(snaps)


QUARANTINED_ROWS_SQL = f"""
WITH d AS (SELECT {SNAPSHOT}, count(*) AS copies FROM brewery_snapshots GROUP BY ALL),
n AS (SELECT *, count(*) OVER (PARTITION BY snapshot_id, id) AS k FROM d WHERE id IS NOT NULL)
SELECT {SNAPSHOT}, 'null_id' AS reason, copies FROM d WHERE id IS NULL
UNION ALL SELECT {SNAPSHOT}, 'conflicting_id' AS reason, copies FROM n WHERE k > 1
"""


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshot rows withheld from the merge, with the reason,
    written as the ``snapshot_rows`` quarantine side table."""
    return write_quarantine(quarantined_rows(_snapshots(spark, data_dir)), "snapshot_rows")


# -- profiling ---------------------------------------------------------------------

INVENTORY_SQL = f"""
WITH d AS (SELECT {SNAPSHOT}, count(*) AS copies FROM brewery_snapshots GROUP BY ALL),
k AS (SELECT snapshot_id, id, sum(copies) AS rows, count(*) AS drows FROM d GROUP BY snapshot_id, id)
SELECT snapshot_id, CAST(sum(rows) AS BIGINT) AS row_count, CAST(sum(drows) AS BIGINT) AS distinct_rows,
  CAST(coalesce(sum(rows) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_id_rows,
  count(id) AS distinct_ids,
  count(*) FILTER (WHERE id IS NOT NULL AND rows > 1) AS repeated_ids,
  count(*) FILTER (WHERE id IS NOT NULL AND drows > 1) AS conflicting_ids,
  count(id) - count(*) FILTER (WHERE id IS NOT NULL AND drows > 1) AS clean_ids
FROM k GROUP BY snapshot_id
"""


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: rows, distinct rows, NULL-id rows, ids, repeated, conflicting and clean ids."""
    k = key_counts(_snapshots(spark, data_dir))
    has_id = F.col("id").isNotNull()
    return k.groupBy("snapshot_id").agg(
        F.sum("rows").cast("long").alias("row_count"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("rows"))), F.lit(0)).cast("long").alias("null_id_rows"),
        F.count("id").alias("distinct_ids"),
        F.count(F.when(has_id & (F.col("rows") > 1), 1)).alias("repeated_ids"),
        F.count(F.when(has_id & (F.col("distinct_rows") > 1), 1)).alias("conflicting_ids"),
        (F.count("id") - F.count(F.when(has_id & (F.col("distinct_rows") > 1), 1))).alias("clean_ids"),
    )


DUPLICATE_KEYS_SQL = f"""
WITH d AS (SELECT {SNAPSHOT}, count(*) AS copies FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY ALL)
SELECT snapshot_id, id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM d GROUP BY snapshot_id, id HAVING sum(copies) > 1
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids repeated within a snapshot and whether the repeats agree."""
    k = key_counts(_snapshots(spark, data_dir)).where(F.col("id").isNotNull() & (F.col("rows") > 1))
    return k.select(
        "snapshot_id",
        "id",
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


COUNTS_PER_SNAPSHOT_SQL = f"""
WITH {CLEAN_CTE}
SELECT snapshot_id, brewery_type, country, count(*) AS brewery_count FROM clean GROUP BY 1, 2, 3
"""


def snapshot_counts_by_type_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries per type and country as each snapshot reports them."""
    clean = clean_snapshots(_snapshots(spark, data_dir))
    return clean.groupBy("snapshot_id", "brewery_type", "country").agg(F.count(F.lit(1)).alias("brewery_count"))


# -- changes between snapshots -------------------------------------------------------

_ORDER_CTE = """
s AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS r
      FROM (SELECT DISTINCT snapshot_id FROM brewery_snapshots) AS x),
c AS (SELECT clean.*, s.r FROM clean JOIN s USING (snapshot_id))
"""

DIFF_COUNTS_SQL = f"""
WITH {CLEAN_CTE}, {_ORDER_CTE}
SELECT s.snapshot_id, p.snapshot_id AS previous_id,
  (SELECT count(*) FROM c AS a LEFT JOIN c AS b ON b.id = a.id AND b.r = a.r - 1 WHERE a.r = s.r AND b.id IS NULL) AS new_ids,
  (SELECT count(*) FROM c AS a JOIN c AS b ON b.id = a.id AND b.r = a.r - 1 WHERE a.r = s.r AND {any_distinct("a", "b")}) AS changed_ids,
  (SELECT count(*) FROM c AS a JOIN c AS b ON b.id = a.id AND b.r = a.r - 1 WHERE a.r = s.r AND NOT {any_distinct("a", "b")}) AS unchanged_ids,
  (SELECT count(*) FROM c AS b LEFT JOIN c AS a ON a.id = b.id AND a.r = b.r + 1 WHERE b.r = s.r - 1 AND a.id IS NULL) AS missing_ids
FROM s JOIN s AS p ON p.r = s.r - 1
"""


def snapshot_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed, unchanged and missing breweries against the previous snapshot.

    Each clean row learns its id's previous and next appearance from one
    window over the id partitioning; an appearance right after the previous
    snapshot is changed or unchanged, any other is new, and an appearance not
    followed by one in the next snapshot marks the id missing there.
    """
    snaps = _snapshots(spark, data_dir)
    order = snapshot_order(snaps)
    clean = clean_snapshots(snaps).join(order, "snapshot_id")
    w = Window.partitionBy("id").orderBy("position")
    vals = record_struct(TRACKED_FIELDS)
    rows = (
        clean.withColumn("_vals", vals)
        .withColumn("_prev_pos", F.lag("position").over(w))
        .withColumn("_prev", F.lag("_vals").over(w))
        .withColumn("_next_pos", F.lead("position").over(w))
    )
    follows = F.col("_prev_pos") == F.col("position") - 1
    same = F.col("_vals").eqNullSafe(F.col("_prev"))
    here = rows.groupBy("position").agg(
        F.count(F.when(~F.coalesce(follows, F.lit(False)), 1)).alias("new_ids"),
        F.count(F.when(follows & ~same, 1)).alias("changed_ids"),
        F.count(F.when(follows & same, 1)).alias("unchanged_ids"),
    )
    gone = (
        rows.where(F.col("_next_pos").isNull() | (F.col("_next_pos") > F.col("position") + 1))
        .groupBy((F.col("position") + 1).alias("position"))
        .agg(F.count(F.lit(1)).alias("missing_ids"))
    )
    prev = order.select((F.col("position") + 1).alias("position"), F.col("snapshot_id").alias("previous_id"))
    compared = order.join(prev, "position")
    zero = F.lit(0).cast("long")
    return (
        compared.join(here, "position", "left")
        .join(gone, "position", "left")
        .select(
            "snapshot_id",
            "previous_id",
            F.coalesce("new_ids", zero).alias("new_ids"),
            F.coalesce("changed_ids", zero).alias("changed_ids"),
            F.coalesce("unchanged_ids", zero).alias("unchanged_ids"),
            F.coalesce("missing_ids", zero).alias("missing_ids"),
        )
    )


def _field_change_sql() -> str:
    lags = ", ".join(f"lag({f}) OVER w AS p_{f}" for f in TRACKED_FIELDS)
    parts = [
        f"SELECT snapshot_id, '{f}' AS field, count(*) AS changed_ids FROM l "
        f"WHERE p_sid IS NOT NULL AND {f} IS DISTINCT FROM p_{f} GROUP BY snapshot_id"
        for f in TRACKED_FIELDS
    ]
    return (
        f"WITH {CLEAN_CTE}, l AS (SELECT *, lag(snapshot_id) OVER w AS p_sid, {lags} FROM clean "
        f"WINDOW w AS (PARTITION BY id ORDER BY snapshot_id))\n" + "\nUNION ALL ".join(parts)
    )


FIELD_CHANGES_SQL = _field_change_sql()


def snapshot_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and field: ids whose value changed since their previous appearance."""
    rows = _changed_vs_previous(clean_snapshots(_snapshots(spark, data_dir))).where(F.col("_prev_sid").isNotNull())
    changed = F.array(
        *[F.when(~F.col("_vals")[f].eqNullSafe(F.col("_prev")[f]), F.lit(f)) for f in TRACKED_FIELDS]
    )
    return (
        rows.select("snapshot_id", F.explode(F.filter(changed, lambda x: x.isNotNull())).alias("field"))
        .groupBy("snapshot_id", "field")
        .agg(F.count(F.lit(1)).alias("changed_ids"))
    )


CHURN_SQL = f"""
WITH {CLEAN_CTE},
l AS (SELECT *, lag(snapshot_id) OVER w AS p_sid, {", ".join(f"lag({f}) OVER w AS p_{f}" for f in TRACKED_FIELDS)}
      FROM clean WINDOW w AS (PARTITION BY id ORDER BY snapshot_id)),
per AS (SELECT id, count(*) FILTER (WHERE p_sid IS NOT NULL AND ({" OR ".join(f"{f} IS DISTINCT FROM p_{f}" for f in TRACKED_FIELDS)})) AS changes,
        count(*) AS appearances FROM l GROUP BY id)
SELECT id, changes, appearances, CAST(row_number() OVER (ORDER BY changes DESC, id) AS INTEGER) AS rank
FROM per WHERE changes > 0 ORDER BY changes DESC, id LIMIT 20
"""


def top_churn_breweries(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` breweries whose records changed most often across snapshots.

    The ranking is a top-k: each partition keeps its best ``top`` rows and
    only those reach the final merge.
    """
    rows = _changed_vs_previous(clean_snapshots(_snapshots(spark, data_dir)))
    changed = F.col("_prev_sid").isNotNull() & ~F.col("_vals").eqNullSafe(F.col("_prev"))
    per_id = rows.groupBy("id").agg(
        F.count(F.when(changed, 1)).alias("changes"), F.count(F.lit(1)).alias("appearances")
    )
    best = per_id.where(F.col("changes") > 0).orderBy(F.col("changes").desc(), F.col("id").asc()).limit(top)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("id").asc())).cast("int")
    )


TYPE_TRANSITIONS_SQL = f"""
WITH {CLEAN_CTE},
l AS (SELECT id, lag(snapshot_id) OVER w AS p_sid, lag(brewery_type) OVER w AS from_type, brewery_type AS to_type
      FROM clean WINDOW w AS (PARTITION BY id ORDER BY snapshot_id))
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS breweries
FROM l WHERE p_sid IS NOT NULL AND from_type IS DISTINCT FROM to_type GROUP BY 1, 2
"""


def brewery_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How breweries move between types across consecutive appearances."""
    clean = clean_snapshots(_snapshots(spark, data_dir))
    w = Window.partitionBy("id").orderBy("snapshot_id")
    moves = (
        clean.select(
            "id",
            F.lag("snapshot_id").over(w).alias("_prev_sid"),
            F.lag("brewery_type").over(w).alias("from_type"),
            F.col("brewery_type").alias("to_type"),
        )
        .where(F.col("_prev_sid").isNotNull() & ~F.col("from_type").eqNullSafe(F.col("to_type")))
    )
    per_id = moves.groupBy("from_type", "to_type", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("from_type", "to_type").agg(
        F.sum("_n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("breweries")
    )


LATEST_RECORD_SQL = f"""
WITH {CLEAN_CTE}
SELECT {SNAPSHOT} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC) AS rn FROM clean) AS t
WHERE rn = 1
"""


def latest_record_per_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brewery's clean record from the latest snapshot in which it is clean."""
    clean = clean_snapshots(_snapshots(spark, data_dir))
    w = Window.partitionBy("id").orderBy(F.col("snapshot_id").desc())
    return clean.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*SNAPSHOT_COLUMNS)


# -- presence ------------------------------------------------------------------------

PRESENCE_SQL = """
WITH s AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS r
           FROM (SELECT DISTINCT snapshot_id FROM brewery_snapshots) AS x),
p AS (SELECT DISTINCT b.id, s.snapshot_id, s.r FROM brewery_snapshots AS b JOIN s USING (snapshot_id) WHERE b.id IS NOT NULL),
g AS (SELECT *, lead(r) OVER (PARTITION BY id ORDER BY r) AS nr FROM p)
SELECT id, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot, count(*) AS appearances,
       count(*) FILTER (WHERE nr - r > 1) AS gaps
FROM g GROUP BY id
"""


def key_presence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery: first and last snapshot, appearances and gaps between them."""
    snaps = _snapshots(spark, data_dir)
    order = snapshot_order(snaps)
    seen = snaps.where(F.col("id").isNotNull()).select("id", "snapshot_id").distinct().join(order, "snapshot_id")
    w = Window.partitionBy("id").orderBy("position")
    marked = seen.withColumn("_next", F.lead("position").over(w))
    return marked.groupBy("id").agg(
        F.min("snapshot_id").alias("first_snapshot"),
        F.max("snapshot_id").alias("last_snapshot"),
        F.count(F.lit(1)).alias("appearances"),
        F.count(F.when(F.col("_next") - F.col("position") > 1, 1)).alias("gaps"),
    )


FIRST_SEEN_SQL = """
WITH r AS (SELECT id, snapshot_id, NULLIF(country, '') AS country FROM brewery_snapshots WHERE id IS NOT NULL),
f AS (SELECT id, min(snapshot_id) AS sid FROM r GROUP BY id),
fc AS (SELECT f.id, f.sid, min(r.country) AS country FROM f JOIN r ON r.id = f.id AND r.snapshot_id = f.sid GROUP BY f.id, f.sid)
SELECT CAST(strptime(substr(sid, 1, 10), '%Y_%m_%d') AS DATE) AS first_day, country, count(*) AS new_ids
FROM fc GROUP BY 1, 2
"""


def first_seen_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries by the day they first appeared in any snapshot, per country."""
    snaps = _snapshots(spark, data_dir).where(F.col("id").isNotNull())
    per_snapshot = snaps.groupBy("id", "snapshot_id").agg(
        F.min(blank_to_null(F.col("country"))).alias("country")
    )
    first = per_snapshot.groupBy("id").agg(F.min(F.struct("snapshot_id", "country")).alias("_f"))
    return first.groupBy(
        snapshot_date(F.col("_f.snapshot_id")).alias("first_day"), F.col("_f.country").alias("country")
    ).agg(F.count(F.lit(1)).alias("new_ids"))


def approx_distinct_breweries_by_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct breweries per country value (HyperLogLog++ sketches)."""
    snaps = _snapshots(spark, data_dir)
    return snaps.groupBy(blank_to_null(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids")
    )


def approx_distinct_ids_per_snapshot(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct breweries in every snapshot (HyperLogLog++ sketches)."""
    snaps = _snapshots(spark, data_dir)
    return snaps.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids")
    )


# -- quality -------------------------------------------------------------------------


def _unpivot_counts(df: DataFrame, names: list[str], name_col: str) -> DataFrame:
    return df.unpivot("snapshot_id", names, name_col, "violations").select(
        "snapshot_id", name_col, F.col("violations").cast("long").alias("violations")
    )


REQUIRED_FIELDS_SQL = (
    "WITH k AS (SELECT snapshot_id, count(*) FILTER (WHERE id IS NOT NULL) AS n FROM brewery_snapshots GROUP BY snapshot_id, id),\n"
    "d AS (SELECT snapshot_id, count(*) FILTER (WHERE n > 1) AS v FROM k GROUP BY snapshot_id)\n"
    + "\nUNION ALL ".join(
        f"SELECT snapshot_id, '{f}' AS \"check\", count(*) FILTER (WHERE {f} IS NULL OR regexp_matches({f}, '^\\s*$')) AS violations "
        f"FROM brewery_snapshots GROUP BY snapshot_id"
        for f in REQUIRED_FIELDS
    )
    + "\nUNION ALL SELECT snapshot_id, 'duplicate_id', v FROM d"
)


def quality_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: rows missing each required field, and repeated ids."""
    snaps = _snapshots(spark, data_dir)
    missing = snaps.groupBy("snapshot_id").agg(
        *[F.count(F.when(is_missing(F.col(f)), 1)).alias(f) for f in REQUIRED_FIELDS]
    )
    repeated = (
        snaps.where(F.col("id").isNotNull())
        .groupBy("snapshot_id", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("snapshot_id")
        .agg(F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_id"))
    )
    both = missing.join(repeated, "snapshot_id", "left").fillna(0, ["duplicate_id"])
    return _unpivot_counts(both, [*REQUIRED_FIELDS, "duplicate_id"], "check")


def _rule_sql() -> dict[str, str]:
    return {
        "lat_range": "latitude BETWEEN -90 AND 90",
        "lon_range": "longitude BETWEEN -180 AND 180",
        "known_type": "brewery_type IN ('micro', 'nano', 'regional', 'brewpub', 'large', 'planning', 'bar', "
        "'contract', 'proprietor', 'closed', 'taproom', 'beergarden', 'location')",
        "url_scheme": "(starts_with(website_url, 'http://') OR starts_with(website_url, 'https://'))",
        "phone_digits": "regexp_full_match(phone, '[0-9]{10}')",
        "name_present": "trim(name, ' ') <> ''",
    }


RULE_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT snapshot_id, '{rule}' AS rule, count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS violations "
    "FROM brewery_snapshots GROUP BY snapshot_id"
    for rule, cond in _rule_sql().items()
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: rows breaking each named business rule (NULL fails)."""
    snaps = _snapshots(spark, data_dir)
    rules = record_rules()
    counts = snaps.groupBy("snapshot_id").agg(*[F.count(F.when(~c, 1)).alias(n) for n, c in rules.items()])
    return _unpivot_counts(counts, list(rules), "rule")


RECORD_VIOLATIONS_SQL = f"""
WITH d AS (SELECT {SNAPSHOT}, count(*) AS copies FROM brewery_snapshots GROUP BY ALL),
r AS (SELECT snapshot_id, id, copies, list_filter([{", ".join(f"CASE WHEN NOT coalesce({c}, false) THEN '{n}' END" for n, c in _rule_sql().items())}], lambda x: x IS NOT NULL) AS rules FROM d)
SELECT snapshot_id, id, rules, copies FROM r WHERE len(rules) > 0
"""


def record_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed records failing at least one rule, naming every rule each
    fails.  The failing records, all columns, are written as the
    ``rule_violations`` quarantine side table."""
    d = distinct_rows(_snapshots(spark, data_dir))
    failing = d.withColumn("rules", failed_rules()).where(F.size("rules") > 0)
    return write_quarantine(failing, "rule_violations").select("snapshot_id", "id", "rules", COPIES)


# -- snapshot files, naming and the processing mark ------------------------------------


def _per_snapshot(snaps: DataFrame) -> DataFrame:
    return snaps.groupBy("snapshot_id").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count")
    )


DISCOVER_SQL = """
WITH p AS (SELECT snapshot_id, max(landed_at) AS landed_at, count(*) AS row_count FROM brewery_snapshots GROUP BY snapshot_id)
SELECT snapshot_id, snapshot_id || '.json' AS file_name,
  CAST(strptime(substr(snapshot_id, 1, 19), '%Y_%m_%d_%H_%M_%S') AS TIMESTAMP) AS snapshot_time,
  landed_at AT TIME ZONE 'UTC' AS landed_at, row_count,
  CAST(row_number() OVER (ORDER BY snapshot_id) AS INTEGER) AS name_rank,
  CAST(row_number() OVER (ORDER BY landed_at, snapshot_id) AS INTEGER) AS arrival_rank
FROM p
"""


def snapshot_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed snapshot in name order, with arrival time, size and ranks."""
    p = _per_snapshot(_snapshots(spark, data_dir))
    return p.select(
        "snapshot_id",
        file_name(F.col("snapshot_id")).alias("file_name"),
        snapshot_time(F.col("snapshot_id")).alias("snapshot_time"),
        "landed_at",
        "row_count",
        F.row_number().over(Window.orderBy("snapshot_id")).cast("int").alias("name_rank"),
        F.row_number().over(Window.orderBy("landed_at", "snapshot_id")).cast("int").alias("arrival_rank"),
    )


FRESHNESS_SQL = """
WITH p AS (SELECT snapshot_id, max(landed_at) AS landed_at FROM brewery_snapshots GROUP BY snapshot_id),
t AS (SELECT snapshot_id, CAST(strptime(substr(snapshot_id, 1, 19), '%Y_%m_%d_%H_%M_%S') AS TIMESTAMP) AS snapshot_time,
             landed_at AT TIME ZONE 'UTC' AS landed_at FROM p)
SELECT snapshot_id, snapshot_time, landed_at,
  CAST(floor(epoch(landed_at) - epoch(snapshot_time)) AS BIGINT) AS delay_seconds,
  coalesce((SELECT bool_or(q.landed_at < t.landed_at) FROM t AS q WHERE q.snapshot_id > t.snapshot_id), false) AS out_of_order
FROM t
"""


def snapshot_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each snapshot landed, and whether a later-named one landed earlier."""
    p = _per_snapshot(_snapshots(spark, data_dir))
    later = Window.orderBy("snapshot_id").rowsBetween(1, Window.unboundedFollowing)
    t = snapshot_time(F.col("snapshot_id"))
    delay = F.floor(F.unix_micros(F.col("landed_at")) / 1_000_000 - F.unix_micros(t) / 1_000_000)
    return p.select(
        "snapshot_id",
        t.alias("snapshot_time"),
        "landed_at",
        delay.cast("long").alias("delay_seconds"),
        F.coalesce(F.min("landed_at").over(later) < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
    )


def processing_mark(ledger: DataFrame) -> str | None:
    """The greatest ledger file name, or None for an empty ledger."""
    row = ledger.agg(F.max("snapshot_file").alias("m")).first()
    return None if row is None else row["m"]


PENDING_SQL = """
WITH m AS (SELECT max(snapshot_file) AS mark FROM run_ledger),
p AS (SELECT snapshot_id, max(landed_at) AS landed_at, count(*) AS row_count FROM brewery_snapshots GROUP BY snapshot_id)
SELECT snapshot_id, landed_at AT TIME ZONE 'UTC' AS landed_at, row_count,
       CAST(row_number() OVER (ORDER BY snapshot_id) AS INTEGER) AS apply_order
FROM p, m WHERE m.mark IS NULL OR snapshot_id || '.json' > m.mark
"""


def pending_filter(mark: str | None) -> Column:
    if mark is None:
        return F.lit(True)
    return file_name(F.col("snapshot_id")) > F.lit(mark)


def snapshot_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots the next incremental run applies: named after the processing mark."""
    mark = processing_mark(_ledger(spark, data_dir))
    p = _per_snapshot(_snapshots(spark, data_dir).where(pending_filter(mark)))
    return p.select(
        "snapshot_id",
        "landed_at",
        "row_count",
        F.row_number().over(Window.orderBy("snapshot_id")).cast("int").alias("apply_order"),
    )


LATE_SNAPSHOTS_SQL = """
WITH m AS (SELECT max(snapshot_file) AS mark FROM run_ledger),
p AS (SELECT snapshot_id, max(landed_at) AS landed_at, count(*) AS row_count FROM brewery_snapshots GROUP BY snapshot_id)
SELECT snapshot_id, landed_at AT TIME ZONE 'UTC' AS landed_at, row_count, m.mark
FROM p, m WHERE snapshot_id || '.json' <= m.mark
  AND snapshot_id || '.json' NOT IN (SELECT snapshot_file FROM run_ledger)
"""


def late_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshots the incremental run skips: at or before the mark, never processed."""
    ledger = _ledger(spark, data_dir)
    snaps = _snapshots(spark, data_dir)
    mark = processing_mark(ledger)
    if mark is None:
        return spark.createDataFrame([], "snapshot_id string, landed_at timestamp, row_count bigint, mark string")
    files = ledger.select("snapshot_file").distinct()
    p = _per_snapshot(snaps.where(file_name(F.col("snapshot_id")) <= F.lit(mark)))
    return (
        p.join(files, file_name(p["snapshot_id"]) == files["snapshot_file"], "left_anti")
        .select("snapshot_id", "landed_at", "row_count", F.lit(mark).alias("mark"))
    )


NAMING_SQL = """
WITH n AS (SELECT snapshot_id AS name FROM brewery_snapshots UNION SELECT snapshot_id FROM landing_pages
           UNION SELECT regexp_replace(snapshot_file, '\\.json$', '') FROM run_ledger)
SELECT name AS snapshot_id,
  CAST(strptime(array_to_string(string_split(name, '_')[1:6], '_'), '%Y_%m_%d_%H_%M_%S') AS TIMESTAMP) AS snapshot_time,
  CAST(strptime(array_to_string(string_split(name, '_')[1:3], '_'), '%Y_%m_%d') AS DATE) AS snapshot_date,
  name || '.json' AS file_name,
  name || '.json' IN (SELECT snapshot_file FROM run_ledger) AS in_ledger
FROM n
"""


def snapshot_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot name the lake knows, with its time, date, file name and ledger presence."""
    ledger = _ledger(spark, data_dir)
    names = (
        _snapshots(spark, data_dir).select(F.col("snapshot_id").alias("name"))
        .unionByName(read_input(spark, data_dir, "landing_pages").select(F.col("snapshot_id").alias("name")))
        .unionByName(ledger.select(strip_extension(F.col("snapshot_file")).alias("name")))
        .distinct()
    )
    recorded = ledger.select(F.col("snapshot_file")).distinct().withColumn("_in", F.lit(True))
    n = names.join(recorded, file_name(names["name"]) == recorded["snapshot_file"], "left")
    return n.select(
        F.col("name").alias("snapshot_id"),
        snapshot_time(F.col("name")).alias("snapshot_time"),
        snapshot_date(F.col("name")).alias("snapshot_date"),
        file_name(F.col("name")).alias("file_name"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_ledger"),
    )


LEDGER_LAST_SQL = """
SELECT snapshot_file, regexp_replace(snapshot_file, '\\.json$', '') AS snapshot_id,
       max(processed_at) AT TIME ZONE 'UTC' AS processed_at, count(*) AS entries
FROM run_ledger WHERE snapshot_file = (SELECT max(snapshot_file) FROM run_ledger) GROUP BY snapshot_file
"""


def ledger_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing mark: the last file recorded in the run ledger."""
    ledger = _ledger(spark, data_dir)
    per_file = ledger.groupBy("snapshot_file").agg(
        F.max("processed_at").alias("processed_at"), F.count(F.lit(1)).alias("entries")
    )
    last = per_file.orderBy(F.col("snapshot_file").desc()).limit(1)
    return last.select(
        "snapshot_file", strip_extension(F.col("snapshot_file")).alias("snapshot_id"), "processed_at", "entries"
    )


SPELLING_VARIANTS_SQL = """
WITH v AS (SELECT country AS raw, 1 AS s, 0 AS h FROM brewery_snapshots WHERE country IS NOT NULL AND country <> ''
           UNION ALL SELECT country, 0, 1 FROM silver_history WHERE country IS NOT NULL AND country <> ''),
g AS (SELECT lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS normal, raw,
             CAST(sum(s) AS BIGINT) AS snapshot_rows, CAST(sum(h) AS BIGINT) AS history_rows FROM v GROUP BY raw)
SELECT normal, raw, snapshot_rows, history_rows FROM g
WHERE normal IN (SELECT normal FROM g GROUP BY normal HAVING count(*) >= 2)
"""


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values that differ only in letter case or surrounding white space."""
    def values(df: DataFrame, s: int) -> DataFrame:
        c = F.col("country")
        return df.where(c.isNotNull() & (c != "")).select(
            c.alias("raw"), F.lit(s).alias("_s"), F.lit(1 - s).alias("_h")
        )

    v = values(_snapshots(spark, data_dir), 1).unionByName(values(read_input(spark, data_dir, "silver_history"), 0))
    per_raw = v.groupBy("raw").agg(
        F.sum("_s").cast("long").alias("snapshot_rows"), F.sum("_h").cast("long").alias("history_rows")
    )
    normal = F.lower(F.regexp_replace(F.col("raw"), r"^\s+|\s+$", ""))
    w = Window.partitionBy("normal")
    return (
        per_raw.withColumn("normal", normal)
        .withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("normal", "raw", "snapshot_rows", "history_rows")
    )
