"""Clean landed snapshots into one row per brewery, the form the merge accepts.

Paging leaves three kinds of noise in a snapshot: a record repeated with
identical values, a record seen twice with different values, and records
without an id.  Identical rows count once; NULL-id rows and every row of an
id with two or more distinct rows are withheld (quarantined) instead of being
guessed at.

Scale: rows travel to their id once, as they are, and everything that looks at
an id over time works there without another shuffle.  One id can hold a large
share of all rows (a listing pinned to every page).  The few ids that do are
first reduced, where they are read, to the least and greatest row of each
snapshot, which still tell whether its rows agree.  NULL-id rows never enter an
id grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.values import blank_to_null
from brewlake.schema import SNAPSHOT_COLUMNS
from brewlake.session import INITIAL_PARTITIONS_CONF, ensure_checkpoint_dir

COPIES = "copies"


def distinct_rows(snapshots: DataFrame, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with its number of ``copies``."""
    return snapshots.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


#: Keys with more rows than this are reduced before the shuffle, the largest ones first.  Every
#: other key then has less than one row in ``MOST_LARGE_KEYS`` or too few to matter.
LARGE_KEY_ROWS, MOST_LARGE_KEYS = 10_000, 1_000


def _extremes(rows: DataFrame, group, payload) -> DataFrame:
    """The least and greatest row of each group; they are equal exactly when all its rows are the same."""
    row = F.struct(*[F.col(c) for c in payload])
    return rows.groupBy(*group).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))


#: Rows that one task sorts at a time, about 150 MB of them.
ROWS_PER_PARTITION = 250_000


def at_keys(rows: DataFrame, keys, n_rows: int) -> DataFrame:
    """``rows`` partitioned by ``keys``, finely enough that a task can sort its part in memory.

    Snapshots repeat most of their values, so they take many times the room of
    their files once they are sorted.  The session's number of partitions is
    used unless ``n_rows`` asks for more.
    """
    conf = rows.sparkSession.conf
    usual = int(conf.get(INITIAL_PARTITIONS_CONF, None) or conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-n_rows // ROWS_PER_PARTITION)
    return rows.repartition(wanted, *keys) if wanted > usual else rows.repartition(*keys)


def reduce_large_keys(rows: DataFrame, keys, group, payload) -> tuple[DataFrame, int]:
    """``rows`` with the least and greatest row of each group in place of all rows of very large keys.

    Also returns how many rows there were before.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    large = counts.where(F.col("_n") > LARGE_KEY_ROWS).orderBy(F.desc("_n")).limit(MOST_LARGE_KEYS)
    large = large.select(F.struct(*keys).alias("_key"), "_n")
    # Both parts read the same shuffled counts.
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_n")).select(F.lit(None).cast(large.schema["_key"].dataType).alias("_key"), "_n")
    found = large.unionByName(total).collect()
    n_rows = next(row["_n"] for row in found if row["_key"] is None)
    found = [row["_key"] for row in found if row["_key"] is not None]
    if not found:
        return rows, n_rows
    large = F.broadcast(rows.sparkSession.createDataFrame(found, large.schema["_key"].dataType))
    ends = _extremes(rows.join(large, list(keys), "left_semi"), group, payload)
    ends = ends.select(*group, F.explode(F.array("_lo", "_hi")).alias("_row")).select(*group, "_row.*")
    return rows.join(large, list(keys), "left_anti").select(*rows.columns).unionByName(ends.select(*rows.columns)), n_rows


def agreeing_rows(rows: DataFrame, group, payload) -> DataFrame:
    """Per group: the group's row when all its rows are identical, else nothing."""
    per = _extremes(rows, group, payload)
    return per.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *group, *[F.col(f"_lo.{c}").alias(c) for c in payload]
    )


def one_row_per_key(rows: DataFrame, keys, group, payload) -> DataFrame:
    """Per group: the group's row when all its rows are identical, else nothing.

    ``group`` begins with ``keys``.  The result is partitioned by ``keys`` and
    sorted by ``group``, so windows over the keys need no further shuffle.
    """
    reduced, n_rows = reduce_large_keys(rows, keys, group, payload)
    return agreeing_rows(at_keys(reduced, keys, n_rows), group, payload)


_GROUP = ["id", "snapshot_id"]
_PAYLOAD = [c for c in SNAPSHOT_COLUMNS if c not in _GROUP]


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """One clean row per (snapshot_id, id), all snapshot columns.

    ``''`` country becomes NULL after cleaning; other text is kept as sent.
    """
    keyed = snapshots.where(F.col("id").isNotNull())
    rows = one_row_per_key(keyed.select(*SNAPSHOT_COLUMNS), ["id"], _GROUP, _PAYLOAD)
    return rows.withColumn("country", blank_to_null(F.col("country"))).select(*SNAPSHOT_COLUMNS)


def quarantined_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct rows the cleaning withholds, with ``reason`` and ``copies``.

    ``null_id`` for a row without an id; ``conflicting_id`` for each distinct
    row of an id that has two or more distinct rows in its snapshot.  Only ids
    that a snapshot repeats can conflict.  Counting finds them without moving
    whole rows, and their rows are written down once.
    """
    ensure_checkpoint_dir(snapshots.sparkSession)
    keyed = snapshots.where(F.col("id").isNotNull())
    repeated = keyed.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*_GROUP)
    distinct = distinct_rows(keyed.join(repeated, _GROUP, "left_semi")).checkpoint()
    conflicts = distinct.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*_GROUP)
    conflicted = distinct.join(conflicts, _GROUP, "left_semi").withColumn("reason", F.lit("conflicting_id"))
    null_ids = distinct_rows(snapshots.where(F.col("id").isNull())).withColumn("reason", F.lit("null_id"))
    cols = list(SNAPSHOT_COLUMNS) + ["reason", COPIES]
    return null_ids.select(*cols).unionByName(conflicted.select(*cols))


def key_counts(snapshots: DataFrame) -> DataFrame:
    """Per (snapshot_id, id): ``rows`` and ``distinct_rows`` (NULL id is one group)."""
    return (
        distinct_rows(snapshots)
        .groupBy("snapshot_id", "id")
        .agg(F.sum(COPIES).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    )


def one_snapshot(snapshots: DataFrame, snapshot_id: str) -> DataFrame:
    """Rows of one landed snapshot (the filter reaches the Parquet scan)."""
    return snapshots.where(F.col("snapshot_id") == F.lit(snapshot_id))
