"""Laws of the type-2 history, on the sf0.01 tables and on generated snapshots."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewlake.operators import scd2
from brewlake.operators.history import integrity_problems
from brewlake.plans import gold, silver
from brewlake.schema import HISTORY_SCHEMA, SNAPSHOT_SCHEMA
from tests.support import data_dir
from tests.test_scd2 import brute_force_merge, hist_row, snap_row, snapshot_name


def test_rebuilt_history_obeys_the_laws(spark):
    folder = data_dir("sf0.01")
    rebuilt = silver.silver_full_rebuild(spark, folder)
    assert integrity_problems(rebuilt).count() == 0
    keys = rebuilt.where(F.col("id").isNotNull()).select("id").distinct().count()
    total = gold.gold_counts(rebuilt).agg(F.sum("brewery_count")).first()[0]
    assert total == keys
    snaps = silver._snapshots(spark, folder)
    last = snaps.agg(F.max("snapshot_id")).first()[0]
    again = scd2.merge(rebuilt, snaps.where(F.col("snapshot_id") == last))
    assert again.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(again).count() == 0


record = st.tuples(
    st.sampled_from(["k1", "k2", "k3", None]),
    st.sampled_from(["micro", "nano", None]),
    st.sampled_from(["US", "", None, "us"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    history=st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.sampled_from(["micro", "nano"])), max_size=4),
    snapshots=st.lists(st.lists(record, max_size=5), min_size=1, max_size=3),
)
def test_one_pass_equals_fold_on_generated_snapshots(spark, history, snapshots):
    hist = [hist_row(k, type_=t, start=dt.date(2025, 1, 1)) for k, t in history]
    batches = []
    for i, rows in enumerate(snapshots):
        day = dt.date(2025, 2, 1 + i)
        sid = snapshot_name(day)
        batches.append((day, [snap_row(sid, k, type_=t, country=c) for k, t, c in rows]))
    expected = hist
    for day, rows in batches:
        expected = brute_force_merge(expected, rows, day)
    all_rows = [r for _, rows in batches for r in rows]
    got = scd2.merge(spark.createDataFrame(hist, HISTORY_SCHEMA), spark.createDataFrame(all_rows, SNAPSHOT_SCHEMA))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(expected, key=repr)
