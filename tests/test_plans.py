"""Physical plans: pushdown, pruning and the number of shuffles."""

from brewlake.operators import clean, scd2
from brewlake.operators.history import current
from brewlake.operators.marts import count_by
from brewlake.plans import snapshot_reports
from brewlake.session import read_input
from tests.support import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_pushes_the_flag_filter_and_reads_four_columns(spark):
    df = count_by(current(read_input(spark, data_dir("sf0.001"), "silver_history")))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(flag), EqualTo(flag,1)]" in text
    assert "ReadSchema: struct<id:string,brewery_type:string,country:string,flag:int>" in text


def test_merge_shuffles_each_row_twice_and_joins_nothing(spark):
    folder = data_dir("sf0.001")
    df = scd2.merge(read_input(spark, folder, "silver_history"), read_input(spark, folder, "brewery_snapshots"))
    text = plan_text(df)
    # One aggregate that dedupes the history, then one repartition by key
    # shared by the cleaning of snapshot rows and every window.
    assert text.count("Exchange hashpartitioning") == 2
    assert text.count("REPARTITION_BY_COL") == 1
    assert "Join" not in text
    assert "PushedFilters: [IsNotNull(flag), EqualTo(flag,1), IsNotNull(id)]" in text


def test_per_id_windows_after_cleaning_add_no_shuffle(spark):
    df = snapshot_reports.snapshot_field_changes(spark, data_dir("sf0.001"))
    text = plan_text(df)
    # repartition by id, then the final count per (snapshot, field)
    assert text.count("Exchange hashpartitioning") == 2


def test_many_rows_get_more_partitions_than_the_session_asks_for(spark, monkeypatch):
    rows = spark.range(1_000).selectExpr("cast(id as string) id", "'2025_01_01_06_00_00_breweries' snapshot_id", "1 v")
    monkeypatch.setattr(clean, "ROWS_PER_PARTITION", 20)
    found = clean.one_row_per_key(rows, ["id"], ["id", "snapshot_id"], ["v"])
    assert found.count() == 1_000
    assert found.rdd.getNumPartitions() == 50
