"""Publishing jobs on small lakes built here: failures, restarts, late files,
custom names and composite keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewlake.operators import history as hist
from brewlake.operators import scd2
from brewlake.plans import silver
from brewlake.schema import HISTORY_SCHEMA, LEDGER_SCHEMA, SNAPSHOT_SCHEMA, TableSpec
from brewlake.session import new_work_dir
from brewlake.sources import ledger
from brewlake.sources.tables import write_table
from tests.test_scd2 import hist_row, snap_row, snapshot_name

D = dt.date


def lake(spark, history_rows, ledger_files):
    root = new_work_dir(spark, "test-lake")
    paths = {"silver": f"{root}/silver", "ledger": f"{root}/ledger", "gold": f"{root}/gold", "bronze": f"{root}/bronze"}
    write_table(spark.createDataFrame(history_rows, HISTORY_SCHEMA), paths["silver"], ("country",))
    rows = [(dt.datetime(2025, 1, 1), f) for f in ledger_files]
    write_table(spark.createDataFrame(rows, LEDGER_SCHEMA), paths["ledger"])
    return paths


def snaps(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_incremental_applies_after_mark_and_reports_late(spark):
    s_late, s_old = snapshot_name(D(2025, 1, 15)), snapshot_name(D(2025, 1, 20))
    s1, s2 = snapshot_name(D(2025, 2, 1)), snapshot_name(D(2025, 2, 2))
    p = lake(spark, [hist_row("a", start=D(2025, 1, 1))], [f"{s_old}.json"])
    data = snaps(spark, [snap_row(s_late, "a", type_="late"), snap_row(s_old, "a"), snap_row(s1, "a", type_="x"), snap_row(s2, "b")])
    result = silver.refresh_incremental(spark, data, p["silver"], p["ledger"])
    assert result.applied == [s1, s2] and result.late == [s_late]
    got = sorted((r["id"], r["brewery_type"], r["flag"]) for r in silver.read_history(spark, p["silver"]).collect())
    assert got == [("a", "micro", 0), ("a", "x", 1), ("b", "micro", 1)]
    files = sorted(r["snapshot_file"] for r in ledger.read_ledger(spark, p["ledger"]).collect())
    assert files == [f"{s_old}.json", f"{s1}.json", f"{s2}.json"]
    again = silver.refresh_incremental(spark, data, p["silver"], p["ledger"])
    assert again.applied == []


def test_failing_snapshot_publishes_those_before_it(spark):
    s1, s2, s3 = (snapshot_name(D(2025, 2, d)) for d in (1, 2, 3))
    p = lake(spark, [hist_row("a", start=D(2025, 1, 1)), hist_row("z", start=D(2025, 2, 2), flag=1)], [])
    data = snaps(spark, [snap_row(s1, "a", type_="x"), snap_row(s2, "a"), snap_row(s2, "z", type_="q"), snap_row(s3, "a")])
    # z's current version starts on 2 Feb... a snapshot of 2 Feb can close it, one of 1 Feb could not.
    bad = snaps(spark, [snap_row(s1, "a", type_="x"), snap_row(snapshot_name(D(2025, 2, 1), 18), "z", type_="q"), snap_row(s3, "a")])
    with pytest.raises(silver.SnapshotFailedError) as err:
        silver.refresh_incremental(spark, bad, p["silver"], p["ledger"])
    assert err.value.snapshot_id == snapshot_name(D(2025, 2, 1), 18)
    assert [r["snapshot_file"] for r in ledger.read_ledger(spark, p["ledger"]).collect()] == [f"{s1}.json"]
    assert silver.read_history(spark, p["silver"]).where("id = 'a' AND flag = 1").first()["brewery_type"] == "x"
    del data


class Stop(Exception):
    pass


@pytest.mark.parametrize("step", ["staged", "backed_up", "published"])
def test_restart_after_stop_applies_each_snapshot_once(spark, step):
    s1, s2 = snapshot_name(D(2025, 2, 1)), snapshot_name(D(2025, 2, 2))
    p = lake(spark, [hist_row("a", start=D(2025, 1, 1))], [])
    data = snaps(spark, [snap_row(s1, "a", type_="x"), snap_row(s2, "a", type_="y")])

    def fault(s):
        if s == step:
            raise Stop(s)

    with pytest.raises(Stop):
        silver.refresh_incremental(spark, data, p["silver"], p["ledger"], fault=fault)
    silver.refresh_incremental(spark, data, p["silver"], p["ledger"])
    files = sorted(r["snapshot_file"] for r in ledger.read_ledger(spark, p["ledger"]).collect())
    assert files == [f"{s1}.json", f"{s2}.json"]
    got = sorted((r["brewery_type"], r["eff_start_date"], r["eff_end_date"]) for r in silver.read_history(spark, p["silver"]).collect())
    assert got == [("micro", D(2025, 1, 1), D(2025, 2, 1)), ("x", D(2025, 2, 1), D(2025, 2, 2)), ("y", D(2025, 2, 2), None)]


def test_custom_metadata_names_and_composite_key(spark):
    spec = TableSpec(keys=("id", "city"), start="valid_from", end="valid_to", flag="is_current")
    s1, s2 = snapshot_name(D(2025, 2, 1)), snapshot_name(D(2025, 2, 2))
    data = snaps(spark, [snap_row(s1, "a", city="X"), snap_row(s1, "a", city="Y"), snap_row(s2, "a", city="X", type_="big")])
    out = scd2.merge(None, data, spec)
    assert out.columns[-3:] == ["valid_from", "valid_to", "is_current"]
    got = sorted((r["city"], r["brewery_type"], r["is_current"]) for r in out.collect())
    assert got == [("X", "big", 1), ("X", "micro", 0), ("Y", "micro", 1)]


def test_snapshot_without_name_is_rejected(spark):
    with pytest.raises(ValueError):
        silver.refresh_snapshot(spark, snaps(spark, []), None, "/nowhere")


def test_repaired_history_has_no_integrity_problems(spark):
    rows = [
        hist_row("a", type_="p", start=D(2024, 1, 1), end=D(2024, 3, 1), flag=0),  # end moved past the next start
        hist_row("a", type_="q", start=D(2024, 2, 1), end=D(2024, 4, 1), flag=0),
        hist_row("a", type_="r", start=D(2024, 4, 1)), hist_row("a", type_="r", start=D(2024, 4, 1)),
        hist_row("b", type_="s", start=D(2024, 5, 1), end=D(2024, 5, 1), flag=0),
        hist_row("b", type_="t", start=D(2024, 5, 1), flag=0),
        hist_row(None),
    ]
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    assert {r["problem"] for r in hist.integrity_problems(df).collect()} >= {"many_current", "overlap", "no_current"}
    fixed = hist.repair(df)
    assert hist.integrity_problems(fixed).count() == 0
    assert fixed.where(F.col("flag") == 1).groupBy("id").count().where("count > 1").count() == 0


def test_arrival_order_skips_snapshots_older_than_one_applied(spark):
    s1, s2, s3 = (snapshot_name(D(2025, 2, d)) for d in (1, 2, 3))
    p = lake(spark, [hist_row("a", start=D(2025, 1, 1))], [])
    rows = [snap_row(s1, "a", type_="x"), snap_row(s3, "a", type_="z"), snap_row(s2, "a", type_="y")]
    # s2 lands after s3: it is late by arrival, so only s1 and s3 apply.
    landed = {s1: dt.datetime(2025, 2, 1, 7), s3: dt.datetime(2025, 2, 3, 7), s2: dt.datetime(2025, 2, 4, 7)}
    df = spark.createDataFrame([(r[0], landed[r[0]], *r[2:]) for r in rows], SNAPSHOT_SCHEMA)
    result = silver.refresh_incremental(spark, df, p["silver"], p["ledger"], arrival_order=True)
    assert result.applied == [s1, s3] and result.late == [s2]
    got = sorted((r["brewery_type"], r["flag"]) for r in silver.read_history(spark, p["silver"]).collect())
    assert got == [("micro", 0), ("x", 0), ("z", 1)]


def test_bronze_snapshot_lacking_a_field_is_rejected_and_table_kept(spark):
    import json
    import os

    from brewlake.schema import RECORD_FIELDS

    root = new_work_dir(spark, "test-bronze-reject")
    local = root.replace("file:", "")
    full = {f: None for f in RECORD_FIELDS}
    good, bad = "2025_03_01_06_00_00_breweries", "2025_03_02_06_00_00_breweries"
    os.makedirs(f"{local}/bronze", exist_ok=True)
    with open(f"{local}/bronze/{good}.json", "w") as f:
        json.dump([dict(full, id="a", name="x")], f)
    no_phone = {k: v for k, v in full.items() if k != "phone"}
    with open(f"{local}/bronze/{bad}.json", "w") as f:
        json.dump([dict(no_phone, id="a", name="y")], f)
    silver.refresh_from_bronze(spark, f"{root}/bronze", good, f"{root}/silver")
    with pytest.raises(silver.scd2.MissingColumnsError, match="phone"):
        silver.refresh_from_bronze(spark, f"{root}/bronze", bad, f"{root}/silver")
    assert [r["name"] for r in silver.read_history(spark, f"{root}/silver").collect()] == ["x"]
