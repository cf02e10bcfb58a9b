"""The type-2 merge on small snapshots built here, against hand-traced
results and a brute-force fold written in plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from brewlake.operators import scd2
from brewlake.operators.history import as_of
from brewlake.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, RECORD_FIELDS, SNAPSHOT_SCHEMA, TRACKED_FIELDS

D = dt.date


def snapshot_name(day: D, hour: int = 6) -> str:
    return f"{day:%Y_%m_%d}_{hour:02d}_00_00_breweries"


def snap_row(sid, id_, name="n", type_="micro", country="US", **extra):
    rec = {f: None for f in RECORD_FIELDS}
    rec.update(id=id_, name=name, brewery_type=type_, country=country, **extra)
    return (sid, dt.datetime(2025, 3, 1), *[rec[f] for f in RECORD_FIELDS])


def hist_row(id_, name="n", type_="micro", country="US", start=D(2025, 1, 1), end=None, flag=1, **extra):
    rec = {f: None for f in RECORD_FIELDS}
    rec.update(id=id_, name=name, brewery_type=type_, country=country, **extra)
    return (*[rec[f] for f in RECORD_FIELDS], start, end, flag)


def rows_of(df):
    return sorted(
        (tuple(r[c] for c in ("id", "brewery_type", "country", "eff_start_date", "eff_end_date", "flag")) for r in df.collect()),
        key=repr,
    )


# Six keys, three daily snapshots: stable, changes once, returns, vanishes, arrives, changes twice.
SIX_KEYS = [
    (1, "micro", "US", 1), (1, "micro", "US", 2), (1, "micro", "US", 3),
    (2, "micro", "US", 1), (2, "large", "US", 2), (2, "large", "US", 3),
    (3, "micro", "US", 1), (3, "micro", "IE", 2), (3, "micro", "US", 3),
    (4, "nano", "IE", 1),
    (5, "micro", "IE", 2), (5, "micro", "IE", 3),
    (6, "planned", "US", 1), (6, "micro", "US", 2), (6, "closed", "US", 3),
]


def six_key_snapshots(spark):
    rows = [snap_row(snapshot_name(D(2025, 3, n)), str(i), type_=t, country=c) for i, t, c, n in SIX_KEYS]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_six_keys_history(spark):
    snaps = six_key_snapshots(spark)
    history = scd2.merge(None, snaps)

    def d(n):
        return D(2025, 3, n)

    expected = sorted([
        ("1", "micro", "US", d(1), None, 1),
        ("2", "micro", "US", d(1), d(2), 0), ("2", "large", "US", d(2), None, 1),
        ("3", "micro", "US", d(1), d(2), 0), ("3", "micro", "IE", d(2), d(3), 0), ("3", "micro", "US", d(3), None, 1),
        ("4", "nano", "IE", d(1), None, 1),
        ("5", "micro", "IE", d(2), None, 1),
        ("6", "planned", "US", d(1), d(2), 0), ("6", "micro", "US", d(2), d(3), 0), ("6", "closed", "US", d(3), None, 1),
    ], key=repr)
    assert rows_of(history) == expected


def test_one_by_one_equals_one_pass_and_repeat_changes_nothing(spark):
    snaps = six_key_snapshots(spark)
    names = sorted(r[0] for r in snaps.select("snapshot_id").distinct().collect())
    h = None
    for n in names:
        h = scd2.merge(h, snaps.where(F.col("snapshot_id") == n))
    one_pass = scd2.merge(None, snaps)
    assert rows_of(h) == rows_of(one_pass)
    again = scd2.merge(one_pass, snaps.where(F.col("snapshot_id") == names[-1]))
    assert rows_of(again) == rows_of(one_pass)


def test_same_day_changes_leave_zero_length_versions(spark):
    day = D(2025, 3, 5)
    rows = [snap_row(snapshot_name(day, h), "a", type_=t) for h, t in ((6, "A"), (12, "B"), (18, "C"))]
    history = scd2.merge(None, spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    got = rows_of(history)
    assert got == sorted([("a", "A", "US", day, day, 0), ("a", "B", "US", day, day, 0), ("a", "C", "US", day, None, 1)], key=repr)
    assert [r["brewery_type"] for r in as_of(history, day).collect()] == ["C"]


def test_dirty_snapshot_rows_are_withheld(spark):
    sid = snapshot_name(D(2025, 3, 2))
    rows = [
        snap_row(sid, "dup"), snap_row(sid, "dup"),  # identical copies count once
        snap_row(sid, "conflict", name="x"), snap_row(sid, "conflict", name="y"),
        snap_row(sid, None, name="no id"),
        snap_row(sid, "blank", country=""),
    ]
    history = scd2.merge(None, spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    got = {r["id"]: r["country"] for r in history.collect()}
    assert got == {"dup": "US", "blank": None}


def test_blank_country_equals_stored_null_and_damaged_rows(spark):
    hist = spark.createDataFrame(
        [
            hist_row("a", country=None),
            hist_row("b"), hist_row("b"),  # a current row stored twice
            hist_row("c", type_="x"), hist_row("c", type_="y"),  # two current rows
            hist_row("old", start=D(2024, 1, 1), end=D(2024, 6, 1), flag=0),
            hist_row(None, name="no id"),
        ],
        HISTORY_SCHEMA,
    )
    sid = snapshot_name(D(2025, 2, 1))
    src = spark.createDataFrame(
        [snap_row(sid, "a", country=""), snap_row(sid, "b"), snap_row(sid, "c", type_="x")], SNAPSHOT_SCHEMA
    )
    got = rows_of(scd2.merge(hist, src))
    d0, d1 = D(2025, 1, 1), D(2025, 2, 1)
    assert got == sorted([
        ("a", "micro", None, d0, None, 1),
        ("b", "micro", "US", d0, None, 1),
        ("c", "x", "US", d0, d1, 0), ("c", "y", "US", d0, d1, 0), ("c", "x", "US", d1, None, 1),
        ("old", "micro", "US", D(2024, 1, 1), D(2024, 6, 1), 0),
        (None, "micro", "US", d0, None, 1),
    ], key=repr)


def test_snapshot_dated_before_a_version_it_closes_is_an_error(spark):
    hist = spark.createDataFrame([hist_row("a", start=D(2025, 3, 1))], HISTORY_SCHEMA)
    src = spark.createDataFrame([snap_row(snapshot_name(D(2025, 2, 1)), "a", type_="other")], SNAPSHOT_SCHEMA)
    with pytest.raises(Exception, match="precedes the start"):
        scd2.merge(hist, src).collect()
    assert scd2.first_invalid_snapshot(hist, src) == snapshot_name(D(2025, 2, 1))


def test_missing_field_is_rejected_and_extra_fields_dropped(spark):
    src = spark.createDataFrame([snap_row(snapshot_name(D(2025, 3, 1)), "a")], SNAPSHOT_SCHEMA)
    with pytest.raises(scd2.MissingColumnsError, match="phone"):
        scd2.merge(None, src.drop("phone"))
    merged = scd2.merge(None, src.withColumn("updated_at", F.lit("x")))
    assert "updated_at" not in merged.columns


def test_classify_changes(spark):
    hist = spark.createDataFrame(
        [hist_row("same"), hist_row("chg", type_="x"), hist_row("gone"), hist_row("two", type_="p"), hist_row("two", type_="q")],
        HISTORY_SCHEMA,
    )
    sid = snapshot_name(D(2025, 2, 1))
    src = spark.createDataFrame(
        [snap_row(sid, "same"), snap_row(sid, "chg", type_="y", phone="1"), snap_row(sid, "new"), snap_row(sid, "two", type_="p")],
        SNAPSHOT_SCHEMA,
    )
    got = {r["id"]: (r["change"], list(r["changed_fields"])) for r in scd2.classify_changes(hist, src).collect()}
    assert got == {
        "same": ("unchanged", []),
        "chg": ("changed", ["brewery_type", "phone"]),
        "gone": ("absent", []),
        "new": ("new", []),
        "two": ("changed", ["brewery_type"]),
    }


# -- brute force -------------------------------------------------------------------

IDX = {c: i for i, c in enumerate(HISTORY_COLUMNS)}


def _tracked(row):
    vals = [row[IDX[f]] for f in TRACKED_FIELDS]
    ci = TRACKED_FIELDS.index("country")
    if vals[ci] == "":
        vals[ci] = None
    return tuple(vals)


def brute_force_merge(history, snapshot, day):
    """One snapshot into a history, written directly from the merge rules."""
    distinct = set(snapshot)
    by_id = {}
    for r in distinct:
        if r[2] is not None:
            by_id.setdefault(r[2], []).append(r)
    src = {}
    for k, rs in by_id.items():
        if len(rs) == 1:
            rec = list(rs[0][2:])
            if rec[RECORD_FIELDS.index("country")] == "":
                rec[RECORD_FIELDS.index("country")] = None
            src[k] = tuple(rec)
    out = [r for r in history if not (r[IDX["flag"]] == 1 and r[0] is not None)]
    current = {}
    for r in set(r for r in history if r[IDX["flag"]] == 1 and r[0] is not None):
        current.setdefault(r[0], []).append(r)
    for k, rows in current.items():
        s = src.get(k)
        if s is None or (len(rows) == 1 and _tracked(rows[0]) == _tracked(s + (None, None, None))):
            out.extend(rows)
        else:
            out.extend(r[:-2] + (day, 0) for r in rows)
            out.append(s + (day, None, 1))
    for k, s in src.items():
        if k not in current:
            out.append(s + (day, None, 1))
    return out


def random_case(seed):
    rnd = random.Random(seed)
    types = ["micro", "nano", None, "Micro"]
    countries = ["US", "IE", "", None, " US"]
    history = []
    for k in range(12):
        key = f"k{k}"
        if rnd.random() < 0.7:
            row = hist_row(key, type_=rnd.choice(types), country=rnd.choice(countries[:2] + [None]), start=D(2024, 12, rnd.randint(1, 20)))
            history.append(row)
            if rnd.random() < 0.2:
                history.append(row)
            if rnd.random() < 0.1:
                history.append(hist_row(key, type_="other", start=D(2024, 11, 1)))
    history.append(hist_row(None, name="junk"))
    snaps = []
    for n, (day, hour) in enumerate([(1, 6), (2, 6), (2, 18), (4, 6), (5, 6)]):
        sid = snapshot_name(D(2025, 2, day), hour)
        rows = []
        for k in range(14):
            if rnd.random() < 0.25:
                continue
            r = snap_row(sid, f"k{k}", type_=rnd.choice(types), country=rnd.choice(countries), phone=rnd.choice([None, "1", "2"]))
            rows.append(r)
            if rnd.random() < 0.1:
                rows.append(r)
            if rnd.random() < 0.05:
                rows.append(snap_row(sid, f"k{k}", name="other"))
        if rnd.random() < 0.5:
            rows.append(snap_row(sid, None))
        snaps.append((sid, D(2025, 2, day), rows))
    return history, snaps


@pytest.mark.parametrize("seed", range(4))
def test_one_pass_merge_equals_brute_force_fold(spark, seed):
    history, snaps = random_case(seed)
    expected = history
    for _, day, rows in snaps:
        expected = brute_force_merge(expected, rows, day)
    hist_df = spark.createDataFrame(history, HISTORY_SCHEMA)
    snap_df = spark.createDataFrame([r for _, _, rows in snaps for r in rows], SNAPSHOT_SCHEMA)
    got = sorted((tuple(r) for r in scd2.merge(hist_df, snap_df).collect()), key=repr)
    assert got == sorted(expected, key=repr)


def test_hot_ids_copies_and_many_different_rows(spark):
    from brewlake.operators.clean import clean_snapshots, quarantined_rows

    sid = snapshot_name(D(2025, 3, 1))
    copies = [snap_row(sid, "pinned", name="Featured")] * 3000
    different = [snap_row(sid, "placeholder", name=f"n{i}") for i in range(2000)]
    normal = [snap_row(sid, f"k{i}") for i in range(50)]
    df = spark.createDataFrame(copies + different + normal, SNAPSHOT_SCHEMA).repartition(16)
    clean = {r["id"] for r in clean_snapshots(df).collect()}
    assert "pinned" in clean and "placeholder" not in clean and len(clean) == 51
    q = quarantined_rows(df)
    assert q.where("id = 'placeholder'").count() == 2000 and q.where("id = 'pinned'").count() == 0
    merged = scd2.merge(None, df)
    assert merged.where("id = 'placeholder'").count() == 0 and merged.where("id = 'pinned'").count() == 1


def test_effective_date_overrides_the_date_in_the_name(spark):
    hist = spark.createDataFrame([hist_row("a", start=D(2025, 1, 1))], HISTORY_SCHEMA)
    src = spark.createDataFrame([snap_row(snapshot_name(D(2025, 2, 1)), "a", type_="big")], SNAPSHOT_SCHEMA)
    got = rows_of(scd2.merge(hist, src, effective_date=D(2025, 2, 10)))
    assert got == sorted([("a", "micro", "US", D(2025, 1, 1), D(2025, 2, 10), 0), ("a", "big", "US", D(2025, 2, 10), None, 1)], key=repr)


def test_change_log_of_the_six_keys(spark):
    snaps = six_key_snapshots(spark)
    log = sorted(
        (r["snapshot_id"][8:10], r["id"], r["action"], r["eff_start_date"].day, r["eff_end_date"].day if r["eff_end_date"] else None)
        for r in scd2.change_log(None, snaps).collect()
    )
    assert log == sorted([
        ("01", "1", "opened", 1, None), ("01", "2", "opened", 1, 2), ("01", "3", "opened", 1, 2),
        ("01", "4", "opened", 1, None), ("01", "6", "opened", 1, 2),
        ("02", "2", "closed", 1, 2), ("02", "2", "opened", 2, None), ("02", "3", "closed", 1, 2),
        ("02", "3", "opened", 2, 3), ("02", "5", "opened", 2, None), ("02", "6", "closed", 1, 2),
        ("02", "6", "opened", 2, 3),
        ("03", "3", "closed", 2, 3), ("03", "3", "opened", 3, None), ("03", "6", "closed", 2, 3),
        ("03", "6", "opened", 3, None),
    ])


def test_rows_that_differ_only_in_landing_time_conflict(spark):
    record = {f: "x" for f in RECORD_FIELDS} | {"id": "pinned", "longitude": 1.0, "latitude": 2.0}
    rows = [
        record | {"snapshot_id": "2025_02_01_06_00_00_breweries", "landed_at": dt.datetime(2025, 2, 1, 6, minute)}
        for minute in (1, 2)
    ]
    snapshots = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    assert scd2.merge(None, snapshots).count() == 0
    assert [r.id for r in scd2.merge(None, snapshots.drop("landed_at")).collect()] == ["pinned"]


def test_impossible_date_in_a_name_is_an_error(spark):
    snapshot = spark.createDataFrame([snap_row("2025_02_30_06_00_00_breweries", "a")], SNAPSHOT_SCHEMA)
    with pytest.raises(Exception, match="no valid date"):
        scd2.merge(None, snapshot).collect()


def test_date_error_survives_column_pruning(spark):
    """A merge that would end a version before its start fails even if nobody reads the end date."""
    history = spark.createDataFrame([hist_row("a", start=D(2025, 5, 1))], HISTORY_SCHEMA)
    snapshot = spark.createDataFrame([snap_row(snapshot_name(D(2025, 3, 1)), "a", type_="new")], SNAPSHOT_SCHEMA)
    for result in (scd2.merge(history, snapshot).groupBy("brewery_type").count(), scd2.change_log(history, snapshot)):
        with pytest.raises(Exception, match=scd2.MERGE_DATE_ERROR):
            result.collect()


def test_blank_country_of_an_untouched_row_becomes_null(spark):
    history = spark.createDataFrame([hist_row("a", country=""), hist_row("b", country="", flag=0)], HISTORY_SCHEMA)
    snapshot = spark.createDataFrame([snap_row(snapshot_name(D(2025, 3, 1)), "c")], SNAPSHOT_SCHEMA)
    assert {r["id"]: r["country"] for r in scd2.merge(history, snapshot).collect()} == {"a": None, "b": None, "c": "US"}


def test_rows_travel_to_their_key_once(spark, tmp_path):
    from brewlake.plans.snapshot_reports import latest_record_per_brewery

    rows = [snap_row(snapshot_name(D(2025, 2, d)), "a", name=str(d)) for d in (1, 2)]
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(f"{tmp_path}/brewery_snapshots.parquet")
    latest = latest_record_per_brewery(spark, str(tmp_path))
    assert [r["name"] for r in latest.collect()] == ["2"]
    plan = latest._jdf.queryExecution().sparkPlan().toString() + latest._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_keys_with_very_many_rows_are_cleaned_like_others(spark, monkeypatch):
    from brewlake.operators import clean

    first, second = (snapshot_name(D(2025, 2, d)) for d in (1, 2))
    rows = [snap_row(first, "same")] * 5 + [snap_row(second, "same", name=n) for n in "xyx"]
    rows += [snap_row(first, "differs", name=n) for n in "xyzxyz"] + [snap_row(first, "once")]
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    monkeypatch.setattr(clean, "LARGE_KEY_ROWS", 2)
    assert sorted((r["snapshot_id"], r["id"]) for r in clean.clean_snapshots(df).collect()) == [(first, "once"), (first, "same")]
    assert rows_of(scd2.merge(None, df)) == rows_of(scd2.merge(None, df.distinct()))
