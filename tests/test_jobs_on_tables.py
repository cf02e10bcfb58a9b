"""Jobs over the sf0.01 tables against brute-force versions computed here."""

import hashlib
import math
from decimal import Decimal
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brewlake.plans import gold, history_reports as H, silver as SV, snapshot_reports as S
from brewlake.schema import HISTORY_COLUMNS, RECORD_FIELDS
from brewlake.session import read_input
from tests.support import data_dir, normalized_rows, spark_rows
from tests.test_scd2 import brute_force_merge


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _pending_fold(spark, folder):
    history = [tuple(r) for r in read_input(spark, folder, "silver_history").select(*HISTORY_COLUMNS).collect()]
    mark = read_input(spark, folder, "run_ledger").agg(F.max("snapshot_file")).first()[0]
    snaps = read_input(spark, folder, "brewery_snapshots").where(F.concat("snapshot_id", F.lit(".json")) > mark)
    by_snapshot = defaultdict(list)
    for r in snaps.collect():
        by_snapshot[r["snapshot_id"]].append(tuple(r))
    out = history
    for sid in sorted(by_snapshot):
        y, m, d = (int(x) for x in sid.split("_")[:3])
        import datetime as dt

        out = brute_force_merge(out, by_snapshot[sid], dt.date(y, m, d))
    return out, sorted(by_snapshot)


def test_incremental_refresh_equals_fold_one_snapshot_at_a_time(spark, folder):
    expected, pending = _pending_fold(spark, folder)
    got = SV.silver_incremental_refresh(spark, folder)
    # The table is published partitioned by country: '' reads back as NULL.
    ci = HISTORY_COLUMNS.index("country")
    expected = [r[:ci] + (None if r[ci] == "" else r[ci],) + r[ci + 1:] for r in expected]
    got_rows, want_rows = spark_rows(got), normalized_rows(expected)
    missing = [r for r in want_rows if r not in got_rows][:3]
    extra = [r for r in got_rows if r not in want_rows][:3]
    assert got_rows == want_rows, (missing, extra)
    ledger = SV.ledger_after_refresh(spark, folder)
    old = sorted(tuple(r) for r in read_input(spark, folder, "run_ledger").select("processed_at", "snapshot_file").collect())
    rows = [tuple(r) for r in ledger.collect()]
    added = [r for r in rows if r not in old]
    assert sorted(r for r in rows if r in old) == old
    assert sorted(f for _, f in added) == [f"{p}.json" for p in pending]


def test_restart_equals_uninterrupted_run(spark, folder):
    assert spark_rows(SV.silver_restart_after_failure(spark, folder)) == spark_rows(SV.silver_incremental_refresh(spark, folder))


def test_gold_change_report_adds_up(spark, folder):
    report = gold.gold_change_report(spark, folder)
    before = {(r[0], r[1]): r[2] for r in gold.gold_counts(read_input(spark, folder, "silver_history")).collect()}
    after = {(r[0], r[1]): r[2] for r in gold.gold_counts(SV.silver_incremental_refresh(spark, folder)).collect()}
    for r in report.collect():
        k = (r["brewery_type"], r["country"])
        assert (r["before_count"], r["after_count"]) == (before.get(k, 0), after.get(k, 0))
        assert r["delta"] == r["after_count"] - r["before_count"]
    assert report.count() == len(set(before) | set(after))


def test_row_fingerprint_recomputed_in_python(spark, folder):
    def text(v):
        """A double as Java writes it: plain between 1e-3 and 1e7, else d.dddE<n>."""
        if not isinstance(v, float):
            return v
        r = repr(v)
        if v == 0 or 1e-3 <= abs(v) < 1e7:
            return r if "." in r else r + ".0"
        sign, digits, exp = Decimal(r).normalize().as_tuple()
        ds = "".join(map(str, digits))
        return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(len(ds) - 1 + exp)

    hist = read_input(spark, folder, "silver_history")
    got = H.row_fingerprint(spark, folder).collect()
    rows = hist.collect()
    want = sorted(
        ((r["id"], r["eff_start_date"], r["flag"],
          hashlib.md5("|".join(text(r[f]) for f in RECORD_FIELDS if r[f] is not None).encode()).hexdigest())
         for r in rows),
        key=repr,
    )
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_strict_fingerprint_law(spark, folder):
    df = H.row_fingerprint_strict(spark, folder)
    hist = read_input(spark, folder, "silver_history")
    fields = [F.when(F.col("country") == "", None).otherwise(F.col("country")).alias("country") if f == "country" else F.col(f) for f in RECORD_FIELDS]
    keyed = hist.select(F.struct(*fields).alias("rec"), F.md5(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})).alias("h"))
    per_hash = keyed.groupBy("h").agg(F.countDistinct("rec").alias("n"))
    per_rec = keyed.groupBy("rec").agg(F.countDistinct("h").alias("n"))
    assert per_hash.where("n > 1").count() == 0 and per_rec.where("n > 1").count() == 0
    assert df.count() == hist.count()


def test_clusters_equal_union_find(spark, folder):
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in H.listing_duplicate_clusters(spark, folder).collect()}
    cur = read_input(spark, folder, "silver_history").where("flag = 1 AND id IS NOT NULL").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = defaultdict(set)
    for r in cur:
        parent.setdefault(r["id"], r["id"])
        if r["phone"] is not None:
            links["p" + r["phone"]].add(r["id"])
        url = r["website_url"]
        if url is not None and "://" in url:
            host = url.split("://", 1)[1]
            for sep in "/?":
                host = host.split(sep, 1)[0]
            host = host.lower()
            host = host[4:] if host.startswith("www.") else host
            if host:
                links["h" + host].add(r["id"])
    for ids in links.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    want = {n: (min(members), len(members)) for members in comps.values() for n in members}
    assert got == want


def test_approximate_counts_within_tolerance(spark, folder):
    snaps = read_input(spark, folder, "brewery_snapshots")
    exact = {r[0]: r[1] for r in snaps.groupBy("snapshot_id").agg(F.countDistinct("id")).collect()}
    for r in S.approx_distinct_ids_per_snapshot(spark, folder).collect():
        assert abs(r["approx_ids"] - exact[r["snapshot_id"]]) <= 0.05 * exact[r["snapshot_id"]]
    country = F.when(F.col("country") == "", None).otherwise(F.col("country"))
    exact = {r[0]: r[1] for r in snaps.groupBy(country).agg(F.countDistinct("id")).collect()}
    for r in S.approx_distinct_breweries_by_country(spark, folder).collect():
        assert abs(r["approx_ids"] - exact[r["country"]]) <= 0.05 * exact[r["country"]]


def test_age_quantiles_within_rank_tolerance(spark, folder):
    import datetime as dt

    rows = read_input(spark, folder, "silver_history").where("flag = 1 AND id IS NOT NULL").collect()
    ages = defaultdict(list)
    for r in rows:
        ages[r["brewery_type"]].append((dt.date(2025, 1, 31) - r["eff_start_date"]).days)
    for r in H.approx_version_age_quantiles(spark, folder).collect():
        values = sorted(ages[r["brewery_type"]])
        n = len(values)
        assert r["rows"] == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - rank) for k in ranks) <= slack


def test_repaired_table_history_is_clean(spark, folder):
    from brewlake.operators.history import integrity_problems

    assert integrity_problems(H.history_repair(spark, folder)).count() == 0


def test_change_log_counts_match_the_merge(spark, folder):
    log = SV.merge_change_log(spark, folder)
    merged = SV.snapshot_replay(spark, folder)
    hist = read_input(spark, folder, "silver_history")
    current_keyed = hist.where("flag = 1 AND id IS NOT NULL").distinct().count()
    untouched = hist.where("NOT (flag = 1 AND id IS NOT NULL)").count()
    opened = log.where("action = 'opened'").count()
    closed = log.where("action = 'closed'").count()
    assert opened == merged.count() - current_keyed - untouched
    assert closed == merged.where("flag = 0").count() - hist.where("flag = 0").count()


def test_long_chains_settle(spark):
    from brewlake.operators.clusters import connected_components

    n = 1000
    nodes = spark.range(n).select("id")
    edges = spark.createDataFrame([(n - 1 - i - k, i) for i in range(n - 1) for k in (0, 1)], "id long, link long")
    assert {r.label for r in connected_components(nodes, edges).collect()} == {0}
