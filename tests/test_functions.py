"""Fingerprints, snapshot names, quality rules and connected components."""

import datetime as dt

from pyspark.sql import functions as F

from brewlake.functions.naming import format_snapshot_name, snapshot_date, snapshot_time
from brewlake.functions.rules import failed_rules
from brewlake.functions.values import legacy_fingerprint, strict_fingerprint
from brewlake.operators.clusters import connected_components, website_host


def test_legacy_fingerprint_weakness_and_strict_fix(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("a|", "b"), ("a", "|b")], "p string, q string")
    rows = df.select(legacy_fingerprint(["p", "q"]).alias("l"), strict_fingerprint(["p", "q"]).alias("s")).collect()
    assert rows[0]["l"] == rows[1]["l"] and rows[2]["l"] == rows[3]["l"]
    assert len({r["s"] for r in rows}) == 4


def test_legacy_fingerprint_double_text(spark):
    df = spark.createDataFrame([(-96.0746427, 1e7, 1.5e-4, 0.0)], "a double, b double, c double, d double")
    import hashlib

    got = df.select(legacy_fingerprint(["a", "b", "c", "d"]).alias("h")).first()["h"]
    assert got == hashlib.md5(b"-96.0746427|1.0E7|1.5E-4|0.0").hexdigest()


def test_snapshot_names_round_trip(spark):
    df = spark.createDataFrame([("2025_03_18_06_02_21_breweries",)], "n string")
    r = df.select(
        snapshot_time(F.col("n")).alias("t"), snapshot_date(F.col("n")).alias("d"),
        format_snapshot_name(snapshot_time(F.col("n"))).alias("back"),
    ).first()
    assert r["t"] == dt.datetime(2025, 3, 18, 6, 2, 21)
    assert r["d"] == dt.date(2025, 3, 18)
    assert r["back"] == "2025_03_18_06_02_21_breweries"


def test_rules_fail_on_null(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None), (45.0, 10.0, "micro", "https://x", "5551234567", " x ")],
        "latitude double, longitude double, brewery_type string, website_url string, phone string, name string",
    )
    got = [list(r[0]) for r in df.select(failed_rules()).collect()]
    assert got == [["lat_range", "lon_range", "known_type", "url_scheme", "phone_digits", "name_present"], []]


def brute_force_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    nodes = [f"n{i:02d}" for i in range(30)]
    # A long chain through alternating links, a star on one hot link, and singletons.
    edges = [(f"n{i:02d}", f"l{i // 2}") for i in range(1, 20)] + [(f"n{i:02d}", "hot") for i in (0, 25, 26, 27)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"), spark.createDataFrame(edges, "id string, link string")
    )
    assert {r["id"]: r["label"] for r in got.collect()} == brute_force_components(edges, nodes)


def test_website_host(spark):
    df = spark.createDataFrame([("https://www.Example.com/x",), ("http://b.example?q=1",), ("nohost",), ("https:///path",)], "u string")
    assert [r[0] for r in df.select(website_host(F.col("u"))).collect()] == ["example.com", "b.example", None, None]
