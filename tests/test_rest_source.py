"""The rest_json data source over file:// pages and injected transports."""

import json
import os
import tempfile
from brewlake.sources.rest import register


def read(spark, url, pages, **opts):
    register(spark)
    reader = spark.read.format("rest_json").option("url", url).option("pages", pages).option("retry_delay", "0")
    for k, v in opts.items():
        reader = reader.option(k, str(v))
    return reader.option("snapshot_id", "2025_03_18_06_00_00_breweries").load()


def test_transient_failures_are_retried(spark):
    folder = tempfile.mkdtemp(prefix="rest-flaky-")
    df = read(spark, f"{folder}/{{page}}", 2, transport="tests.rest_transports:flaky")
    got = sorted((r["page"], r["attempt"], r["status"]) for r in df.collect())
    assert got == [(1, 1, 503), (1, 2, 503), (1, 3, 200), (2, 1, 503), (2, 2, 503), (2, 3, 200)]
