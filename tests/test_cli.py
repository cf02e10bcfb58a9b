"""The daily command end to end over file:// pages built here."""

import json
import os
import tempfile

from brewlake.__main__ import main
from brewlake.plans.silver import read_history


def test_run_command_passes_parameters(spark):
    import datetime as dt

    from brewlake.__main__ import parse_params
    from tests.support import data_dir

    assert parse_params(["day=2024-10-31", "top=5", "snapshot_id=x_y"]) == {
        "day": dt.date(2024, 10, 31), "top": 5, "snapshot_id": "x_y"
    }
    out = tempfile.mkdtemp(prefix="run-out-") + "/top"
    main(["run", "top_churn_breweries", "--data", data_dir("sf0.001"), "--out", out, "--param", "top=3"])
    assert spark.read.parquet(out).count() <= 3


def test_shuffles_are_sized_from_the_input(spark):
    from brewlake.session import INITIAL_PARTITIONS_CONF, input_bytes, size_shuffles
    from tests.support import data_dir

    folder = data_dir("sf0.01")
    assert input_bytes(spark, [folder]) > 0
    previous = spark.conf.get(INITIAL_PARTITIONS_CONF, None)
    spark.conf.unset(INITIAL_PARTITIONS_CONF)
    try:
        assert size_shuffles(spark, [folder]) >= int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(INITIAL_PARTITIONS_CONF, "4096")
        assert size_shuffles(spark, [folder]) == 4096
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_CONF)
        if previous:
            spark.conf.set(INITIAL_PARTITIONS_CONF, previous)
