"""Safe replacement of tables and typed read-back of partitioned tables."""

import datetime as dt
import os

import pytest

from brewlake.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, RECORD_FIELDS
from brewlake.sources import files
from brewlake.sources.tables import read_mark, read_table, replace_table, write_table
from brewlake.session import new_work_dir


class Stop(Exception):
    pass


def history_rows(countries):
    rows = []
    for i, c in enumerate(countries):
        rec = {f: None for f in RECORD_FIELDS}
        rec.update(id=f"id{i}", name="n", country=c)
        rows.append((*[rec[f] for f in RECORD_FIELDS], dt.date(2025, 1, 1), None, 1))
    return rows


def test_partition_roundtrip_keeps_text_and_order(spark):
    path = new_work_dir(spark, "test-roundtrip") + "/t"
    df = spark.createDataFrame(history_rows(["007", None, "", "United States"]), HISTORY_SCHEMA)
    write_table(df, path, ("country",))
    back = read_table(spark, path, HISTORY_SCHEMA)
    assert back.columns == list(HISTORY_COLUMNS)
    assert sorted((r["id"], r["country"]) for r in back.collect()) == [
        ("id0", "007"), ("id1", None), ("id2", None), ("id3", "United States")
    ]


def test_missing_table_reads_as_none(spark):
    assert read_table(spark, new_work_dir(spark, "test-missing") + "/t", HISTORY_SCHEMA) is None


def test_unreadable_table_is_an_error(spark):
    path = new_work_dir(spark, "test-broken") + "/t"
    os.makedirs(path.replace("file:", ""), exist_ok=True)
    with open(os.path.join(path.replace("file:", ""), "part-0.parquet"), "w") as f:
        f.write("not parquet")  # a deliberately corrupt file, made up for the test
    with pytest.raises(Exception):
        read_table(spark, path, HISTORY_SCHEMA).collect()


@pytest.mark.parametrize("step", ["staged", "backed_up"])
def test_failed_replace_keeps_old_table(spark, step):
    path = new_work_dir(spark, "test-replace") + "/t"
    old = spark.createDataFrame(history_rows(["A", "B"]), HISTORY_SCHEMA)
    replace_table(old, path, ("country",), marks=["m1"])
    new = spark.createDataFrame(history_rows(["C"]), HISTORY_SCHEMA)

    def fault(s):
        if s == step:
            raise Stop(s)

    with pytest.raises(Stop):
        replace_table(new, path, ("country",), marks=["m2"], fault=fault)
    back = read_table(spark, path, HISTORY_SCHEMA)
    assert sorted(r["country"] for r in back.collect()) == ["A", "B"]
    assert read_mark(spark, path) == ["m1"]
    parent = path.rsplit("/", 1)[0]
    assert [n for n in files.list_names(spark, parent) if ".staging-" in n] == []


def test_replace_table_that_the_query_reads(spark):
    path = new_work_dir(spark, "test-self") + "/t"
    replace_table(spark.createDataFrame(history_rows(["A", "A", "B"]), HISTORY_SCHEMA), path)
    current = read_table(spark, path, HISTORY_SCHEMA)
    replace_table(current.where("country = 'A'"), path, marks=["x"])
    assert read_table(spark, path, HISTORY_SCHEMA).count() == 2
    assert read_mark(spark, path) == ["x"]
