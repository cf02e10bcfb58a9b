"""Snapshot names, their timestamps and ledger file names.

A snapshot is named ``YYYY_MM_DD_HH_MM_SS_breweries`` after the UTC time its
fetch started, so name order is time order.  The ledger records the file
name, which adds ``.json``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of every snapshot name and extension of every snapshot file.
SNAPSHOT_SUFFIX = "_breweries"
FILE_EXTENSION = ".json"
# Pattern of a snapshot name: six zero-padded time fields and the suffix.
SNAPSHOT_NAME_PATTERN = r"^\d{4}_\d{2}_\d{2}_\d{2}_\d{2}_\d{2}_breweries$"
TIME_FORMAT = "yyyy_MM_dd_HH_mm_ss"


def _parts(name: Column) -> Column:
    return F.split(name, "_")


def snapshot_time(name: Column) -> Column:
    """UTC timestamp read from the first six underscore-separated fields."""
    p = _parts(name)
    return F.try_make_timestamp(
        p.getItem(0).try_cast("int"),
        p.getItem(1).try_cast("int"),
        p.getItem(2).try_cast("int"),
        p.getItem(3).try_cast("int"),
        p.getItem(4).try_cast("int"),
        p.getItem(5).try_cast("int"),
        F.lit("UTC"),
    )


def snapshot_date(name: Column) -> Column:
    """Date read from the first three underscore-separated fields."""
    p = _parts(name)
    return F.try_to_date(F.concat_ws("-", p.getItem(0), p.getItem(1), p.getItem(2)), "yyyy-M-d")


def file_name(name: Column) -> Column:
    """Ledger file name of a snapshot: the name plus ``.json``."""
    return F.concat(name, F.lit(FILE_EXTENSION))


def strip_extension(file: Column) -> Column:
    """Snapshot name of a ledger file: the file name without its final ``.json``."""
    return F.regexp_replace(file, r"\.json$", "")


def format_snapshot_name(ts: Column) -> Column:
    """Inverse of :func:`snapshot_time`: ``YYYY_MM_DD_HH_MM_SS_breweries`` in UTC."""
    utc_wall_clock = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc_wall_clock, TIME_FORMAT), F.lit(SNAPSHOT_SUFFIX))


def has_valid_date(name: str) -> bool:
    """Whether the first three fields of a snapshot name are a date of the calendar."""
    try:
        dt.date(*map(int, name.split("_")[:3]))
    except (TypeError, ValueError):
        return False
    return True


def is_snapshot_name(name: Column) -> Column:
    return name.rlike(SNAPSHOT_NAME_PATTERN)
