"""Column names and Spark schemas of the lake tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The sixteen fields of a brewery record, in the directory API's order.
RECORD_FIELDS: tuple[str, ...] = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude",
    "latitude", "phone", "website_url", "state", "street",
)

# Record fields that hold numbers; every other record field is text.
NUMERIC_FIELDS: tuple[str, ...] = ("longitude", "latitude")

KEY = "id"
PARTITION_COLUMN = "country"

# Fields whose change opens a new version: every record field but the key.
TRACKED_FIELDS: tuple[str, ...] = tuple(f for f in RECORD_FIELDS if f != KEY)

START, END, FLAG = "eff_start_date", "eff_end_date", "flag"
METADATA_COLUMNS: tuple[str, ...] = (START, END, FLAG)

HISTORY_COLUMNS: tuple[str, ...] = RECORD_FIELDS + METADATA_COLUMNS
SNAPSHOT_COLUMNS: tuple[str, ...] = ("snapshot_id", "landed_at") + RECORD_FIELDS
LEDGER_COLUMNS: tuple[str, ...] = ("processed_at", "snapshot_file")


def field_type(name: str) -> T.DataType:
    return T.DoubleType() if name in NUMERIC_FIELDS else T.StringType()


RECORD_SCHEMA = T.StructType([T.StructField(f, field_type(f)) for f in RECORD_FIELDS])

HISTORY_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField(START, T.DateType()),
        T.StructField(END, T.DateType()),
        T.StructField(FLAG, T.IntegerType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + list(RECORD_SCHEMA.fields)
)

LEDGER_SCHEMA = T.StructType(
    [T.StructField("processed_at", T.TimestampType()), T.StructField("snapshot_file", T.StringType())]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """How a type-2 history is keyed, tracked and laid out.

    ``tracked`` defaults to every record field that is not a key; the
    metadata names may be changed, and only the configured names are written.
    """

    keys: tuple[str, ...] = (KEY,)
    fields: tuple[str, ...] = RECORD_FIELDS
    start: str = START
    end: str = END
    flag: str = FLAG
    partition_by: tuple[str, ...] = (PARTITION_COLUMN,)
    tracked_override: tuple[str, ...] | None = None

    @property
    def tracked(self) -> tuple[str, ...]:
        if self.tracked_override is not None:
            return self.tracked_override
        return tuple(f for f in self.fields if f not in self.keys)

    @property
    def metadata(self) -> tuple[str, str, str]:
        return (self.start, self.end, self.flag)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.fields + self.metadata

    @property
    def schema(self) -> T.StructType:
        kinds = [(f, field_type(f)) for f in self.fields]
        kinds += [(self.start, T.DateType()), (self.end, T.DateType()), (self.flag, T.IntegerType())]
        return T.StructType([T.StructField(name, kind) for name, kind in kinds])


DEFAULT_SPEC = TableSpec()
