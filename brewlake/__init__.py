"""brewlake: a brewery-directory lake on Spark.

Raw API responses land as bronze snapshots, snapshots fold into a type-2
slowly changing history (silver), and the history feeds counts per brewery
type and country (gold).  Every job is a Spark DataFrame plan; I/O sits at
the edges in :mod:`brewlake.sources`.
"""

from brewlake.schema import (
    HISTORY_COLUMNS,
    RECORD_FIELDS,
    SNAPSHOT_COLUMNS,
    TRACKED_FIELDS,
    TableSpec,
)

__all__ = [
    "HISTORY_COLUMNS",
    "RECORD_FIELDS",
    "SNAPSHOT_COLUMNS",
    "TRACKED_FIELDS",
    "TableSpec",
]
