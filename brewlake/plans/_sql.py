"""Text helpers for the reference SQL statements kept beside the jobs."""

from brewlake.schema import HISTORY_COLUMNS, RECORD_FIELDS, SNAPSHOT_COLUMNS, TRACKED_FIELDS

FIELDS = ", ".join(RECORD_FIELDS)
HISTORY = ", ".join(HISTORY_COLUMNS)
SNAPSHOT = ", ".join(SNAPSHOT_COLUMNS)


def prefixed(alias: str, cols=RECORD_FIELDS) -> str:
    return ", ".join(f"{alias}.{c}" for c in cols)


def any_distinct(a: str, b: str, cols=TRACKED_FIELDS, blank_country: bool = False) -> str:
    """SQL that is true when two aliases differ on any of ``cols``, null-safely.

    With ``blank_country`` an empty country compares equal to NULL.
    """
    def side(alias, c):
        return f"NULLIF({alias}.{c}, '')" if blank_country and c == "country" else f"{alias}.{c}"

    return "(" + " OR ".join(f"{side(a, c)} IS DISTINCT FROM {side(b, c)}" for c in cols) + ")"


# Snapshot rows cleaned: identical rows once, NULL ids and conflicting ids out,
# '' country as NULL.  Used by several statements as a CTE named clean.
CLEAN_CTE = f"""
dedup AS (SELECT DISTINCT {SNAPSHOT} FROM brewery_snapshots WHERE id IS NOT NULL),
clean AS (
  SELECT snapshot_id, landed_at, {", ".join("NULLIF(country, '') AS country" if c == "country" else c for c in RECORD_FIELDS)}
  FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_id, id) AS n FROM dedup) AS t
  WHERE n = 1)
"""
