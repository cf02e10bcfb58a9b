"""Reports over the silver history: current state, point-in-time state,
per-key statistics, integrity, fingerprints and location counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.values import blank_to_null, legacy_fingerprint, strict_fingerprint
from brewlake.operators import history as hist
from brewlake.operators.clusters import duplicate_listing_clusters
from brewlake.operators.marts import count_by, daily_counts
from brewlake.plans._sql import FIELDS, HISTORY, any_distinct, prefixed
from brewlake.schema import HISTORY_COLUMNS, RECORD_FIELDS, START
from brewlake.session import read_input

DEFAULT_AS_OF = dt.date(2024, 12, 31)
SERIES_FIRST_DAY = dt.date(2024, 6, 1)
SERIES_LAST_DAY = dt.date(2025, 1, 31)
DIFF_DAYS = (dt.date(2024, 10, 31), dt.date(2025, 1, 31))
AGE_REFERENCE_DAY = dt.date(2025, 1, 31)
# Snapshot-name prefixes of the recent snapshots (February and March 2025).
RECENT_SNAPSHOT_PREFIXES = ("2025_02", "2025_03")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_history")


def _valid_sql(day: dt.date) -> str:
    return f"eff_start_date <= DATE '{day}' AND (eff_end_date IS NULL OR DATE '{day}' < eff_end_date)"


# -- current and point-in-time state ---------------------------------------

CURRENT_ROWS_SQL = f"SELECT {HISTORY} FROM silver_history WHERE flag = 1"


def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions as stored: repeats and NULL ids kept."""
    return hist.current(_history(spark, data_dir)).select(*HISTORY_COLUMNS)


STATE_AT_END_OF_DAY_SQL = f"SELECT {FIELDS}, eff_start_date FROM silver_history WHERE {_valid_sql(DEFAULT_AS_OF)}"


def history_as_of(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The brewery table as it stood at the end of ``day``."""
    return hist.as_of(_history(spark, data_dir), day).select(*RECORD_FIELDS, "eff_start_date")


COUNTS_AT_END_OF_DAY_SQL = f"""
SELECT brewery_type, NULLIF(country, '') AS country, count(id) AS brewery_count
FROM silver_history WHERE {_valid_sql(DEFAULT_AS_OF)} GROUP BY 1, 2
"""


def gold_as_of(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Breweries per type and country at the end of ``day``."""
    return count_by(hist.as_of(_history(spark, data_dir), day))


DAILY_COUNTS_SQL = f"""
SELECT d.as_of_date, h.brewery_type, NULLIF(h.country, '') AS country, count(h.id) AS brewery_count
FROM (SELECT CAST(range AS DATE) AS as_of_date
      FROM range(DATE '{SERIES_FIRST_DAY}', DATE '{SERIES_LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
JOIN silver_history AS h
  ON h.eff_start_date <= d.as_of_date AND (h.eff_end_date IS NULL OR d.as_of_date < h.eff_end_date)
GROUP BY 1, 2, 3
"""


def gold_daily_series(
    spark: SparkSession, data_dir: str, first_day: dt.date = SERIES_FIRST_DAY, last_day: dt.date = SERIES_LAST_DAY
) -> DataFrame:
    """Breweries per type and country at the end of every day of the range."""
    return daily_counts(_history(spark, data_dir), first_day, last_day)


STATE_PER_DAY_SQL = f"""
SELECT d.as_of_date, {prefixed("h")}, h.eff_start_date
FROM (SELECT CAST(range AS DATE) AS as_of_date
      FROM range(DATE '{SERIES_FIRST_DAY}', DATE '{SERIES_LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
JOIN silver_history AS h
  ON h.eff_start_date <= d.as_of_date AND (h.eff_end_date IS NULL OR d.as_of_date < h.eff_end_date)
"""


def history_as_of_range(
    spark: SparkSession, data_dir: str, first_day: dt.date = SERIES_FIRST_DAY, last_day: dt.date = SERIES_LAST_DAY
) -> DataFrame:
    """The breweries as they stood at the end of every day of the range, row by row."""
    rows = hist.as_of_range(_history(spark, data_dir), first_day, last_day)
    return rows.select("as_of_date", *RECORD_FIELDS, START)


def _records_at(day: dt.date) -> str:
    return f"SELECT DISTINCT {FIELDS} FROM silver_history WHERE id IS NOT NULL AND {_valid_sql(day)}"


STATE_DIFF_BETWEEN_DAYS_SQL = f"""
WITH s1 AS ({_records_at(DIFF_DAYS[0])}), s2 AS ({_records_at(DIFF_DAYS[1])}),
diff AS (SELECT id FROM (SELECT * FROM s1 EXCEPT SELECT * FROM s2)
         UNION SELECT id FROM (SELECT * FROM s2 EXCEPT SELECT * FROM s1))
SELECT id, CASE WHEN id NOT IN (SELECT id FROM s1) THEN 'added'
                WHEN id NOT IN (SELECT id FROM s2) THEN 'removed' ELSE 'changed' END AS kind
FROM diff
"""


def history_diff_between_dates(
    spark: SparkSession, data_dir: str, day1: dt.date = DIFF_DAYS[0], day2: dt.date = DIFF_DAYS[1]
) -> DataFrame:
    """Breweries whose recorded state differs between the end of two days."""
    return hist.diff_between(_history(spark, data_dir), day1, day2)


# -- per-key statistics and integrity ----------------------------------------

VERSION_STATS_SQL = f"""
WITH d AS (SELECT id, count(*) AS c FROM (SELECT DISTINCT {HISTORY} FROM silver_history WHERE id IS NOT NULL) AS x GROUP BY id)
SELECT h.id, count(*) AS versions, any_value(d.c) AS distinct_versions,
       min(eff_start_date) AS first_start, max(eff_start_date) AS last_start,
       count(*) FILTER (WHERE flag = 1) AS current_rows,
       count(*) FILTER (WHERE eff_end_date = eff_start_date) AS zero_length
FROM silver_history AS h JOIN d ON h.id = d.id
GROUP BY h.id
"""


def version_stats_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery: versions, distinct versions, first/last start, current rows, zero-length versions."""
    return hist.version_stats(_history(spark, data_dir))


_ALL_COLS_DIFFER = any_distinct("a", "b", HISTORY_COLUMNS)
INTEGRITY_PROBLEMS_SQL = f"""
WITH h AS (SELECT * FROM silver_history WHERE id IS NOT NULL),
hr AS (SELECT *, row_number() OVER () AS rid FROM h),
simple AS (
  SELECT id, 'many_current' AS problem, count(*) FILTER (WHERE flag = 1) AS rows FROM h GROUP BY id
    HAVING count(*) FILTER (WHERE flag = 1) > 1
  UNION ALL SELECT id, 'flag_mismatch', count(*) FROM h
    WHERE (flag = 0 AND eff_end_date IS NULL) OR (flag = 1 AND eff_end_date IS NOT NULL) GROUP BY id
  UNION ALL SELECT id, 'bad_interval', count(*) FROM h WHERE eff_end_date < eff_start_date GROUP BY id
  UNION ALL SELECT id, 'no_current', count(*) FROM h GROUP BY id HAVING count(*) FILTER (WHERE flag = 1) = 0),
days AS (SELECT * FROM hr WHERE eff_end_date IS NULL OR eff_end_date > eff_start_date),
ov AS (
  SELECT a.id, 'overlap' AS problem, count(DISTINCT a.rid) AS rows
  FROM days AS a JOIN days AS b ON a.id = b.id AND a.rid <> b.rid AND {_ALL_COLS_DIFFER}
   AND a.eff_start_date < coalesce(b.eff_end_date, DATE '9999-12-31')
   AND b.eff_start_date < coalesce(a.eff_end_date, DATE '9999-12-31')
  GROUP BY a.id)
SELECT * FROM simple UNION ALL SELECT * FROM ov
"""


def history_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries whose stored history breaks type-2 rules, one row per problem."""
    return hist.integrity_problems(_history(spark, data_dir))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rebuilt into one contiguous chain of versions per brewery."""
    return hist.repair(_history(spark, data_dir)).select(*HISTORY_COLUMNS)


# -- location counts -----------------------------------------------------------

CURRENT_BY_REGION_SQL = """
SELECT NULLIF(country, '') AS country, state_province, count(id) AS brewery_count
FROM silver_history WHERE flag = 1 GROUP BY 1, 2
"""


def count_current_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries per country and state or province."""
    return count_by(hist.current(_history(spark, data_dir)), ("country", "state_province"))


TOP_CITIES_SQL = """
SELECT country, city, brewery_count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY brewery_count DESC, city) AS INTEGER) AS rank
  FROM (SELECT NULLIF(country, '') AS country, city, count(DISTINCT id) AS brewery_count
        FROM silver_history WHERE flag = 1 AND id IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2) AS c) AS r
WHERE rank <= 10
"""


def top_cities_by_current_count(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` cities with most current breweries in each country.

    Distinct ids per (country, city) are counted by a two-level aggregate
    (ids first, then cities), so the ranking window only sees one row per
    city; a country holding most breweries still holds only its cities.
    """
    h = hist.current(_history(spark, data_dir)).where(F.col("id").isNotNull() & F.col("city").isNotNull())
    per_city = (
        h.select(blank_to_null(F.col("country")).alias("country"), "city", "id")
        .distinct()
        .groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("brewery_count"))
    )
    w = Window.partitionBy("country").orderBy(F.col("brewery_count").desc(), F.col("city").asc())
    return (
        per_city.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("country", "city", "brewery_count", "rank")
    )


def approx_version_age_quantiles(
    spark: SparkSession, data_dir: str, reference_day: dt.date = AGE_REFERENCE_DAY, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th-percentile age (days) of current versions per type.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregate is partial on the map side; rank error is at most
    ``1/accuracy`` of the group's rows.
    """
    h = hist.current(_history(spark, data_dir)).where(F.col("id").isNotNull())
    age = F.datediff(F.lit(reference_day).cast("date"), F.col("eff_start_date"))
    q = F.percentile_approx(age, [0.5, 0.9], accuracy)
    return (
        h.groupBy("brewery_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "brewery_type",
            "rows",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


# -- fingerprints ------------------------------------------------------------------


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored histories' row fingerprint: MD5 of the pipe-joined non-NULL record fields."""
    h = _history(spark, data_dir)
    return h.select("id", "eff_start_date", "flag", legacy_fingerprint(RECORD_FIELDS).alias("hash_value"))


def row_fingerprint_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint that changes whenever any record field changes, NULL moves included."""
    h = _history(spark, data_dir)
    return h.select("id", "eff_start_date", "flag", strict_fingerprint(RECORD_FIELDS).alias("strict_hash"))


# -- current rows against recent snapshots -----------------------------------------

ABSENT_CURRENT_SQL = f"""
SELECT id, max(eff_start_date) AS last_start FROM silver_history
WHERE flag = 1 AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM brewery_snapshots WHERE id IS NOT NULL AND
                 ({" OR ".join(f"starts_with(snapshot_id, '{p}')" for p in RECENT_SNAPSHOT_PREFIXES)}))
GROUP BY id
"""


def absent_current_report(
    spark: SparkSession, data_dir: str, recent_prefixes: tuple[str, ...] = RECENT_SNAPSHOT_PREFIXES
) -> DataFrame:
    """Current breweries that no recent snapshot mentions (absence is not deletion).

    Recent snapshot ids are deduplicated before the anti-join, so a listing
    repeated on every page is shuffled once per map task, not once per row.
    """
    h = hist.current(_history(spark, data_dir)).where(F.col("id").isNotNull())
    last = h.groupBy("id").agg(F.max("eff_start_date").alias("last_start"))
    snaps = read_input(spark, data_dir, "brewery_snapshots")
    recent = F.lit(False)
    for p in recent_prefixes:
        recent = recent | F.col("snapshot_id").startswith(p)
    seen = snaps.where(recent & F.col("id").isNotNull()).select("id").distinct()
    return last.join(seen, "id", "left_anti")


def listing_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries linked through a shared phone number or website host."""
    return duplicate_listing_clusters(hist.current(_history(spark, data_dir)))
