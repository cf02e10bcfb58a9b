"""URL rules looked up by hashed expressions.

A rule names a host and a path prefix.  Each URL is expanded into every pair
of host suffix and path prefix that a rule could name, and these expressions
meet the rules in an equi-join on the first four bytes of their digests.  The
full digest then confirms each match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.session import read_input

ALLOW, BLOCK = "allow", "block"

#: Verdict, host and path of the standard rules.
RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
PREFIX_CHARS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for NULL and for text without ``://``."""
    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """The rule and verdict for each row of ``pages``.

    ``pages`` has ``id`` (any type) and ``url``; ``rules`` has ``verdict``,
    ``host`` (without a leading dot) and ``path``.  A rule fits its host and all subdomains where
    the path starts with the rule's.  The longest rule wins; of rules that
    contradict each other word for word, the blocking one.  URLs without a
    rule get ``default``.  Returns ``id``, ``host``, ``path``, ``rule`` and
    ``verdict``, one row per input row.

    Rules decide which expressions are worth making: host suffixes with as
    many labels, and path prefixes as long, as some rule has.  Both lists are
    bounded by the lengths that URLs allow.
    """
    labels = F.size(F.split("host", r"\."))
    shape = rules.agg(F.collect_set(labels).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.struct(F.monotonically_increasing_id().alias("row"), "id", host.alias("host"), path.alias("path")).alias("page"))
    host, path = F.col("page.host"), F.col("page.path")
    suffixes = [F.when(F.size(F.split(host, r"\.")) >= n, F.substring_index(host, ".", -n)) for n in sorted(shape.labels)]
    prefixes = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(shape.lengths)]
    digests = F.array_compact(F.array(*[_digest(h, p) for h in suffixes for p in prefixes]))
    expressions = urls.select("page", F.explode_outer(digests).alias("digest"))

    listed = rules.select(
        "verdict",
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
    )
    listed = listed.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_CHARS))
    fits = F.when(
        F.col("digest") == F.col("rule_digest"),
        F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == BLOCK).alias("blocks"), "rule", "verdict"),
    )
    matched = expressions.withColumn("prefix", F.substring("digest", 1, PREFIX_CHARS)).join(listed, "prefix", "left")
    best = matched.groupBy("page").agg(F.max(fits).alias("best"))
    return best.select(
        "page.id", "page.host", "page.path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the standard rules on every page's URL, one row per page."""
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    pages = read_input(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url")
    return judge(pages, rules).withColumnRenamed("id", "page_id")
