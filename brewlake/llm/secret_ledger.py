"""Incremental secret scan over a ledger of blobs.

Contents are addressed by their digest, so a text that appears at many paths
or in many versions is one blob.  The ledger records which rule versions have
seen which blob and what they found.  A run scans only pairs of blob and rule
version that the ledger lacks, appends them, and joins the findings of every
blob back to all of its paths.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.text import let
from brewlake.session import new_work_dir, read_input
from brewlake.sources.files import exists


class Rule(NamedTuple):
    """A kind of secret: raise ``version`` whenever ``pattern`` changes.

    ``min_value`` is the least length of group 2 where a match needs one.
    """

    kind: str
    version: int
    pattern: str
    min_value: int = 0


#: Kinds that the digest of the findings covers, in its order.
BASE_RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++))""",
        min_value=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}+"),
)
MORE_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
)
RULES = BASE_RULES + MORE_RULES

MATCHES_PER_RUN = 256
SPANS = "array<struct<start:int,end:int,rule:string>>"


def rule_version(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def find(text: Column, rule: Rule) -> Column:
    """Spans of one kind in ``text``: code points, end exclusive, left to right.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.  Each step of a sum copies the list so far,
    so matches are summed in short runs, which are then moved to their places.
    """
    pattern = F.lit(rule.pattern)

    def positions(matches: Column, pieces: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(pieces, i))
            end = start + F.length(F.get(matches, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule_version(rule)).alias("rule"))
            spans = F.concat(state["spans"], F.array(span))
            if rule.min_value:
                value = F.regexp_extract(F.get(matches, i), rule.pattern, 2)
                spans = F.when(F.length(value) >= rule.min_value, spans).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        def summed(first: Column) -> Column:
            last = F.least(first + MATCHES_PER_RUN, F.size(matches)) - 1
            return F.aggregate(F.sequence(first, last), F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step)

        def moved(state: Column, run: Column) -> Column:
            spans = F.transform(
                run["spans"],
                lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["rule"].alias("rule")),
            )
            return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["runs"], F.array(spans)).alias("runs"))

        runs = F.transform(F.sequence(F.lit(0), F.size(matches) - 1, F.lit(MATCHES_PER_RUN)), summed)
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs"))
        return F.aggregate(runs, start, moved, lambda state: F.flatten(state["runs"]))

    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.when(
        text.rlike(rule.pattern), let(found, lambda m: let(F.split(text, rule.pattern), lambda p: positions(m, p)))
    ).otherwise(F.array().cast(SPANS))


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date and return the findings of every path.

    ``versions`` holds one row per stored version of a file: ``path`` (of any
    type) and ``text``, where NULL counts as empty.  ``ledger`` is a folder
    of Parquet files, created by the first run.  Returns one row per input
    row: ``path``, ``blob`` (SHA-256 of the text) and ``spans``, ordered by
    start and then by rule.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    versions = versions.select("path", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    wanted = F.array(*[F.lit(rule_version(r)) for r in rules])

    def recorded() -> DataFrame:
        schema = f"blob binary, rules array<string>, spans {SPANS}"
        return spark.read.schema(schema).parquet(ledger)

    # Copies of a blob collapse before the shuffle.
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text")).withColumn("missing", wanted)
    if exists(spark, ledger):
        seen = recorded().groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        unseen = F.when(F.col("seen").isNull(), wanted).otherwise(F.array_except(wanted, "seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("missing", unseen).where(F.size("missing") > 0)
    nothing = F.array().cast(SPANS)
    per_rule = [
        F.when(F.array_contains("missing", rule_version(r)), find(F.col("text"), r)).otherwise(nothing) for r in rules
    ]
    blobs.select("blob", F.col("missing").alias("rules"), F.flatten(F.array(*per_rule)).alias("spans")).write.mode(
        "append"
    ).parquet(ledger)

    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(rule_version(r)), F.lit(i))])
    current = F.filter(F.flatten(F.collect_list("spans")), lambda span: F.array_contains(wanted, span["rule"]))
    ranked = F.transform(
        current, lambda span: F.struct(span["start"], rank[span["rule"]].alias("rank"), span["end"], span["rule"])
    )
    found = recorded().where(F.size("spans") > 0).groupBy("blob").agg(F.sort_array(ranked).alias("found"))
    spans = F.transform(
        F.coalesce("found", F.array().cast("array<struct<start:int,rank:int,end:int,rule:string>>")),
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), F.split(span["rule"], "@")[0].alias("kind")),
    )
    return versions.select("path", "blob").join(found, "blob", "left").select("path", "blob", spans.alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, one row per document, scanned with a new ledger."""
    docs = read_input(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan(docs, new_work_dir(spark, "secret-ledger"))
    kinds = [r.kind for r in BASE_RULES]
    found_kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
