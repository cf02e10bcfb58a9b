"""Lines that repeat an earlier line, exactly or within one edit.

Two lines are one edit apart (a character changed, added or missing) exactly
when they agree everywhere but at one position.  So each line emits its
variants with one position left out, as hashed keys, and lines that share a
variant are one edit apart.  A shorter line also emits its variants with a gap
at each position, which equal those of lines with one character more.

Most lines have no such partner.  Before single positions, larger stretches
are left out: half of the line, then a stretch of about the square root of its
length.  Only lines that agree with another one outside a stretch go on to
the positions within it, so few variants are ever written.  Short lines have few
variants and write them all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.llm.text import let
from brewlake.session import read_input

#: Lines of fewer characters write all their variants at once.
MIN_CHARS = 20


def _half_keys(line: Column) -> Column:
    """Keys that two lines one edit apart share: both starts or both ends are equal.

    Lengths are cut into steps of MIN_CHARS; a line just below the next step
    also emits the keys of that step, so that neighbours in length meet.
    """

    def keys(step: Column) -> Column:
        half = (step * (MIN_CHARS // 2)).cast("int")
        return F.array(F.xxhash64(step, F.lit("start"), F.left(line, half)), F.xxhash64(step, F.lit("end"), F.right(line, half)))

    step = F.floor(F.length(line) / MIN_CHARS)
    next_step = F.floor((F.length(line) + 1) / MIN_CHARS)
    return F.when(step == next_step, keys(step)).otherwise(F.concat(keys(step), keys(next_step)))


def _stretches(line: Column) -> Column:
    """Structs of ``outside`` (a key of all but one stretch) and ``inside`` (the stretch's text, ``full`` or one short).

    Every line takes part at its own length and, with a gap, at the next.
    """

    def at_length(full: Column, missing: int) -> Column:
        width = F.ceil(F.sqrt(full)).cast("int")

        def stretch(i: Column) -> Column:
            start, taken = i * width, width - missing
            return F.struct(
                F.xxhash64(full, i, F.left(line, start), F.substr(line, start + taken + 1)).alias("outside"),
                F.substr(line, start + 1, taken).alias("inside"),
                F.lit(bool(missing)).alias("gap"),
            )

        return F.transform(F.sequence(F.lit(0), F.floor((full - 1) / width).cast("int")), stretch)

    return F.concat(at_length(F.length(line), 0), at_length(F.length(line) + 1, 1))


def _variants(outside: Column, inside: Column, gap: Column) -> Column:
    """A key for each position left out of a stretch, or for each gap in it."""
    last = F.when(gap, F.length(inside)).otherwise(F.length(inside) - 1)
    rest = lambda at: F.substr(inside, at + F.when(gap, 1).otherwise(2))
    return F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(outside, at, F.left(inside, at), rest(at)))


def _short_variants(line: Column) -> Column:
    """All variants of a line of up to MIN_CHARS characters; the longest only meet shorter ones here."""
    own = _variants(F.xxhash64(F.length(line)), line, F.lit(False))
    longer = _variants(F.xxhash64(F.length(line) + 1), line, F.lit(True))
    return F.when(F.length(line) < MIN_CHARS, F.concat(own, longer)).otherwise(own)


def _shared(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose ``key`` belongs to two different lines or more."""
    held = keys.groupBy("key").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"))
    return keys.join(held.where("a != b").select("key"), "key", "left_semi")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that has an earlier line within one edit, with the earliest such line.

    Reads ``doc_id`` and ``text``.  Lines are ordered by doc_id and position.
    Returns one row per line to drop: ``doc_id``, ``line`` (from 0),
    ``keep_doc_id``, ``keep_line`` and ``edits`` (0 or 1).  NULL texts have no
    lines, and blank lines are left alone.  Rows that repeat a doc_id and its text
    are the same lines, not copies.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.where(F.col("content").rlike(r"\S")).withColumn("line_hash", F.xxhash64("content"))
    long = lines.where(F.length("content") >= MIN_CHARS)
    halves = saved(long.select("line_hash", F.explode(_half_keys(F.col("content"))).alias("key")), "line-halves")
    suspects = saved(_shared(halves).select("line_hash").distinct(), "suspect-lines")

    # One row per different line; the text is kept only where a partner is possible.
    place = F.struct("doc_id", "line")
    different = lines.groupBy("line_hash").agg(F.min(place).alias("first"), F.first("content").alias("content"))
    different = different.join(suspects.withColumn("suspect", F.lit(True)), "line_hash", "left")
    different = saved(different.select("line_hash", "first", F.when(F.col("suspect") | (F.length("content") <= MIN_CHARS), F.col("content")).alias("content")), "lines")

    texts = different.where(F.col("content").isNotNull())
    stretches = texts.where(F.length("content") >= MIN_CHARS).select("line_hash", "first", F.explode(_stretches(F.col("content"))).alias("s"))
    stretches = saved(_shared(stretches.select("line_hash", "first", "s.*").withColumnRenamed("outside", "key")), "stretches")
    variants = stretches.select("line_hash", "first", F.explode(_variants(F.col("key"), F.col("inside"), F.col("gap"))).alias("key"))
    short = texts.where(F.length("content") <= MIN_CHARS)
    variants = variants.unionByName(short.select("line_hash", "first", F.explode(_short_variants(F.col("content"))).alias("key")))
    variants = saved(variants, "line-variants")
    # All lines of one variant are one edit apart, so the earliest stands for all earlier ones.
    earliest = variants.groupBy("key").agg(F.min("first").alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = variants.join(earliest, "key").where(F.col("keep") < F.col("first"))
    near = near.groupBy("line_hash").agg(F.min("keep").alias("keep"))

    known = texts.select("line_hash", "content")
    keepers = texts.select(F.col("first").alias("keep"), F.col("content").alias("kept_content"))
    close = F.levenshtein("content", "kept_content", 1) == 1
    near = near.join(known, "line_hash").join(keepers, "keep").where(close).select("line_hash", "keep")

    kept = different.select("line_hash", "first").join(near, "line_hash", "left")
    found = lines.select("doc_id", "line", "line_hash").join(kept, "line_hash")
    keep = F.least("first", F.coalesce("keep", "first"))
    found = found.select("doc_id", "line", keep.alias("keep"), F.when(keep < F.col("first"), 1).otherwise(0).alias("edits"))
    return found.where(~F.struct("doc_id", "line").eqNullSafe(F.col("keep"))).select(
        "doc_id", "line", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line").alias("keep_line"), "edits"
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds; all rows and columns stay."""
    dropped = repeated_lines(docs).groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("dropped"))
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["of"]), "left")
    lines = let(dropped["dropped"], lambda gone: F.filter(F.split(docs["text"], "\n"), lambda _, i: ~F.array_contains(gone, i)))
    text = F.when(dropped["dropped"].isNull(), docs["text"]).otherwise(F.array_join(lines, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns])


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one within one edit."""
    return repeated_lines(read_input(spark, data_dir, "documents"))
