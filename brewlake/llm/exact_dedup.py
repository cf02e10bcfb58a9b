"""Exact deduplication with the keyed state of a Spark stream.

Every arriving text is reduced to its digest.  A streaming aggregation keeps,
per digest and without expiry, the stable identifier of the row that stays,
the file that holds its content, and the number of copies.  The state lives
on disk (RocksDB), so it grows beyond memory, and a later run that continues
the same checkpoint sees every digest of earlier ones.  Texts are then
compared in full, so two texts that share a digest are never merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.session import new_work_dir, read_input

#: Keep the state on disk, and let small partitions of it take only the space they need.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_state(spark: SparkSession, arrivals_dir: str, checkpoint: str) -> DataFrame:
    """Feed the files of ``arrivals_dir`` that ``checkpoint`` has not seen into its state.

    The files hold ``doc_id``, ``digest`` and ``locator``.  Returns one row
    per digest seen so far: ``digest``, ``keep_id`` (its largest doc_id),
    ``locator`` of that row, and ``group_size``.
    """
    arrivals = spark.readStream.schema(spark.read.parquet(arrivals_dir).schema).parquet(arrivals_dir)
    state = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        run = state.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
        run.option("checkpointLocation", checkpoint).start().awaitTermination()
        stored = spark.read.format("statestore").load(checkpoint)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    keep, size = (F.col("value")[name] for name in stored.schema["value"].dataType.names)
    return stored.select(
        F.col("key")["digest"].alias("digest"),
        keep["doc_id"].alias("keep_id"),
        keep["locator"].alias("locator"),
        size.alias("group_size"),
    )


def copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The group of equal texts that each row of ``docs`` belongs to.

    Reads ``doc_id`` and ``text``; a NULL text counts as empty.  Returns one
    row per input row: ``doc_id``, ``digest``, ``keep_id`` (the largest
    doc_id of the group, which stays) and ``group_size``.  Rows that repeat
    a doc_id and its text are copies too and share one decision.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))
    arrivals_dir = new_work_dir(spark, "arrivals")
    docs.select("doc_id", "digest", F.input_file_name().alias("locator")).write.parquet(arrivals_dir)
    groups = update_state(spark, arrivals_dir, new_work_dir(spark, "digests")).drop("locator")
    arrivals = spark.read.parquet(arrivals_dir).select("doc_id", "digest")

    # Copies collapse before the shuffle, so a text of any number of copies is one row per task.
    texts = docs.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    clashes = saved(texts.groupBy("digest").count().where("count > 1").select("digest"), "digest-clashes")
    if clashes.isEmpty():
        return arrivals.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
    alone = arrivals.join(clashes, "digest", "left_anti").join(groups, "digest")
    apart = docs.join(clashes, "digest", "left_semi").join(texts, ["digest", "text"])
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    return alone.select(columns).unionByName(apart.select(columns))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest doc_id.

    All columns stay.  Of rows that repeat both doc_id and text, one stays.
    """
    kept = copies(docs).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    digest = sha256(F.coalesce(F.col("row.text"), F.lit("")))
    rows = rows.select("row", _identity(F.col("row.doc_id"), digest).alias("identity"))
    kept = kept.select(_identity(F.col("doc_id"), F.col("digest")).alias("identity"))
    return rows.join(kept, "identity", "left_semi").dropDuplicates(["identity"]).select("row.*")


def _identity(doc_id: Column, digest: Column) -> Column:
    """One key for a row's identifier and text, so that join and deduplication share a shuffle."""
    return F.concat(digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, one row per document."""
    found = copies(read_input(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
