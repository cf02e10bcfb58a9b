"""Mixing of sources to target weights by dependent rounding.

A source whose target is 1.3 times its size should repeat its documents 1.3
times on average.  Each document takes the whole part of that factor, and the
rest is its probability of one more copy.  Dependent rounding settles these
probabilities in pairs: words move at random from one document to the other
until one of the two probabilities reaches 0 or 1.  The pair's expected words
never change.  The one document per source that stays unsettled is rounded to
the nearer side.  As it may be a large one, settled documents that make up for the
difference are then turned round, large ones first, so a source misses its
target by a few words where its documents allow it.

Documents are paired within small blocks.  Each block leaves at most one
unsettled document, and these meet in the blocks of the next level, up to one
block per source: a reduction tree over the cluster.  Equal rows are counted
first, so they take one place in a block however many they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.llm.text import let, words
from brewlake.session import read_input

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_ROWS = 64
#: Different sizes per source, direction and power of two that corrections choose from.
SIZES_PER_STEP = 64


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` holds one row per document with ``source`` and ``size``.  The
    sources in order of their names, NULL last, take the weights in turn and
    split ``share`` times all words.  No target exceeds ``repeats`` times the
    source's words; the excess goes to the others by weight.  Returns
    ``source``, ``source_size``, ``n_filled`` (documents with a word) and ``target``.

    Sources reach their limit in order of limit per weight.  The running sums
    in that order give the words per weight that remain at each step, and the
    first step that leaves the next source below its limit settles all.  The
    windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("n_filled")
    )
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limited = totals.select(
        "source",
        "source_size",
        "n_filled",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.lit(float(repeats)) * F.col("source_size")).alias("limit"),
    )
    everything = Window.partitionBy(F.lit(1))
    earlier = (
        everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum("source_size").over(everything) * share
    spent = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    steps = limited.withColumn("per_weight", (total - spent) / open_weight)
    fits = F.when(F.col("per_weight") * F.col("weight") <= F.col("limit"), F.col("per_weight"))
    level = F.min_by(fits, F.when(fits.isNotNull(), F.col("limit") / F.col("weight"))).over(everything)
    share_of_level = F.coalesce(level * F.col("weight"), F.col("limit"))
    return steps.select("source", "source_size", "n_filled", F.least("limit", share_of_level).alias("target"))


def _item(of: Column, chance: Column) -> Column:
    return F.struct(of["size"].alias("size"), of["row"].alias("row"), chance.alias("chance"))


def _pair(a: Column, b: Column) -> Column:
    """Move words between two items until one is settled.

    Returns a struct of ``open``, the item still to settle, and ``done``, the
    settled one with chance 0 or 1.  The random number comes from the items
    themselves, so reruns agree.
    """
    words_a, words_b = a["size"] * a["chance"], b["size"] * b["chance"]
    room_a, room_b = a["size"] - words_a, b["size"] - words_b
    gain, loss = F.least(room_a, words_b), F.least(words_a, room_b)

    def settled(a_first: Column, a_end: float, b_end: float, gained: Column) -> Column:
        rest_a = F.least(F.greatest(a["chance"] + gained / a["size"], F.lit(0.0)), F.lit(1.0))
        rest_b = F.least(F.greatest(b["chance"] - gained / b["size"], F.lit(0.0)), F.lit(1.0))
        return F.when(
            a_first, F.struct(_item(b, rest_b).alias("open"), _item(a, F.lit(a_end)).alias("done"))
        ).otherwise(F.struct(_item(a, rest_a).alias("open"), _item(b, F.lit(b_end)).alias("done")))

    return F.when(
        _luck(a["row"], b["row"]) * (gain + loss) < loss, settled(room_a <= words_b, 1.0, 0.0, gain)
    ).otherwise(settled(words_a <= room_b, 0.0, 1.0, -loss))


def _luck(*of: Column) -> Column:
    """A number in [0, 1) that depends on nothing but ``of``."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle_block(items: Column) -> Column:
    """Settle all but one item of a block, large ones first so that little is left over.

    Returns a struct of ``open``, the unsettled item, and ``done``, the others.
    """

    def step(state: Column, b: Column) -> Column:
        return let(
            _pair(state["open"], b),
            lambda p: F.struct(p["open"].alias("open"), F.concat(state["done"], F.array(p["done"])).alias("done")),
        )

    return let(
        F.sort_array(items, asc=False),
        lambda o: F.aggregate(
            F.slice(o, F.lit(2), F.size(o)), F.struct(o.getItem(0).alias("open"), F.slice(o, 1, 0).alias("done")), step
        ),
    )


def _turns(settled: DataFrame) -> DataFrame:
    """How many settled rows of each size to turn round so that every source meets its target.

    ``settled`` has ``source``, ``size``, ``expected`` (a chance) and ``taken``
    (0 or 1).  Returns ``source``, ``size``, ``taken`` and ``turns``.  Sizes are
    counted first; a source with more of them than it needs offers the most
    frequent ones of each power of two.
    """
    sizes = settled.groupBy("source", "taken", "size").agg(F.count(F.lit(1)).alias("n"), F.sum("expected").alias("expected"))
    sizes = saved(sizes, "settled-sizes")
    missed = sizes.groupBy("source").agg(F.round(F.sum(F.col("size") * (F.col("taken") * F.col("n") - F.col("expected")))).cast("long").alias("excess"))
    frequent = Window.partitionBy("source", "taken", F.floor(F.log2("size"))).orderBy(F.desc("n"), "size")
    offered = sizes.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= SIZES_PER_STEP)
    offered = offered.groupBy("source", "taken").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))

    def step(state: Column, offer: Column) -> Column:
        turns = F.least(offer["n"], F.floor(state["left"] / offer["size"]))
        turn = F.struct(offer["size"].alias("size"), turns.alias("turns"))
        chosen = F.when(turns > 0, F.concat(state["chosen"], F.array(turn))).otherwise(state["chosen"])
        return F.struct((state["left"] - turns * offer["size"]).alias("left"), chosen.alias("chosen"))

    start = F.struct(F.abs("excess").alias("left"), F.array().cast("array<struct<size:bigint,turns:bigint>>").alias("chosen"))
    of = missed.select(F.col("source").alias("of"), "excess")
    wanted = offered.join(of, F.col("source").eqNullSafe(F.col("of"))).where(F.col("taken") == (F.col("excess") > 0).cast("long"))
    chosen = wanted.select("source", "taken", F.explode(F.aggregate("sizes", start, step, lambda s: s["chosen"])).alias("c"))
    return chosen.select("source", "taken", "c.size", "c.turns")


def _corrected(settled: DataFrame) -> DataFrame:
    """``settled`` with the rows turned round that bring each source to its target."""
    turns = saved(_turns(settled), "turns")
    most = turns.agg(F.max("turns")).first()[0]
    if not most:
        return settled
    on = [F.col("source").eqNullSafe(F.col("t.source")), F.col("size") == F.col("t.size"), F.col("taken") == F.col("t.taken")]
    wanted = turns.select(F.struct("source", "size", "taken", "turns").alias("t"))
    # The limit by a constant lets every task drop all but so many rows before the shuffle.
    place = F.row_number().over(Window.partitionBy("source", "size", "taken").orderBy(F.xxhash64("row.key", "row.part"), "row.key", "row.part"))
    turned = settled.join(wanted, on, "left_semi").select("source", "size", "taken", "row").withColumn("place", place).where(F.col("place") <= most)
    turned = turned.join(wanted, on).where(F.col("place") <= F.col("t.turns"))
    turned = turned.select(F.struct("row.key", "row.part", "source", "size").alias("turned"))
    same = F.struct("row.key", "row.part", "source", "size").eqNullSafe(F.col("turned"))
    found = settled.join(turned, same, "left")
    return found.withColumn("taken", F.when(F.col("turned").isNull(), F.col("taken")).otherwise(1 - F.col("taken"))).drop("turned")


def document_copies(docs: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Reads ``source``, ``text`` and the columns of ``key`` that tell rows
    apart.  Sizes are words; a NULL text has none.  Returns one row per input
    row: ``key``, ``size``, ``source_size``, ``target`` (of its source) and
    ``copies``.
    """
    sizes = saved(docs.select("key", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "of"), "source-targets")
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = sizes.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
    rows = rows.withColumn("whole", F.floor(factor)).withColumn("chance", factor - F.floor(factor))
    # Of n equal rows, n times the chance are taken once more; only the fraction that is left is settled.
    more = F.floor(F.col("n") * F.col("chance"))
    parts = F.array(
        F.struct(F.lit(0).alias("part"), more.alias("rows"), F.lit(1.0).alias("chance")),
        F.struct(F.lit(1).alias("part"), F.lit(1).cast("long").alias("rows"), (F.col("n") * F.col("chance") - more).alias("chance")),
        F.struct(F.lit(2).alias("part"), (F.col("n") - more - 1).alias("rows"), F.lit(0.0).alias("chance")),
    )
    single = F.array(F.struct(F.lit(1).alias("part"), F.col("n").alias("rows"), F.col("chance").alias("chance")))
    parts = F.when((F.col("size") > 0) & (F.col("chance") > 0) & (F.col("n") > 1), parts).otherwise(single)
    rows = rows.select("key", "source", "size", "source_size", "target", "whole", "n_filled", F.explode(parts).alias("p")).where("p.rows > 0")
    rows = rows.select(
        F.struct("key", "source_size", "target", "whole", "p.part", "p.rows").alias("row"),
        "source",
        "size",
        "p.chance",
        F.pmod(F.xxhash64("key", "size"), F.ceil(F.greatest("n_filled", F.lit(1)) / BLOCK_ROWS)).alias("block"),
    )
    to_settle = (F.col("size") > 0) & (F.col("chance") > 0) & (F.col("chance") < 1)
    rest = rows.where(~to_settle).select("row", "size", F.col("chance").cast("long").alias("taken"))
    largest = targets.agg(F.max("n_filled")).first()[0] or 0
    item = F.struct("size", F.struct("row", "source", F.col("chance").alias("expected")).alias("row"), "chance")
    level = rows.where(to_settle).select(F.struct("source", "block").alias("place"), item.alias("item"))
    taken = []
    while True:
        settled = level.groupBy("place").agg(_settle_block(F.collect_list("item")).alias("s"))
        settled = saved(settled.select("place", "s.open", "s.done"), "settled")
        taken.append(settled.select(F.explode("done").alias("d")).select("d.row", "d.size", "d.chance"))
        largest = -(-largest // BLOCK_ROWS)
        if largest <= 1:
            break
        above = F.struct(F.col("place.source"), F.floor(F.col("place.block") / BLOCK_ROWS).alias("block"))
        level = settled.select(above.alias("place"), F.col("open").alias("item"))
    last = F.when(F.col("open.chance") >= 0.5, 1.0).otherwise(0.0)
    taken.append(settled.select("open.row", "open.size", last.alias("chance")))
    done = reduce(DataFrame.unionByName, taken)
    done = done.select("row.row", "row.source", "row.expected", "size", F.col("chance").cast("long").alias("taken"))
    result = rest.unionByName(_corrected(done).select("row", "size", "taken"))
    copies = (F.col("row.whole") + F.col("taken")).alias("copies")
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("row.rows")))
    return result.select("row.key", "size", "row.source_size", "row.target", copies, each).drop("col")


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, some not at all.

    Rows equal in doc_id, source and text are told apart by nothing, so they
    share the sum of their copies.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    key = F.sha2(F.to_json(F.struct("row.doc_id", "row.source", "row.text")), 256)
    rows = rows.withColumn("key", key)
    copies = document_copies(rows.select("key", "row.source", "row.text")).groupBy("key").agg(F.sum("copies").alias("copies"))
    taken = rows.dropDuplicates(["key"]).join(copies.where("copies > 0"), "key")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document, one row per document."""
    docs = read_input(spark, data_dir, "documents")
    found = document_copies(docs.select(F.col("doc_id").alias("key"), "source", "text"))
    return found.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
