"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Each row is a leaf.  The leaves of a tree (all rows of one language, say) stand
in key order; every eight neighbours are hashed into a node, and so on up to
the subroot.  The subroots form one more tree, whose top is the root.  A row's
proof is what it takes to recompute the root from its leaf: its siblings at
every level.

Leaves are dealt out in aligned blocks.  A block hashes its own part of the
tree; then the blocks exchange their subtree roots round by round like a
butterfly: eight blocks whose numbers differ in one octal digit meet, swap the
roots they hold and each hash the common ancestor for themselves.  After a
round for each digit every block knows its upper proof, with no way back down.
"""

from __future__ import annotations

import functools
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.llm.tables import saved
from brewlake.session import read_input

FANOUT = 8
#: Levels of the tree that one block holds: 8^4 leaves.
BLOCK_LEVELS = 4

#: The siblings of a node at one level, as joined digests before and after it.
LEVEL = "struct<before: string, after: string>"


def sealed(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its proof give."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof joined, level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def numbered(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in the ``order`` of their ``tree`` and the tree's ``size``.

    Rows are sorted over the whole cluster; only the number of rows in each
    partition is summed up in one place.  Equal rows are dealt out as well.
    """
    salted = saved(rows.withColumn("salt", F.monotonically_increasing_id()), "rows")
    keys = [*tree, *order, "salt"]
    ranged = salted.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("salt")
    ranged = ranged.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    ranged = saved(ranged, "sorted-rows")
    parts = ranged.groupBy(*tree, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*tree)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *[F.col(c).alias(f"_{c}") for c in [*tree, "part"]],
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*tree, "part"]])
    return ranged.join(parts, same).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def butterfly(nodes: DataFrame, tree: str) -> DataFrame:
    """The top of each tree and the way there, known to every one of its ``nodes``.

    Reads ``tree``, ``place``, ``size`` (nodes in the tree) and ``node``, a
    digest.  Returns these with ``node`` now the tree's top, and ``proof``.
    """
    nodes = nodes.withColumn("proof", F.array().cast(f"array<{LEVEL}>"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    span = 1
    while span < largest:
        nodes = _exchanged(nodes, tree, span)
        span *= FANOUT
    return nodes


def _exchanged(nodes: DataFrame, tree: str, span: int) -> DataFrame:
    """One round: nodes that hold the subtrees of ``span`` nodes learn their seven siblings.

    The last subtree may hold fewer nodes than its siblings; each of its nodes
    then also answers for places that nobody in it has.
    """
    place, size = F.col("place"), F.col("size")
    subtree = F.floor(place / span)
    within = place % span
    held = F.least(F.lit(span), size - subtree * span)
    alone = subtree % FANOUT == 0
    answers = F.when((held < span) & ~alone, F.sequence(within, F.lit(span - 1).cast("long"), held)).otherwise(F.array(within))
    sent = nodes.withColumn("subtree", subtree).withColumn("within", within).withColumn("meets", F.explode(answers))
    group = Window.partitionBy(tree, F.floor(F.col("subtree") / FANOUT), "meets")
    met = F.array_sort(F.collect_list(F.struct("subtree", "node")).over(group))
    own = sent.withColumn("met", met).where("meets = within")

    def joined(side: Column) -> Column:
        return F.array_join(F.transform(side, lambda x: x["node"]), "")

    mine = F.col("subtree")
    before = joined(F.filter("met", lambda x: x["subtree"] < mine))
    after = joined(F.filter("met", lambda x: x["subtree"] > mine))
    climbs = size > span
    level = F.array(F.struct(before.alias("before"), after.alias("after")))
    return own.select(
        tree, "place", "size",
        F.when(climbs, F.sha2(joined(F.col("met")), 256)).otherwise(F.col("node")).alias("node"),
        F.when(climbs, F.concat("proof", level)).otherwise(F.col("proof")).alias("proof"),
    )


def _levels(leaves: list[str], size: int, block_levels: int) -> list[list[str]]:
    """The nodes of a block at every level, up to its top.

    A block that holds its whole tree ends at the subroot; another goes on to
    the level where the blocks meet, even with a single node left.
    """
    levels = [leaves]
    while len(levels) <= block_levels and (len(levels[-1]) > 1 or size > FANOUT**block_levels):
        nodes = levels[-1]
        levels.append([_digest(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
    return levels


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def manifest(leaves: DataFrame, tree: str, key: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The root over all ``leaves``, with a proof for each.

    Reads ``tree``, ``key`` and ``leaf`` (a hex digest); leaves with equal keys
    are ordered by digest, and a NULL tree is a tree of its own, which comes
    first.  All columns stay, and three are added or replaced: ``subroot``,
    ``root`` and ``proof``, the siblings at each level from the leaf up, to use
    with :func:`folded`.  Without leaves there are no rows.
    """
    added = ("subroot", "root", "proof")
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c not in added])
    placed = numbered(leaves.select(F.col(tree).alias("tree"), F.col(key).alias("key"), "leaf", row.alias("row")), ["tree"], ["key", "leaf"])
    block = F.floor(F.col("place") / FANOUT**block_levels)
    placed = saved(placed.select("tree", "leaf", "row", "place", "size", block.alias("block")), "leaves")
    kind = placed.schema["tree"].dataType.simpleString()

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        node = _levels(rows["leaf"].to_pylist(), rows["size"][0].as_py(), block_levels)[-1][0]
        return rows.slice(0, 1).select(["tree", "block", "size"]).append_column("node", pa.array([node]))

    tops = placed.drop("row").groupBy("tree", "block").applyInArrow(top, f"tree {kind}, block bigint, size bigint, node string")
    tops = tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / FANOUT**block_levels).alias("size"), "node")
    blocks = saved(butterfly(saved(tops, "block-tops"), "tree"), "block-proofs")

    subroots = numbered(blocks.where("place = 0").select(F.col("tree").alias("of"), "node"), [], ["of"])
    roots = butterfly(subroots.withColumn("all", F.lit(0)), "all")
    roots = roots.select("place", F.col("node").alias("root"), F.col("proof").alias("upper"))
    roots = subroots.select("of", "place").join(roots, "place").drop("place")
    above = blocks.join(roots, F.col("tree").eqNullSafe(F.col("of")))
    above = above.select("of", F.col("place").alias("at"), F.col("node").alias("subroot"), "root", F.concat("proof", "upper").alias("upper"))

    def prove(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = _levels(rows["leaf"].to_pylist(), rows["size"][0].as_py(), block_levels)
        sides = []
        for nodes in levels[:-1]:
            starts = [i - i % FANOUT for i in range(len(nodes))]
            sides.append([("".join(nodes[s:i]), "".join(nodes[i + 1 : s + FANOUT])) for i, s in enumerate(starts)])
        shared = [(x["before"], x["after"]) for x in above["upper"][0].as_py()]
        flat = [side for i in range(len(rows)) for side in [*(s[i // FANOUT**n] for n, s in enumerate(sides)), *shared]]
        depth = len(sides) + len(shared)
        level = pa.StructArray.from_arrays([pa.array([x[k] for x in flat], pa.string()) for k in (0, 1)], names=["before", "after"])
        ends = pa.array([i * depth for i in range(len(rows) + 1)], pa.int32())
        same = [pa.array([above[c][0].as_py()] * len(rows), pa.string()) for c in ("subroot", "root")]
        return pa.table([rows["row"], *same, pa.ListArray.from_arrays(ends, level)], names=["row", *added])

    schema = T.StructType([placed.schema["row"], *T.StructType.fromDDL(f"subroot string, root string, proof array<{LEVEL}>")])
    proofs = placed.groupBy("tree", "block").cogroup(above.groupBy("of", "at")).applyInArrow(prove, schema)
    return proofs.select("row.*", *added)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its proof, checked on an intact or, for one in three, a tampered copy."""
    docs = read_input(spark, data_dir, "documents")
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        "doc_id",
        "lang",
        sealed(*rest, F.col("text")).alias("leaf"),
        F.when(tampered, sealed(*rest, F.translate("text", upper, upper.lower()))).alias("tampered"),
    )
    found = manifest(leaves, "lang", "doc_id")
    root = folded(F.coalesce("tampered", "leaf"), F.col("proof"))
    found = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
