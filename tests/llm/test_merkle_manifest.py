"""The manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from brewlake.llm import merkle_manifest as mm


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """Top of a tree and the siblings of each leaf, level by level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    proofs = []
    for i in range(len(leaves)):
        proof = []
        for nodes in levels[:-1]:
            start = i - i % 8
            proof.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])))
            i //= 8
        proofs.append(proof)
    return levels[-1][0], proofs


def expected(rows):
    """key -> (subroot, root, proof) of rows (tree, key, leaf)."""
    names = sorted({r[0] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    tops, own = {}, {}
    for name in names:
        members = sorted((key, leaf) for t, key, leaf in rows if t == name)
        tops[name], proofs = tree([leaf for _, leaf in members])
        own |= {key: (name, proof) for (key, _), proof in zip(members, proofs, strict=True)}
    root, upper = tree([tops[n] for n in names])
    above = dict(zip(names, upper, strict=True))
    return {key: (tops[name], root, proof + above[name]) for key, (name, proof) in own.items()}


@pytest.mark.parametrize("sizes", [[1], [513, 9, 8, 1, 2, 3, 4, 5, 73]])
def test_equals_plain_tree(spark, sizes):
    names = [None, *"abcdéfghijk"]
    rows = [(names[t], t * 10_000 + k, digest(f"{t} {k}")) for t, n in enumerate(sizes) for k in range(n)]
    leaves = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").withColumn("place", F.lit("clash"))
    found = mm.manifest(leaves.repartition(5), "lang", "doc_id", block_levels=1)
    assert found.columns == ["lang", "doc_id", "leaf", "place", "subroot", "root", "proof"]
    got = {r.doc_id: (r.subroot, r.root, [tuple(level) for level in r.proof]) for r in found.collect()}
    assert got == expected(rows)


def test_block_size_changes_nothing(spark):
    leaves = spark.range(700).select(F.lit("x").alias("lang"), F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    roots = {mm.manifest(leaves, "lang", "doc_id", n).select("root").distinct().first()[0] for n in (1, 2, 4)}
    assert len(roots) == 1


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [("x", 1, digest("same"))] * 20
    found = mm.manifest(spark.createDataFrame(rows, "lang string, doc_id long, leaf string"), "lang", "doc_id", 1)
    assert found.count() == 20
    assert found.select("root").distinct().collect()[0][0] == tree([digest("same")] * 20)[0]


def test_sealed_tells_null_from_text(spark):
    df = spark.createDataFrame([(None, "é-"), ("-", None)], "a string, b string")
    assert [r[0] for r in df.select(mm.sealed(F.col("a"), F.col("b"))).collect()] == [digest("-3:é-"), digest("1:--")]


def test_registered_query_finds_tampering(spark, tmp_path):
    rows = [(i, f"Text {i}" if i % 5 else None, None if i % 7 == 0 else "en", "s", i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = mm.document_proofs(spark, str(tmp_path)).join(docs, "doc_id")
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 3 == 0) & F.col("text").isNotNull()
    assert found.count() == 60
    assert found.where(F.col("verified") == tampered).count() == 0


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert mm.document_proofs(spark, str(tmp_path)).count() == 0
