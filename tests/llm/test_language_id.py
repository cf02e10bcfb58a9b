"""Language identification: the kernel by hand, held-out accuracy and odd rows."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from brewlake.llm import language_id as li
from brewlake.session import read_input
from tests.support import data_dir


def runs(text):
    return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}


def test_presence_gives_the_spectrum_kernel():
    texts = ["the cat sat", "the cat ran", "été", "x"]
    held = li.run_presence(pa.array([*texts, "THE, cat;sat"])).astype(float)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            want = len(runs(a) & runs(b)) / math.sqrt(len(runs(a)) * len(runs(b)))
            got = held[i] @ held[j] / math.sqrt(held[i].sum() * held[j].sum())
            assert abs(want - got) < 0.05
    assert (held[0] == held[4]).all()


def test_landmarks_give_kernel_ridge_regression():
    """With every text a landmark, the weights score as the full kernel would."""
    texts = pa.array(["the cat and dog", "the hat and bat", "le chat et chien", "le rat et veau"])
    labels = ["en", "en", "fr", "fr"]
    held = li.run_presence(texts).astype(np.float32)
    model = li.fit(np.packbits(held.astype(np.uint8), axis=1), labels)
    unit = held / np.sqrt(held.sum(1))[:, None]
    kernel = (unit @ unit.T).astype(float)
    truth = np.array([[1, -1], [1, -1], [-1, 1], [-1, 1]], float)
    centre = np.eye(4) - 0.25
    full = centre @ kernel @ centre
    want = full @ np.linalg.solve(full + li.RIDGE * np.eye(4), truth)
    assert np.allclose(unit @ model.weights + model.bias, want, atol=1e-3)


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    found = li.document_languages(spark, folder).join(read_input(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out AND lang IS NOT NULL")
    assert held.count() > 100
    assert held.where(F.col("lang") == F.col("lang_pred")).count() >= 0.97 * held.count()


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "123 ... \n"), (4, "the cat"), (5, "le chat " * 50_000), (5, "le chat " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    learned = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr"), (2, "le chat", "fr"), (3, None, "de"), (4, "x", None)], "doc_id long, text string, lang string")
    model = li.learn(learned)
    assert model.languages == ["en", "fr"]
    found = sorted((r.doc_id, r.lang_pred) for r in li.identify(docs, model).collect())
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "fr"), (5, "fr")]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert li.learn(docs) is None
    assert [tuple(r) for r in li.identify(docs, None).collect()] == [(1, "und", 0.0)]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    assert li.document_languages(spark, str(tmp_path)).count() == 0
