"""Language identification with a string kernel.

Two texts are alike when they have many runs of one to four characters in
common: the blended-spectrum kernel counts the different runs that both hold
and divides by the geometric mean of how many each holds.  Ridge regression in
the space of that kernel learns to tell every language from the rest.

The kernel matrix of all learned texts would grow with their square, so it is
replaced by its Nyström approximation: every text is described by its kernel
with a few landmark texts.  What the landmarks contribute then adds up to one
weight per language and run of characters, and a batch of texts is scored by
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.batches import steps
from brewlake.session import read_input

#: Longest run of characters that the kernel compares.
LONGEST_RUN = 4
#: Runs are told apart by a hash of so many bits.
RUN_BITS = 16
RUNS = 1 << RUN_BITS

#: Labelled texts per language that a model learns from, at most, and how many of them are landmarks.
LEARNED, LANDMARKS = 500, 60
RIDGE = 0.1

#: The prediction for a text without a letter.
UNDETERMINED = "und"
#: Texts whose runs are held in memory at once.
TEXTS_PER_PRODUCT = 128


class Model(NamedTuple):
    """Languages in order, the weight of each run for each, and what each starts from."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def run_presence(texts: pa.Array) -> np.ndarray:
    """One row per text with a 1 for every run of characters that it holds.

    Case is ignored, and whatever stands between letters counts as one space.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+", " ")
    size = pc.utf8_length(plain).to_numpy().astype(np.int64)
    chars = np.frombuffer("".join(plain.to_pylist()).encode("utf-32-le"), np.uint32)
    held = np.zeros(len(texts) * RUNS, np.uint8)
    row = np.repeat(np.arange(len(texts)) * RUNS, size)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(chars))
    value = np.zeros(len(chars), np.uint32)
    for n in range(LONGEST_RUN):
        value = value[: len(chars) - n] * np.uint32(0x01000193) + chars[n:] + np.uint32(1)
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)
        place = row[: len(value)] + (mixed >> np.uint32(32 - RUN_BITS))
        held[place[left[: len(value)] > n]] = 1
    return held.reshape(len(texts), RUNS)


def _lengths(held: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(held.sum(1, dtype=np.float32), 1))


def _units(runs: np.ndarray) -> np.ndarray:
    """Rows of bits as vectors of length one."""
    held = np.unpackbits(runs, axis=1).astype(np.float32)
    held /= _lengths(held)[:, None]
    return held


def fit(runs: np.ndarray, labels: list[str]) -> Model:
    """Kernel ridge regression of each language against the rest.

    ``runs`` holds the rows of :func:`run_presence` as bits, eight to a byte.
    """
    languages = sorted(set(labels))
    truth = np.array([[1.0 if label == language else -1.0 for language in languages] for label in labels])
    marks = np.concatenate([np.flatnonzero(truth[:, k] > 0)[:LANDMARKS] for k in range(len(languages))])
    landmarks = _units(runs[marks])
    parts = range(0, len(runs), TEXTS_PER_PRODUCT)
    kernel = np.concatenate([_units(runs[i : i + TEXTS_PER_PRODUCT]) @ landmarks.T for i in parts]).astype(float)
    size, basis = np.linalg.eigh(kernel[marks])
    kept = size > size[-1] * 1e-6
    whiten = basis[:, kept] / np.sqrt(size[kept])
    features = kernel @ whiten
    middle, bias = features.mean(0), truth.mean(0)
    centred = features - middle
    found = np.linalg.solve(centred.T @ centred + RIDGE * np.eye(centred.shape[1]), centred.T @ (truth - bias))
    weights = landmarks.T @ (whiten @ found).astype(np.float32)
    return Model(languages, weights, (bias - middle @ found).astype(np.float32))


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """How well each language fits each text, from 0 to 1."""
    held = run_presence(texts).astype(np.float32)
    return np.clip((held @ model.weights / _lengths(held)[:, None] + model.bias + 1) / 2, 0, 1)


def learn(docs: DataFrame) -> Model | None:
    """A model of the ``lang`` of each ``text`` in ``docs``; None without any labelled text.

    It learns from up to LEARNED texts of each language, drawn by a hash of
    ``doc_id`` from all rows that have a language and a letter.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= LEARNED)
    chosen = chosen.select("doc_id", "lang").distinct()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_PRODUCT):
                part = batch.slice(at, TEXTS_PER_PRODUCT)
                rows = [np.packbits(run_presence(part.column(2).slice(i, 1))).tobytes() for i in range(len(part))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, pa.binary())], names=["doc_id", "lang", "runs"])

    # At most LEARNED rows a language are sent to each executor.
    texts = labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("doc_id", "lang", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = texts.mapInArrow(described, f"doc_id {kind}, lang string, runs binary").dropDuplicates(["doc_id", "lang"])
    sample = texts.orderBy("lang", F.xxhash64("doc_id"), "doc_id").toArrow()
    if not len(sample):
        return None
    bits = np.frombuffer(b"".join(sample["runs"].to_pylist()), np.uint8).reshape(len(sample), -1)
    return fit(bits, sample["lang"].to_pylist())


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """The language of the whole ``text`` of each row of ``docs``.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and its ``score``
    from 0 to 1.  A text that is NULL or has no letter is ``und`` with a score
    of 0, and so is every text if there is no model.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in steps(batch.column(1)):
                for at in range(0, len(texts), TEXTS_PER_PRODUCT):
                    part = texts.slice(at, TEXTS_PER_PRODUCT)
                    known = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                    names, best = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
                    if model is not None and known.any():
                        found = scores(model, part.filter(pa.array(known)))
                        names[known] = np.array(model.languages, object)[found.argmax(1)]
                        best[known] = found.max(1)
                    ids = batch.column(0).slice(start + at, len(part))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(best)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from learning, to measure a model on: one in five."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four in five."""
    docs = read_input(spark, data_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
