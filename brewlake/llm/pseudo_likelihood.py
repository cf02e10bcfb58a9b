"""Documents scored by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it.
The sum of the log-probabilities over a text is its pseudo-log-likelihood:
fluent text scores higher per word than word salad made of the same words.

The network knows classes of words.  Frequent words have a class each; all
others share classes by their last two letters.  It predicts the group of a
class first and then the class within the group, which takes a small part of the
work of weighing all classes.  A word's chance is that of its class times its own
within the class, which comes from counts of every word of the corpus.

The network is trained on every word of the corpus.  Texts are dealt to parts of
about equal size by their content, a copy of the network is fitted to each part,
and the copies are averaged in a tree.  Scores do not depend on how the input is
divided into files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.batches import split_words, steps
from brewlake.llm.tables import saved
from brewlake.session import read_input

#: Class 0 stands beyond the ends of a text.
WORD_CLASSES, ENDING_CLASSES = 511, 512
CLASSES = 1 + WORD_CLASSES + ENDING_CLASSES
GROUPS, MEMBERS = 32, 32
AROUND = (-2, -1, 1, 2)
WIDTH = 32

#: Words that one copy of the network is fitted to.
WORDS_PER_COPY = 4_000_000
TRAINING_BATCH = 4096
LEARNING_RATE = 0.1
#: So few that the scores stay in the processor cache.
TOKENS_PER_STEP = 4_000
FAN_IN = 64
#: Exponentials of scores up to this size, and their sums, are exact enough in four bytes.
SAFE_SCORE = 60


class Network(NamedTuple):
    around: np.ndarray  # neighbour position x class x width
    inner: np.ndarray
    outer: np.ndarray  # width x group
    bias: np.ndarray
    member_outer: np.ndarray  # group x width x member
    member_bias: np.ndarray  # group x member


SHAPES = ((len(AROUND), CLASSES, WIDTH), (WIDTH,), (WIDTH, GROUPS), (GROUPS,), (GROUPS, WIDTH, MEMBERS), (GROUPS, MEMBERS))


def new_network() -> Network:
    """The start that all copies share, without which they could not be averaged."""
    random = np.random.default_rng(0)
    scales = (0.1, 0.0, 0.1, 0.0, 0.1, 0.0)
    return Network(*(random.normal(0, scale, shape).astype(np.float32) for scale, shape in zip(scales, SHAPES, strict=True)))


def _pack(network: Network) -> bytes:
    return np.concatenate([part.ravel() for part in network]).astype(np.float32).tobytes()


def _unpack(data: bytes) -> Network:
    flat, parts = np.frombuffer(data, np.float32), []
    for shape in SHAPES:
        parts.append(flat[: math.prod(shape)].reshape(shape).copy())
        flat = flat[math.prod(shape) :]
    return Network(*parts)


def _word_classes(words: pa.Array, known: dict[str, int]) -> np.ndarray:
    endings = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -2))
    hashes = pd.util.hash_array(np.asarray(endings.dictionary.to_pylist(), dtype=object), categorize=False)
    shared = 1 + WORD_CLASSES + (hashes % ENDING_CLASSES).astype(np.int64)
    found = pc.fill_null(pc.index_in(words, value_set=pa.array(list(known), words.type)), -1).to_numpy()
    own = np.array([*known.values(), 0], np.int64)
    return np.where(found >= 0, own[found], shared[endings.indices.to_numpy()]) if len(words) else np.zeros(0, np.int64)


def _word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.asarray(words.to_pylist(), dtype=object), categorize=False).view(np.int64)


def classes_of(texts: pa.Array, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all words with a gap of two between texts, places of the words, and words per text."""
    different, codes, sizes = split_words(texts)
    return _laid_out(_word_classes(different, known), codes, sizes)


def _laid_out(own: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    places = np.arange(len(codes)) + 2 * (np.repeat(np.arange(len(sizes)), sizes) + 1)
    classes = np.zeros(len(codes) + 2 * len(sizes) + 2, np.int64)
    classes[places] = own[codes]
    return classes, places, sizes


def _hidden(network: Network, classes: np.ndarray, places: np.ndarray) -> np.ndarray:
    total = network.inner + network.around[0].take(classes[places + AROUND[0]], axis=0)
    for i, distance in enumerate(AROUND[1:], 1):
        total += network.around[i].take(classes[places + distance], axis=0)
    return np.tanh(total, out=total)


def _by_group(classes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts ``places`` by the group of their class, and where each group then stands."""
    groups = (classes[places] // MEMBERS).astype(np.uint8)
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
    starts = [0, *ends]
    return np.argsort(groups, kind="stable"), [(g, slice(starts[g], end)) for g, end in enumerate(ends) if end > starts[g]]


def _member_scores(network: Network, hidden: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
    scores = np.empty((len(hidden), MEMBERS), np.float32)
    for group, part in parts:
        np.matmul(hidden[part], network.member_outer[group], out=scores[part])
        scores[part] += network.member_bias[group]
    return scores


def _moderate(scores: np.ndarray) -> np.ndarray:
    """``scores`` such that their exponentials neither overflow nor all vanish in a row.

    They nearly always are so already; finding the largest of each row is slow.
    """
    if -SAFE_SCORE < scores.min(initial=0) and scores.max(initial=0) < SAFE_SCORE:
        return scores
    return scores - scores.max(1, keepdims=True)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over short rows, for which a product is faster than a sum."""
    return values @ np.ones(values.shape[1], values.dtype)


def _log_chance(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    scores = _moderate(scores)
    return scores[np.arange(len(scores)), chosen] - np.log(_row_sums(np.exp(scores)))


def log_chances(network: Network, classes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log-probability of the class at each place given its neighbours."""
    result = np.empty(len(places))
    for at in range(0, len(places), TOKENS_PER_STEP):
        order, parts = _by_group(classes, places[at : at + TOKENS_PER_STEP])
        chosen = places[at : at + TOKENS_PER_STEP][order]
        hidden = _hidden(network, classes, chosen)
        group, member = np.divmod(classes[chosen], MEMBERS)
        chance = _log_chance(hidden @ network.outer + network.bias, group)
        result[at + order] = chance + _log_chance(_member_scores(network, hidden, parts), member)
    return result


def _surprise(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Slope of the mean loss by ``scores``: the predicted chances less what came."""
    chance = np.exp(_moderate(scores))
    chance *= (1 / (_row_sums(chance) * len(scores)))[:, None]
    chance[np.arange(len(scores)), chosen] -= 1 / len(scores)
    return chance


def _slopes(network: Network, classes: np.ndarray, places: np.ndarray) -> Network:
    order, parts = _by_group(classes, places)
    places = places[order]
    group, member = np.divmod(classes[places], MEMBERS)
    hidden = _hidden(network, classes, places)
    slopes = Network(*(np.zeros(shape, np.float32) for shape in SHAPES))

    of_group = _surprise(hidden @ network.outer + network.bias, group)
    slopes.outer[:], slopes.bias[:] = hidden.T @ of_group, of_group.sum(0)
    back = of_group @ network.outer.T
    of_member = _surprise(_member_scores(network, hidden, parts), member)
    for g, part in parts:
        slopes.member_outer[g], slopes.member_bias[g] = hidden[part].T @ of_member[part], of_member[part].sum(0)
        back[part] += of_member[part] @ network.member_outer[g].T

    back *= 1 - hidden * hidden
    slopes.inner[:] = back.sum(0)
    for i, distance in enumerate(AROUND):
        beside = classes[places + distance]
        order = np.argsort(beside.astype(np.uint16), kind="stable")
        beside = beside[order]
        first = np.flatnonzero(np.diff(beside, prepend=-1))
        slopes.around[i][beside[first]] = np.add.reduceat(back.take(order, axis=0), first)
    return slopes


def learn(network: Network, squares: Network, classes: np.ndarray, places: np.ndarray) -> None:
    """One pass of gradient descent over ``places``, in place.

    ``squares`` sums the squared slopes of each weight, whose steps shrink accordingly.
    """
    for at in range(0, len(places), TRAINING_BATCH):
        slopes = _slopes(network, classes, places[at : at + TRAINING_BATCH])
        for weights, seen, slope in zip(network, squares, slopes, strict=True):
            seen += slope * slope
            step = np.sqrt(seen)
            step += 1e-7
            np.divide(slope, step, out=step)
            step *= LEARNING_RATE
            weights -= step


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all texts, as ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in steps(batch.column(0)):
                words, codes, _ = split_words(texts)
                yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(codes, minlength=len(words)))], names=["word", "n"])

    counts = docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return saved(counts, "word-counts")


def frequent_words(counts: DataFrame) -> dict[str, int]:
    """Classes of the most frequent words."""
    top = counts.orderBy(F.desc("n"), "word").limit(WORD_CLASSES).collect()
    return {row.word: i + 1 for i, row in enumerate(top)}


def _coded(texts: pa.Array, known: dict[str, int]) -> pa.Array:
    """The classes of each text's words and the gap after it, two bytes each."""
    classes, _, sizes = classes_of(texts, known)
    ends = np.append(0, np.cumsum(sizes + 2)) * 2
    data = pa.py_buffer(classes[2:].astype(np.uint16))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), data])


def train(docs: DataFrame, known: dict[str, int], n_words: int) -> Network:
    """A network fitted to all ``n_words`` words of ``docs``.

    Reads ``doc_id`` and ``text``.  Only the classes of the words are shuffled.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in steps(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), _coded(texts, known)], names=["doc_id", "classes"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, squares, seen = new_network(), Network(*(np.zeros(shape, np.float32) for shape in SHAPES)), 0
        for batch in batches:
            for _, part in steps(batch.column(0)):
                classes = np.frombuffer(b"\0" * 4 + b"".join(part.to_pylist()), np.uint16).astype(np.int64)
                places = np.random.default_rng(seen).permutation(np.flatnonzero(classes))
                learn(network, squares, classes, places)
                seen += len(places)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([_pack(network)], pa.binary()), pa.array([float(seen)])], names=["network", "seen"])

    def averaged(copies: pa.Table) -> pa.Table:
        total, seen = 0.0, 0.0
        for network, weight in sorted(zip(copies["network"].to_pylist(), copies["seen"].to_pylist(), strict=True)):
            total = total + np.frombuffer(network, np.float32) * weight
            seen += weight
        return pa.table({"network": pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary()), "seen": [seen]})

    schema = "network binary, seen double"
    parts = max(1, -(-n_words // WORDS_PER_COPY))
    texts = docs.select("doc_id", "text").mapInArrow(coded, f"doc_id {kind}, classes binary")
    dealt = texts.select("classes", F.pmod(F.xxhash64("doc_id", "classes"), F.lit(parts)).cast("int").alias("part"))
    dealt = dealt.repartitionById(parts, "part").select("classes").sortWithinPartitions(F.xxhash64("classes"), "classes")
    copies = saved(dealt.mapInArrow(fitted, schema), "network-copies")
    left = copies.count()
    while left > 1:
        groups = -(-left // FAN_IN)
        placed = copies.withColumn("place", F.pmod(F.xxhash64("network"), F.lit(groups)))
        copies = saved(placed.groupBy("place").applyInArrow(averaged, schema), "network-copies")
        left = copies.count()
    last = copies.first()
    return _unpack(bytes(last.network)) if last else new_network()


def score(docs: DataFrame, network: Network, known: dict[str, int], counts: DataFrame) -> DataFrame:
    """Pseudo-log-likelihood of the whole ``text`` of each row.

    Within its class a word that occurs n times in ``counts`` weighs n + 1, so
    that one never seen still has a chance.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words) and
    ``per_word``.  NULL and blank texts have no words, a sum of 0 and a NULL
    ``per_word``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0)
            columns = [pa.array(_word_hashes(words)), pa.array(_word_classes(words, known)), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "class", "n"])

    words = counts.select("word", "n").mapInArrow(placed, "word bigint, class bigint, n bigint").where(F.col("class") > WORD_CLASSES)
    words = saved(words, "words")
    class_weights = np.ones(CLASSES)
    for row in words.groupBy("class").agg(F.sum(F.col("n") + 1).alias("weight")).collect():
        class_weights[row["class"]] += row.weight
    class_weights = np.log(class_weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in steps(batch.column(2)):
                different, codes, sizes = split_words(texts)
                own, hashes = _word_classes(different, known), _word_hashes(different)
                classes, places, _ = _laid_out(own, codes, sizes)
                of_text = np.repeat(np.arange(len(sizes)), sizes)
                sums = np.bincount(of_text, log_chances(network, classes, places) - class_weights[classes[places]], len(sizes))
                shared = own[codes] > WORD_CLASSES
                held, times = np.unique(of_text[shared] * max(len(different), 1) + codes[shared], return_counts=True)
                text, code = np.divmod(held, max(len(different), 1))
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(sizes)))).astype(np.int32)
                entries = pa.StructArray.from_arrays([pa.array(hashes[code]), pa.array(times.astype(np.int64))], names=["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(at, len(sizes)) for i in (0, 1)]
                    + [pa.array(sizes.astype(np.int64)), pa.array(sums.astype(float)), pa.ListArray.from_arrays(ends, entries)],
                    names=["row", "doc_id", "n_words", "sum", "words"],
                )

    schema = f"row bigint, doc_id {kind}, n_words bigint, sum double, words array<struct<word:bigint,times:bigint>>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = saved(rows.mapInArrow(scored, schema), "class-scores")
    used = found.select("row", F.explode("words").alias("w")).select("row", "w.*").join(words, "word")
    within = used.groupBy("row").agg(F.sum(F.col("times") * F.log1p("n")).alias("within"))
    found = found.join(within, "row", "left").withColumn("log_likelihood", F.col("sum") + F.coalesce("within", F.lit(0.0)))
    per_word = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return found.select("doc_id", "n_words", "log_likelihood", per_word.alias("per_word"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a network trained on all of them, one row per document."""
    docs = read_input(spark, data_dir, "documents")
    counts = word_counts(docs)
    known = frequent_words(counts)
    n_words = counts.agg(F.sum("n")).first()[0] or 0
    return score(docs, train(docs, known, n_words), known, counts)
