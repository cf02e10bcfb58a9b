"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is a weighted set of five-word shingles, the weight being how often a
shingle occurs.  Each shingle arrives at random times, the more often the
heavier it is, and every arrival claims one of the signature's registers if it
is the first there.  Once all registers are taken, later arrivals cannot
matter, so a shingle stops early.  Two texts agree in a register with their
probability Jaccard similarity.  A text that repeats shingles gets a second
signature in which each counts once, since similarity is judged by shingle sets.

Texts that agree in a whole band of registers share a bucket.  Within a bucket
everyone is compared with one member, the hub, never all with all.  Verified
links join classes, which soon leaves few buckets with several of them.

Those buckets hold texts that share much without being near-duplicates, such as
a long licence.  Their texts are compared exactly.  Two sets that share four fifths
of their shingles also share one among the rarest fifth of each, and few shingles
stand before the first that they share.  Each text is first compared with the text
that its rare shingles place best: the one closest to what a crowd has in common,
which joins most of the crowd to one class.  Then every pair of different classes
that can still be similar is compared in full, however many texts a bucket holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.batches import split_words, steps
from brewlake.llm.tables import saved
from brewlake.operators.clusters import connected_components
from brewlake.session import read_input

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 20, 5
REGISTERS = BANDS * BAND_REGISTERS

#: Expected arrivals per register within the first time limit; a register
#: stays empty with probability exp(-12) and its text then gets more time.
ARRIVALS = 12.0

#: Turns with hubs go on while at least one comparison in so many finds a link.
LINK_SHARE = 3
#: The share of their sizes' sum that two similar texts have in common at least.
NEEDED = MIN_SIMILARITY / (1 + MIN_SIMILARITY)
#: Counters that all shingles share; how rare a shingle is only sets the order.
COUNTERS = 1 << 20

U64 = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each number."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in no order: text index, 64-bit hash and count.

    Words are runs of anything but ASCII white space.  A text of fewer than
    five words is a single shingle; one without words has none.
    """
    different, codes, sizes = split_words(texts)
    hashes = pd.util.hash_array(np.asarray(different.to_pylist(), dtype=object), categorize=False)
    words = hashes.astype(U64)[codes]
    of_text = np.repeat(np.arange(len(texts)), sizes)
    starts = np.cumsum(sizes) - sizes

    place = np.arange(len(words)) - starts[of_text]
    at = np.flatnonzero(place <= np.maximum(sizes[of_text] - SHINGLE_WORDS, 0))
    left = sizes[of_text[at]] - place[at]
    value = np.zeros(len(at), U64)
    for k in range(SHINGLE_WORDS):
        inside = left > k
        word = words[np.minimum(at + k, len(words) - 1)] if len(at) else words[:0]
        value = np.where(inside, _mixed(value * U64(31) + word + U64(k + 1)), value)

    # One key for text and shingle sorts much faster than the two of them.
    text = of_text[at]
    key = value ^ _mixed(text.astype(U64) + U64(1))
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    begin = np.flatnonzero(new)
    first = order[begin]
    return text[first], value[first], np.diff(np.append(begin, len(key)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, size: int = REGISTERS) -> np.ndarray:
    """ProbMinHash: for each text the shingle that comes first in each register.

    Texts without shingles get zeros.
    """
    result = np.zeros((n_texts, size), U64)
    total = np.bincount(text, weight, n_texts)
    limit = ARRIVALS * size / np.maximum(total, 1)
    pending = np.flatnonzero(total > 0)
    while len(pending):
        waiting = np.zeros(n_texts, bool)
        waiting[pending] = True
        chosen = waiting[text]
        t, s, w = text[chosen], shingle[chosen], weight[chosen]
        time, turn = np.zeros(len(t)), 0
        slots, times, names = [], [], []
        while len(t):
            turn += 1
            draw = _mixed(s + U64(turn * 0x9E3779B97F4A7C15 % 2**64))
            time = time - np.log1p(-(draw >> U64(11)).astype(float) * 2.0**-53) / w
            alive = time <= limit[t]
            t, s, w, time, draw = t[alive], s[alive], w[alive], time[alive], draw[alive]
            register = _mixed(draw + U64(1)) % U64(size)
            slots.append(t * size + register.astype(np.int64))
            times.append(time)
            names.append(s)
        slot, time, name = np.concatenate(slots), np.concatenate(times), np.concatenate(names)
        earliest = np.full(n_texts * size, np.inf)
        np.minimum.at(earliest, slot, time)
        first = time == earliest[slot]
        result.reshape(-1)[slot[first]] = name[first]
        filled = np.isfinite(earliest).reshape(n_texts, size).sum(1)
        pending = pending[filled[pending] < size]
        limit[pending] *= 4
    return result


def _twins(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """128 bits for each text that equal those of texts with the same shingles and counts."""
    parts = np.zeros((n_texts, 2), U64)
    for i in range(2):
        np.add.at(parts[:, i], text, _mixed(shingle * U64(2 * i + 3) + count.astype(U64) + U64(i)))
    return parts


def _binary(parts: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(parts), [None, pa.py_buffer(np.ascontiguousarray(parts))]).cast(pa.binary())


def _bands(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    registers = signature.reshape(-1, BANDS, BAND_REGISTERS)
    bands = np.zeros(registers.shape[:2], U64)
    for k in range(BAND_REGISTERS):
        bands = _mixed(bands * U64(31) + registers[:, :, k])
    return _mixed(bands + np.arange(BANDS, dtype=U64))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in steps(batch.column(1)):
            text, shingle, count = shingles(texts)
            n = len(texts)
            filled = np.bincount(text, minlength=n) > 0
            repeats = np.bincount(text, count > 1, n) > 0
            again = repeats[text]
            once = signatures(text[again], shingle[again], np.ones(again.sum()), n)
            bands = np.stack([_bands(signatures(text, shingle, count, n)), _bands(once)], axis=1)
            used = np.stack([filled, repeats], axis=1)
            lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(used.sum(1) * BANDS)).astype(np.int32), bands[used].reshape(-1).view(np.int64)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, n), _binary(_twins(text, shingle, count, n)), lists], names=["doc_id", "twin", "bands"]
            )


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in steps(batch.column(0)):
            yield pa.RecordBatch.from_arrays([_binary(_twins(*shingles(texts), len(texts))), texts], names=["twin", "text"])


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingle sets of each pair of texts."""
    n = len(left)
    text, shingle, _ = shingles(pa.concat_arrays([left, right]))
    sizes = np.bincount(text, minlength=2 * n)
    order = np.lexsort((shingle, text % n)) if n else np.zeros(0, int)
    pair, shingle = (text % n)[order] if n else text, shingle[order]
    shared = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1])], minlength=n)
    return shared / np.maximum(sizes[:n] + sizes[n:] - shared, 1)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in steps(batch.column(2)):
            part = batch.slice(at, len(texts))
            similar = similarities(part.column(2), part.column(3)) >= MIN_SIMILARITY
            yield part.select([0, 1]).filter(pa.array(similar))


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in ``text``; those seen once in a batch are left out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, part in steps(batch.column(0)):
                total += np.bincount((shingles(part)[1] % U64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total > 1)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["counter", "n"])

    counts = texts.select("text").mapInArrow(counted, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(COUNTERS, np.int32)
    result[counts["counter"].to_numpy()] = np.minimum(counts["n"].to_numpy(), 2**31 - 1)
    return result


def _rare_shingles(texts: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """The rarest shingles of each text, one of which any similar text has among its own.

    ``place`` counts from the rarest shingle of the text and ``size`` is their number.
    """

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in steps(batch.column(1)):
                text, shingle, _ = shingles(part)
                order = np.lexsort((shingle, frequencies[(shingle % U64(COUNTERS)).astype(np.int64)], text))
                text, shingle = text[order], shingle[order]
                sizes = np.bincount(text, minlength=len(part))
                place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
                rare = np.flatnonzero(place <= sizes[text] * (1 - MIN_SIMILARITY) + 1e-6)
                of = pa.array(text[rare] + at)
                numbers = [pa.array(shingle[rare].view(np.int64)), pa.array(place[rare].astype(np.int32)), pa.array(sizes[text[rare]].astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), *numbers], names=["twin", "shingle", "place", "size"])

    return texts.select("twin", "text").mapInArrow(chosen, "twin binary, shingle bigint, place int, size int")


def _with_partners(rare: DataFrame) -> DataFrame:
    """The rare shingles at which a text may meet a similar one of another class, with the best placed of those, ``hub``.

    Two texts share at most what follows that shingle in either.  So the shares
    of their texts that stand before it, less what similar texts may differ by,
    must not add up to more than nothing: ``excess`` is that number for one text.
    A text stays only if the best placed one of another class can make up for it.
    """
    rare = rare.withColumn("excess", F.col("place") - F.col("size") * (1 - 2 * NEEDED))
    holders = Window.partitionBy("shingle")
    rare = rare.withColumn("best", F.min(F.struct("excess", "class", "twin")).over(holders))
    own = F.col("class") == F.col("best.class")
    rare = rare.withColumn("second", F.min(F.when(~own, F.struct("excess", "class", "twin"))).over(holders))
    rare = rare.withColumn("other", F.when(own, F.col("second")).otherwise(F.col("best")))
    rare = rare.where(F.col("excess") + F.col("other.excess") <= 1e-6)
    return rare.select("twin", "class", "shingle", "place", "size", F.col("other.twin").alias("hub"))


def _possible_pairs(rare: DataFrame) -> DataFrame:
    """All pairs of different classes that can be similar, judged by the rarest shingle they share."""
    rare = saved(_with_partners(rare).drop("hub"), "rare-shingles")
    a, b = rare.alias("a"), rare.alias("b")
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = rest >= (F.col("a.size") + F.col("b.size")) * NEEDED - 1e-6
    meet = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") != F.col("b.class")) & (F.col("a.twin") < F.col("b.twin")) & enough
    return a.join(b, meet).select(F.col("a.twin").alias("twin"), F.col("b.twin").alias("hub")).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """The class of near-duplicates that each row of ``docs`` belongs to.

    Reads ``doc_id`` and ``text``.  Texts whose shingle sets have a Jaccard
    similarity of 0.8 or more are linked, and linked texts form a class.
    Returns one row per input row: ``doc_id``, ``twin`` (equal for texts with
    the same shingles), ``class_id`` (the least doc_id of the class) and
    ``class_size``.  NULL, empty and blank texts have no shingles; they count
    as copies of each other and of nothing else.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    prints = saved(docs.mapInArrow(_sketched, f"doc_id {kind}, twin binary, bands array<bigint>"), "sketches")
    nodes = prints.groupBy("twin").agg(F.array_distinct(F.first("bands")).alias("bands"), F.min("doc_id").alias("doc_id"))
    members = nodes.select("twin", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    partnered = members.join(shared, "bucket").select("twin").distinct()
    wanted = saved(nodes.join(partnered, "twin", "left_semi"), "candidates")
    # The texts of everyone who shares a bucket, once for each set of shingles.
    ids = wanted.select(F.col("doc_id").alias("id")).distinct()
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), "left_semi").select("text")
    texts = texts.mapInArrow(_named, "twin binary, text string").groupBy("twin").agg(F.first("text").alias("text"))
    texts = saved(texts, "candidate-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        with_texts = pairs.join(texts, "twin").join(texts.select(F.col("twin").alias("hub"), F.col("text").alias("hub_text")), "hub")
        found = with_texts.select("twin", "hub", "text", "hub_text").mapInArrow(_verified, "twin binary, hub binary")
        return saved(found, "links")

    def joined(links: DataFrame) -> DataFrame:
        edges = links.select(F.col("twin").alias("id"), F.col("hub").alias("link"))
        edges = edges.unionByName(links.select(F.col("hub").alias("id"), F.col("hub").alias("link")))
        labels = connected_components(wanted.select(F.col("twin").alias("id")), edges)
        return saved(labels.select(F.col("id").alias("twin"), F.col("label").alias("class")), "classes")

    buckets = wanted.select("twin", F.explode("bands").alias("bucket"))
    classes = wanted.select("twin", F.col("twin").alias("class"))
    links = tested = None

    def compared(pairs: DataFrame) -> bool:
        """Verify pairs not seen before and join the classes they link; whether many of them did."""
        nonlocal links, tested, classes
        pairs = pairs.select(F.least("twin", "hub").alias("twin"), F.greatest("twin", "hub").alias("hub")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["twin", "hub"], "left_anti")
        pairs = saved(pairs, "pairs")
        tested = pairs if tested is None else tested.unionByName(pairs)
        found = verified(pairs)
        n_found = found.count()
        if n_found:
            links = found if links is None else links.unionByName(found)
            classes = joined(links)
        return n_found > 0 and n_found * LINK_SHARE >= pairs.count()

    turn, fruitful = 0, True
    while fruitful:
        placed = buckets.join(classes, "twin")
        drawn = F.xxhash64("twin", F.lit(turn))
        hubs = placed.groupBy("bucket").agg(
            F.min_by(F.struct("twin", "class"), drawn).alias("hub"), F.min("class").alias("least"), F.max("class").alias("most")
        )
        pairs = placed.join(hubs.where("least != most"), "bucket").where(F.col("class") != F.col("hub.class"))
        fruitful = compared(pairs.select("twin", F.col("hub.twin").alias("hub")))
        turn += 1

    placed = buckets.join(classes, "twin")
    several = placed.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    unsettled = saved(placed.join(several, "bucket", "left_semi").select("twin").distinct(), "unsettled")
    if not unsettled.isEmpty():
        # Later turns move these texts only.
        texts = saved(texts.join(unsettled, "twin"), "unsettled-texts")
        rare = saved(_rare_shingles(texts, _frequencies(texts)), "rare-shingles")
        while compared(_with_partners(rare.join(classes, "twin"))):
            pass
        compared(_possible_pairs(rare.join(classes, "twin")))

    counts = prints.groupBy("twin").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    counts = counts.join(classes, "twin", "left").withColumn("class", F.coalesce("class", "twin"))
    totals = counts.groupBy("class").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    of_twin = counts.select("twin", "class").join(totals, "class").drop("class")
    return prints.select("doc_id", "twin").join(of_twin, "twin").select("doc_id", "twin", "class_id", "class_size")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, the one with the least doc_id."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    kept = near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    return rows.join(kept.select("doc_id").distinct(), F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left_semi").select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates, one row per document."""
    found = near_copies(read_input(spark, data_dir, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return found.select("doc_id", "class_id", "class_size", kept.alias("kept"))
