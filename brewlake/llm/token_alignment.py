"""Alignment of two tokenizers over the same texts.

A byte-level tokenizer (A) and a SentencePiece model (B) cut the same bytes in
different places.  Where tokens of both end, the text falls into groups; an
A token and a B token are linked wherever their bytes overlap.  Over a corpus
the links tell which id of one vocabulary stands for which id of the other.

Cuts come from the spans that both libraries report: character offsets of A,
byte spans of B.  These are coarse, because a token may hold part of a
character: several tokens then share a span, and the bytes that each one
decodes to tell where it really ends.

Neither tokenizer joins a word to the space after it, so a text is cut before
such spaces and each different word is encoded and aligned once per worker.
How many documents hold a linked pair is counted over the whole corpus and
brought back block by block: every block of texts receives the counts of its
own pairs, so no task holds all of them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.batches import steps
from brewlake.llm.sentencepiece_codec import BYTE, MARKER, parse_model
from brewlake.llm.tables import saved
from brewlake.session import read_input

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

#: Where a text may be cut without changing its tokens: between a word and a single space before another.
WORD_END = re.compile(r"(?<=\S)(?= \S)")
#: Characters of different words that a worker remembers before it starts anew.
REMEMBERED_CHARS = 4_000_000
#: Words that are encoded as one text, and texts in one call, to bound the memory of the results.
WORDS_PER_TEXT, TEXTS_PER_CALL = 200, 100
#: A pair of ids as one number: the A id times this, plus the B id.
PAIR = 1 << 32


class Tokenizers(NamedTuple):
    """The contents of both tokenizer files."""

    byte_level: str
    pieces: bytes


def read_tokenizers(folder: str | None = None, byte_level: str = BYTE_LEVEL_FILE, pieces: str = PIECE_FILE) -> Tokenizers:
    """Both files of ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return Tokenizers(a.read(), b.read())


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible characters below 256 stand for themselves; the others follow from 256 on, in order.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    visible = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_ends(begin: np.ndarray, end: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from its span and the number of bytes it decodes to.

    A span as long as the token's bytes is exact.  Tokens that share the bytes
    of one character have wider or empty spans; they end where their own
    bytes, laid end to end, do.
    """
    return np.where(end - begin == own, end, np.cumsum(own))


class Alignment(NamedTuple):
    """Words aligned one after the other: for each its A tokens, B tokens, groups and links
    (``sizes``) and its ``groups`` as text, None where the bytes differ; and the ``pairs`` of all."""

    sizes: np.ndarray
    groups: list[str | None]
    pairs: np.ndarray


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def group_texts(ids: np.ndarray, of_b: np.ndarray, group: np.ndarray, last_of_word: np.ndarray) -> list[str]:
    """Each word's groups as text; ``group`` numbers the groups of all words, and
    ``last_of_word`` says which of them end a word."""
    order = np.argsort(2 * group + of_b, kind="stable")
    side, group = of_b[order], group[order]
    last = np.append((side[1:] != side[:-1]) | (group[1:] != group[:-1]), True)
    mark = np.where(last, np.where(side == 0, "|", np.where(last_of_word[group], "\n", ";")), ",")
    return "".join(chain.from_iterable(zip(map(str, ids[order].tolist()), mark.tolist(), strict=True))).split("\n")[:-1]


class Aligner:
    """Aligns texts word by word and remembers the words it has seen."""

    def __init__(self, files: Tokenizers):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(files.byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=files.pieces)
        letters = byte_of_letter()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(letters[c] for c in name if c in letters) for name in names]
        pieces = parse_model(files.pieces).pieces
        self.b_bytes = [
            bytes([int(p.text[3:-1], 16)]) if p.kind == BYTE else p.text.replace(MARKER, " ").encode() for p in pieces
        ]
        self.a_own, self.b_own = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        split = (json.loads(files.byte_level).get("pre_tokenizer") or {}).get("use_regex", False)
        #: Words are independent unless a vocabulary joins them to what follows.
        self.by_word = split and not any(MARKER in p.text.lstrip(MARKER) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.words = Alignment(np.zeros((0, 4), np.int64), [], np.zeros(0, np.int64))

    def parts(self, text: str) -> list[str]:
        """The words of a text, each with the space before it."""
        return WORD_END.split(" " + text) if self.by_word else [" " + text]

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The number of each word, after aligning those not seen before."""
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        new = list(dict.fromkeys(w for words in texts for w in words if w not in self.known))
        if new:
            self.learn(new)
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]

    def learn(self, words: list[str]) -> None:
        """Align new words.  They are encoded many at a time, laid end to end; a word that
        begins or ends with more white space than one space is encoded alone."""
        plain = [self.by_word and bool(w[1:2].strip() and w[-1].strip()) for w in words]
        joined = [w for w, ok in zip(words, plain, strict=True) if ok]
        waiting = [joined[i : i + WORDS_PER_TEXT] for i in range(0, len(joined), WORDS_PER_TEXT)]
        waiting += [[w] for w, ok in zip(words, plain, strict=True) if not ok]
        found = [self.words]
        while waiting:
            texts, waiting = waiting[-TEXTS_PER_CALL:], waiting[:-TEXTS_PER_CALL]
            a, b, good = self._encoded(["".join(t) for t in texts])
            right = [(t, x, y) for t, x, y, ok in zip(texts, a, b, good, strict=True) if ok]
            wrong = [t for t, ok in zip(texts, good, strict=True) if not ok]
            if right:
                aligned, x, y = zip(*right, strict=True)
                self._number(list(chain.from_iterable(aligned)))
                found.append(self._aligned(list(chain.from_iterable(aligned)), x, y))
            lost = [t[0] for t in wrong if len(t) == 1]
            self._number(lost)
            found.append(Alignment(np.zeros((len(lost), 4), np.int64), [None] * len(lost), np.zeros(0, np.int64)))
            waiting += [[w] for t in wrong if len(t) > 1 for w in t]
        self.words = Alignment(
            np.concatenate([f.sizes for f in found]),
            list(chain.from_iterable(f.groups for f in found)),
            np.concatenate([f.pairs for f in found]),
        )

    def _number(self, words: list[str]) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.chars += sum(map(len, words))

    def _encoded(self, texts: list[str]) -> tuple[list, list, list[bool]]:
        """Ids and spans of both sides, and whether both give back each text byte for byte."""
        a = [(e.ids, e.offsets) for e in self.a.encode_batch(texts, add_special_tokens=False)]
        # B puts the space before a text by itself.
        b = self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1)
        b = [[(p.id, p.begin, p.end) for p in e.pieces] for e in b]
        a_same = (b"".join(map(self.a_bytes.__getitem__, ids)) for ids, _ in a)
        b_same = (b"".join([self.b_bytes[p[0]] for p in pieces]) for pieces in b)
        return a, b, [x == y == t.encode() for x, y, t in zip(a_same, b_same, texts, strict=True)]

    def _aligned(self, words: list[str], a: tuple, b: tuple) -> Alignment:
        """Align ``words`` given the tokens of texts that hold them, end to end."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        byte_at = np.append(0, np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)))
        word_end = byte_at[np.cumsum([len(w) for w in words])]
        a_ids, spans = _flat([ids for ids, _ in a]), _flat(chain.from_iterable(o for _, o in a)).reshape(-1, 2)
        pieces = _flat(chain.from_iterable(b)).reshape(-1, 3)
        b_ids, begin, end = pieces[:, 0], pieces[:, 1] + 1, pieces[:, 2] + 1

        # Spans count from the start of their text; positions below go through all texts.
        n_a, n_b = np.array([len(ids) for ids, _ in a]), np.array([len(p) for p in b])
        begin[np.cumsum(n_b) - n_b] = 0
        size = np.add.reduceat(self.b_own[b_ids], np.cumsum(n_b) - n_b)
        start = np.cumsum(size) - size
        spans = byte_at[spans + np.repeat(np.searchsorted(byte_at, start), n_a)[:, None]]
        a_ends = token_ends(spans[:, 0], spans[:, 1], self.a_own[a_ids])
        b_ends = token_ends(begin + np.repeat(start, n_b), end + np.repeat(start, n_b), self.b_own[b_ids])

        # Between two neighbouring ends lies one token of each side: a link.
        ends, common = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        pairs = a_ids[np.searchsorted(a_ends, ends)] * PAIR + b_ids[np.searchsorted(b_ends, ends)]
        sizes = [np.bincount(np.searchsorted(word_end, x), minlength=len(words)) for x in (a_ends, b_ends, common, ends)]
        group = np.searchsorted(common, np.concatenate([a_ends, b_ends]))
        of_b = np.repeat([0, 1], [len(a_ids), len(b_ids)])
        groups = group_texts(np.concatenate([a_ids, b_ids]), of_b, group, np.isin(common, word_end))
        return Alignment(np.stack(sizes, axis=1), groups, pairs)


@lru_cache(maxsize=1)
def _aligner(files: Tokenizers) -> Aligner:
    """One aligner per Python worker, built when its first batch arrives."""
    return Aligner(files)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)


def align(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """The groups and links of the whole ``text`` of each row of ``docs``.

    Reads ``doc_id`` and ``text`` and returns one row per input row:
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, as
    ``a1,a2|b1;a3|b2`` with ids in order; the different linked ``pairs``
    (A id times 2^32 plus B id) and the ``times`` each occurs; and ``block``,
    which numbers texts that were aligned together.  A text that is NULL or
    empty, or that a tokenizer does not give back byte for byte, has no tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        block = TaskContext.get().partitionId() * PAIR
        for batch in batches:
            for at, part in steps(batch.column(1)):
                texts = [aligner.parts(t) if t else [] for t in part.to_pylist()]
                numbers = aligner.numbers(texts)
                n = len(texts)
                groups = [[aligner.words.groups[i] for i in found.tolist()] for found in numbers]
                whole = np.array([None not in g for g in groups], bool)
                numbers = [found if ok else found[:0] for found, ok in zip(numbers, whole, strict=True)]
                doc = np.repeat(np.arange(n), [len(found) for found in numbers])
                word = np.concatenate([np.zeros(0, np.int64), *numbers])
                sums = [np.bincount(doc, aligner.words.sizes[word, k], n).astype(np.int64) for k in range(4)]
                # All links of all words, then each different pair of a text once.
                sizes = aligner.words.sizes[:, 3]
                starts = np.cumsum(sizes) - sizes
                long = sizes[word]
                link = np.arange(long.sum()) + np.repeat(starts[word] - (np.cumsum(long) - long), long)
                different, code = np.unique(aligner.words.pairs[link], return_inverse=True)
                held, times = np.unique(np.repeat(doc, long) * max(len(different), 1) + code, return_counts=True)
                per_doc = np.bincount(held // max(len(different), 1), minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n),
                        *map(pa.array, sums),
                        pa.array([";".join(g) if ok else "" for g, ok in zip(groups, whole, strict=True)], pa.string()),
                        _lists(different[held % max(len(different), 1)], per_doc),
                        _lists(times.astype(np.int32), per_doc),
                        pa.array(np.full(n, block)),
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "block"],
                )
                block += 1

    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    schema = f"doc_id {kind}, {counts}, groups string, pairs array<bigint>, times array<int>, block bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How the vocabularies correspond: for each linked ``pair`` its ``documents``, the number
    of texts that hold it, and whether that is the ``best`` of its A id, ties included."""
    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    held = saved(held, "pair-counts").withColumn("a", F.shiftright("pair", 32))
    most = held.groupBy("a").agg(F.max("documents").alias("most"))
    return held.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame) -> DataFrame:
    """Per row of ``aligned``: ``n_best``, its links that are their A id's best pair, and
    ``count_sum``, the documents of each link's pair, summed over its links.

    The other columns stay, except ``pairs``, ``times`` and ``block``.
    ``aligned`` is read several times and should be a stored table.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block")]
    held = aligned.select("block", F.explode("pairs").alias("pair")).distinct()
    known = held.join(pair_counts(aligned), "pair").select(F.col("block").alias("of"), "pair", "documents", "best")

    def run(rows: pa.Table, counts: pa.Table) -> pa.Table:
        pair = counts["pair"].to_numpy()
        order = np.argsort(pair)
        lists = rows["pairs"].combine_chunks()
        n, doc = len(rows), np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
        times = rows["times"].combine_chunks().flatten().to_numpy()
        at = order[np.searchsorted(pair, lists.flatten().to_numpy(), sorter=order)]
        best = counts["best"].to_numpy()[at]
        total = np.zeros((2, n), np.int64)
        np.add.at(total[0], doc, times * best)
        np.add.at(total[1], doc, times * counts["documents"].to_numpy()[at])
        return rows.select(kept).append_column("n_best", pa.array(total[0])).append_column("count_sum", pa.array(total[1]))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept]
    schema = ", ".join([*fields, "n_best bigint", "count_sum bigint"])
    return aligned.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(run, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both tokenizers line up in every document, one row per document."""
    aligned = align(read_input(spark, data_dir, "documents"), read_tokenizers())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = link_strength(saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments"))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
