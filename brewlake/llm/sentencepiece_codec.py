"""SentencePiece models run by the tokenizers library.

A SentencePiece model file is a protocol buffer.  This module reads the few
fields that matter, rebuilds the same tokenizer from them (normaliser, marker
for spaces, piece scores or merges, byte fallback), and encodes whole batches
with several threads.  Every text is decoded again for comparison, and also
encoded by the sentencepiece library.  The two can differ where segmentations tie,
as unigram models allow; such a text gets the ids of the sentencepiece library, so
its ids never depend on the texts beside it.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brewlake.session import read_input

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

#: Characters that one call of the library encodes at most, to bound memory;
#: a longer text is a call of its own.
CHARS_PER_CALL = 1_000_000
THREADS = 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class Model(NamedTuple):
    pieces: list[Piece]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    remove_extra_spaces: bool
    escape_spaces: bool


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value, at
        shift += 7


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of each field of a protocol buffer message."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        wire = key & 7
        if wire == 0:
            value, at = _varint(data, at)
        elif wire == 2:
            size, at = _varint(data, at)
            value, at = data[at : at + size], at + size
        else:
            size = {1: 8, 5: 4}[wire]
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def parse_model(data: bytes) -> Model:
    """The vocabulary and the settings of a SentencePiece model file."""
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
            pieces.append(Piece(piece.get(1, b"").decode("utf-8"), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    return Model(
        pieces,
        kind=trainer.get(3, UNIGRAM),
        byte_fallback=bool(trainer.get(35, 0)),
        charsmap=normalizer.get(2, b""),
        dummy_prefix=bool(normalizer.get(3, 1)),
        remove_extra_spaces=bool(normalizer.get(4, 1)),
        escape_spaces=bool(normalizer.get(5, 1)),
    )


def _merges(pieces: list[Piece]) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    known = {p.text for p in pieces if p.kind in (NORMAL, USER_DEFINED)}
    ranked = []
    for piece in pieces:
        if piece.kind == NORMAL:
            for cut in range(1, len(piece.text)):
                left, right = piece.text[:cut], piece.text[cut:]
                if left in known and right in known:
                    ranked.append((-piece.score, len(ranked), left, right))
    return [(left, right) for _, _, left, right in sorted(ranked)]


def build_tokenizer(model: Model):
    """A tokenizers.Tokenizer that encodes and decodes as ``model`` does."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = next(i for i, p in enumerate(model.pieces) if p.kind == UNKNOWN)
    if model.kind == BPE:
        vocabulary = {p.text: i for i, p in enumerate(model.pieces)}
        core = models.BPE(
            vocabulary, _merges(model.pieces), unk_token=model.pieces[unknown].text, fuse_unk=True, byte_fallback=model.byte_fallback
        )
    elif model.kind == UNIGRAM:
        core = models.Unigram([(p.text, p.score) for p in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.escape_spaces:
        steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(MARKER in p.text.lstrip(MARKER) for p in model.pieces):
        # No piece crosses from a word to the next marker, so words are encoded
        # (and cached) on their own with the same result.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+"), "isolated")
    ending = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    if model.dummy_prefix:
        ending.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(ending)
    return tokenizer


class Codec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, data: bytes, threads: int = THREADS):
        from sentencepiece import SentencePieceProcessor

        # The library reads both when it starts its threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        self.model = parse_model(data)
        self.tokenizer = build_tokenizer(self.model)
        self.judge = SentencePieceProcessor(model_proto=data)
        self.bytes_of = [_piece_bytes(p) for p in self.model.pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        wanted = self.judge.encode(texts, num_threads=1)
        return [own if own == theirs else theirs for own, theirs in zip(ids, wanted, strict=True)]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.model.dummy_prefix else text


def _piece_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[3:-1], 16)])
    if piece.kind == CONTROL:
        return b""
    return (" \u2047 " if piece.kind == UNKNOWN else piece.text.replace(MARKER, " ")).encode()


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    """One codec per Python worker and model, built when its first batch arrives."""
    return Codec(model)


def calls(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts in groups of at most CHARS_PER_CALL characters."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHARS_PER_CALL:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode(docs: DataFrame, model: bytes, id_column: str = "doc_id") -> DataFrame:
    """Token ids of the whole ``text`` of each row.

    Returns one row per input row: ``id_column``, ``ids``, ``n_tokens`` and
    ``round_trip``, which is true where the ids decode to the same text.  A
    NULL text counts as empty and has no ids.  Models that normalise their
    input change some texts for good, which then show false.
    """
    rows = docs.select(id_column, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            at = 0
            for texts in calls([t or "" for t in batch.column(1).to_pylist()]):
                ids = codec.encode(texts)
                same = [codec.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(map(len, ids), pa.int64()),
                    pa.array(same),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[id_column, "ids", "n_tokens", "round_trip"])
                at += len(texts)

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, ids array<int>, n_tokens bigint, round_trip boolean")


def decode(encoded: DataFrame, model: bytes, id_column: str = "doc_id") -> DataFrame:
    """The text of each row's ``ids``: ``id_column`` and ``text``; NULL ids give an empty text."""
    rows = encoded.select(id_column, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_column, "text"])

    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, text string")


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, one row per document."""
    return encode(read_input(spark, data_dir, "documents"), read_model())
