"""Personal data found by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  They
miss mentions in another form, such as a phone number repeated without its
country sign.  All matches and all other tokens with a digit or an ``@``
therefore become nodes of a random field, numbers written in groups as one node.
Neighbours in the text are linked, and so are distant mentions that repeat each
other in full or in part, each with the next.
Messages pass along the links until the mentions of one entity agree on a label,
which adds the missed ones.  A token that repeats no match is never added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.session import read_input

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LABELS = len(KINDS) + 1

#: Nodes of each label that the field's weights are fitted on; the fit needs no more at any corpus size.
TRAINING_NODES = 20_000
#: Characters between two nodes that still count as neighbours.
NEAR = 20
SWEEPS = 10

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
#: Digits in groups, such as (020) 555 12-34, that stand apart from letters.
_GROUPED = re.compile(r"(?<![^\x20\x09-\x0D\"'])\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)+(?![^\x20\x09-\x0D.,;:!?\"')])")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    """Addresses from the left; each ``@`` is looked at once, so long runs cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(0, start, domain.end())
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _addresses(text: str) -> Iterator[Span]:
    """Runs of dotted numbers, four at a time from the left."""
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield Span(1, start, end)
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by start; positions count code points."""
    spans = [*_emails(text), *_addresses(text)]
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _NOT_DIGIT.sub("", match[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(Span(2, match.start(), match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append(Span(3, match.start(), match.end()))
    return spans


class Field(NamedTuple):
    """Nodes of a batch of texts, with the links between them."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray  # the pattern's kind, or OTHER
    repeats: np.ndarray  # the kind of a match that it repeats, or OTHER
    features: np.ndarray
    near: np.ndarray  # pairs of neighbours
    same: np.ndarray  # pairs of mentions that repeat each other


def _features(mention: str) -> tuple[int, ...]:
    digits = sum(c in "0123456789" for c in mention)
    return (
        1,
        "@" in mention,
        "." in mention,
        ":" in mention or "/" in mention,
        "-" in mention or " " in mention,
        mention[0] == "+",
        any(c.isalpha() for c in mention),
        1 <= digits <= 4,
        5 <= digits <= 8,
        9 <= digits <= 12,
        13 <= digits <= 19,
        digits > 19,
    )


N_FEATURES = len(_features("0"))


def _names(mention: str) -> tuple[set[str], set[str]]:
    """Names that a mention goes by, and names of mentions that it repeats.

    Numbers repeat each other when their last nine digits agree, or their last
    seven if one of them has no more than eight.  Addresses with an ``@`` do so when all letters
    and digits agree or those before the ``@``; other mentions when all letters and digits agree.
    """
    digits = _NOT_DIGIT.sub("", mention)
    if len(digits) >= 7 and not any(c.isalpha() for c in mention):
        if len(digits) >= 9:
            return {digits[-9:], "long " + digits[-7:]}, {digits[-9:], "short " + digits[-7:]}
        return {"short " + digits[-7:]}, {"short " + digits[-7:], "long " + digits[-7:]}
    names = {"".join(filter(str.isalnum, mention.lower()))}
    before, at, _ = mention.lower().partition("@")
    if at:
        names.add("".join(filter(str.isalnum, before)) + "@")
    names = {name for name in names if len(name) >= 6}
    return names, names


def build_field(texts: list[str], found: list[list[Span]]) -> Field:
    nodes, features, near, same = [], [], [], []
    for index, (text, spans) in enumerate(zip(texts, found, strict=True)):
        mentions, covered = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
            if start >= covered:
                mentions.append((start, end, kind))
                covered = end
        matched = list(mentions)
        known = {name: kind for start, end, kind in matched for name in _names(text[start:end])[0]}
        for pattern in (_GROUPED, _TOKEN):
            taken, at = sorted(mentions), 0
            for token in pattern.finditer(text):
                while at < len(taken) and taken[at][1] <= token.start():
                    at += 1
                free = at == len(taken) or taken[at][0] >= token.end()
                if free and (pattern is _TOKEN or 7 <= len(_NOT_DIGIT.sub("", token[0])) <= 19):
                    mentions.append((token.start(), token.end(), OTHER))
        last: dict[str, int] = {}
        previous_end = None
        for start, end, kind in sorted(mentions):
            node, mention = len(nodes), text[start:end]
            if previous_end is not None and start - previous_end <= NEAR:
                near.append((node - 1, node))
            names, repeated = _names(mention)
            same += [(before, node) for before in {last[name] for name in repeated if name in last}]
            last.update(dict.fromkeys(names, node))
            previous_end = end
            nodes.append((index, start, end, kind, min((known[name] for name in repeated if name in known), default=OTHER)))
            features.append(_features(mention))
    columns = np.array(nodes, np.int64).reshape(-1, 5).T
    pairs = [np.array(p, np.int64).reshape(-1, 2) for p in (near, same)]
    return Field(*columns, np.array(features, float).reshape(len(nodes), N_FEATURES), *pairs)


def _neighbour_labels(field: Field) -> np.ndarray:
    """Labels of each node's neighbours and repetitions, as two blocks of counts."""
    counts = np.zeros((len(field.text), 2 * LABELS))
    for block, pairs in enumerate((field.near, field.same)):
        for a, b in (pairs.T, pairs.T[::-1]):
            np.add.at(counts, (a, block * LABELS + field.label[b]), 1)
    return counts


class Weights(NamedTuple):
    own: np.ndarray  # features x labels
    near: np.ndarray  # labels x labels, symmetric
    same: np.ndarray


def fit(features: np.ndarray, neighbours: np.ndarray, labels: np.ndarray, steps: int = 400) -> Weights:
    """Pseudo-likelihood: predict each label from the node itself and from its neighbours' labels.

    Every label counts the same in total, however rare.  Half of the nodes hide their own features, or the neighbours would never be needed.
    """
    hidden = np.random.default_rng(0).random(len(labels)) < 0.5
    inputs = np.hstack([features * ~hidden[:, None], neighbours])
    wanted = np.eye(LABELS)[labels]
    share = 1 / np.maximum(np.bincount(labels, minlength=LABELS), 1)
    share = (share[labels] / share[labels].sum())[:, None] if len(labels) else np.zeros((0, 1))
    weights, speed = np.zeros((inputs.shape[1], LABELS)), np.zeros((inputs.shape[1], LABELS))
    for _ in range(steps):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        slope = inputs.T @ ((wanted - chance) * share) - 1e-4 * weights
        speed = 0.9 * speed + slope
        weights += 0.5 * speed
    n = features.shape[1]
    near, same = weights[n : n + LABELS], weights[n + LABELS :]
    return Weights(weights[:n], (near + near.T) / 2, (same + same.T) / 2)


def label_chances(field: Field, weights: Weights) -> np.ndarray:
    """Loopy belief propagation: the probability of each label at each node."""
    own = field.features @ weights.own
    matched = field.label != OTHER
    own[matched] = np.where(np.eye(LABELS, dtype=bool)[field.label[matched]], 0.0, -50.0)
    a = np.concatenate([field.near[:, 0], field.same[:, 0], field.near[:, 1], field.same[:, 1]])
    b = np.concatenate([field.near[:, 1], field.same[:, 1], field.near[:, 0], field.same[:, 0]])
    half = len(a) // 2
    fits = np.where((np.arange(len(a)) % max(half, 1) < len(field.near))[:, None, None], weights.near, weights.same)
    messages = np.zeros((len(a), LABELS))
    for _ in range(SWEEPS if len(a) else 0):
        belief = own.copy()
        np.add.at(belief, b, messages)
        back = np.roll(messages, half, axis=0)
        sent = np.logaddexp.reduce((belief[a] - back)[:, :, None] + fits, axis=1)
        messages = 0.5 * messages + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
    belief = own
    np.add.at(belief, b, messages)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        field = build_field(texts, [pattern_spans(t) for t in texts])
        # What repeats a match in another form serves as an example of its kind.
        field = field._replace(label=np.where(field.label == OTHER, field.repeats, field.label))
        inputs = np.hstack([field.features, _neighbour_labels(field)]).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(field.text)), pa.array(field.start), pa.array(field.label), pa.array(list(inputs), pa.list_(pa.float32()))],
            names=["doc_id", "start", "label", "inputs"],
        )


def training_sample(docs: DataFrame, nodes: int) -> DataFrame:
    """Up to ``nodes`` nodes of each label, drawn by where they stand and not by what they look like."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, label bigint, inputs array<float>"
    rows = saved(docs.select("doc_id", "text").mapInArrow(_training_rows, schema), "field-nodes")
    drawn = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id", "start"), "inputs").limit(nodes) for k in range(LABELS)]
    return reduce(DataFrame.unionByName, drawn).select("label", "inputs")


def train(docs: DataFrame, nodes: int = TRAINING_NODES) -> Weights:
    """Fit the field on ``nodes`` nodes of each label at most, labelled by the patterns."""
    table = training_sample(docs, nodes).toPandas()
    inputs = np.array(table["inputs"].tolist(), float).reshape(len(table), N_FEATURES + 2 * LABELS)
    return fit(inputs[:, :N_FEATURES], inputs[:, N_FEATURES:], table["label"].to_numpy(np.int64))


def find(docs: DataFrame, weights: Weights) -> DataFrame:
    """Personal data in the whole ``text`` of each row.

    Returns one row per input row: ``doc_id``, ``matched`` (what the patterns
    find) and ``added`` (what the field adds), both as arrays of ``kind``,
    ``start`` and ``end`` ordered by kind and start.  A NULL text is empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def listed(found: list[list[Span]]) -> pa.Array:
        return pa.array([[(KINDS[k], start, end) for k, start, end in sorted(f)] for f in found], arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            matched = [pattern_spans(t) for t in texts]
            field = build_field(texts, matched)
            added: list[list[Span]] = [[] for _ in texts]
            if len(field.text):
                labels = label_chances(field, weights).argmax(1)
                for node in np.flatnonzero((field.label == OTHER) & (labels != OTHER) & (field.repeats != OTHER)):
                    added[field.text[node]].append(Span(int(labels[node]), int(field.start[node]), int(field.end[node])))
            yield pa.RecordBatch.from_arrays([batch.column(0), listed(matched), listed(added)], names=["doc_id", "matched", "added"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, matched {spans}, added {spans}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, one row per document."""
    docs = read_input(spark, data_dir, "documents")
    found = find(docs, train(docs))
    kinds = F.transform("matched", lambda s: s["kind"])
    counts = [(F.size("matched") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    rank = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    every = F.transform(F.concat("matched", "added"), lambda s: F.struct(rank[s["kind"]], s["start"], s["end"], s["kind"].alias("kind")))
    every = F.transform(F.sort_array(every), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *counts, F.sha2(text(F.col("matched")), 256).alias("base_sha256"), text(every).alias("spans"))
