"""Operators that compare or weigh whole corpora, against plain Python. All texts are made up for the tests."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brewlake.llm import exact_dedup, line_dedup, near_dedup, pseudo_likelihood, sentencepiece_codec, source_mixing


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_exact_copies(spark):
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (5, "b"), (6, "A")] + [(i, "hot") for i in range(10, 60)]
    # Length as digest makes different texts clash, which the comparison in full must catch.
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string").cast("binary")):
        found = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.copies(table(spark, rows), digest).collect()}
        texts = [t or "" for _, t in rows]
        assert found == {(d, max(e for e, u in rows if (u or "") == (t or "")), texts.count(t or "")) for d, t in rows}
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(table(spark, rows)).collect()) == [2, 4, 5, 6, 59]
    assert exact_dedup.copies(table(spark, [])).count() == 0


def test_near_copies(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(500)]
    originals = [random.choices(words, k=120) for _ in range(8)]
    rows = [(0, None), (1, " "), (2, "few words"), (3, "few  words\n")]
    for i in range(80):
        text = list(originals[i % 8])
        for _ in range(i % 5):
            text[random.randrange(120)] = "changed"
        rows.append((10 + i, " ".join(text)))
    shingles = {d: {tuple((t or "").split()[i : i + 5]) for i in range(max(1, len((t or "").split()) - 4))} for d, t in rows}
    label = {d: d for d, _ in rows}
    for _ in range(3):
        for a, _ in rows:
            for b, _ in rows:
                if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_dedup.near_copies(table(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == label


def test_near_copies_among_texts_with_the_same_boilerplate(spark):
    random.seed(6)
    boilerplate = [f"b{i}" for i in range(160)]
    rows = []
    for i in range(300):
        own = [f"o{i}-{k}" for k in range(34)]
        rows.append((2 * i, " ".join(boilerplate + own)))
        if i % 10 == 0:
            rows.append((2 * i + 1, " ".join(boilerplate + own[:17] + [f"x{i}-{k}" for k in range(17)])))
    found = near_dedup.near_copies(table(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == {d: d - d % 2 for d, _ in rows}


def test_every_possible_pair_of_a_crowded_shingle_is_compared(spark):
    # All hold shingle 7 as their rarest; texts 40 to 49 are one class, and the last text is too long for the others.
    rows = [(bytes([i]), bytes([min(i, 40)]), 7, 0, 10) for i in range(50)] + [(bytes([50]), bytes([50]), 7, 0, 13)]
    rare = spark.createDataFrame(rows, "twin binary, class binary, shingle bigint, place int, size int")
    found = sorted((r.twin[0], r.hub[0]) for r in near_dedup._possible_pairs(rare).collect())
    assert found == [(a, b) for a in range(50) for b in range(a + 1, 50) if a < 40]


def test_a_crowd_around_one_text_is_not_compared_all_with_all(spark, monkeypatch):
    # Made-up texts: each changes three to five words of the first one, so that most are less similar to each other.
    random.seed(3)
    words = [f"w{i}" for i in range(240)]
    rows = [(0, " ".join(words))]
    for d in range(1, 300):
        changed = random.sample(range(240), random.randint(3, 5))
        rows.append((d, " ".join(f"x{d}-{i}" if i in changed else w for i, w in enumerate(words))))
    compared = []

    def counted(df, name):
        table = saved(df, name)
        if name == "pairs":
            compared.append(table.count())
        return table

    saved = near_dedup.saved
    monkeypatch.setattr(near_dedup, "saved", counted)
    found = near_dedup.near_copies(table(spark, rows)).collect()
    assert {r.class_id for r in found} == {0}
    assert sum(compared) < 10 * len(rows)


def test_near_copies_with_passages_repeated_unequally(spark):
    rows = []
    for i in range(20):
        passage, rest = " ".join(f"p{i}-{k}" for k in range(20)), " ".join(f"r{i}-{k}" for k in range(180))
        rows += [(2 * i, f"{passage} {passage} {rest}"), (2 * i + 1, " ".join([passage] * 100 + [rest]))]
    found = near_dedup.near_copies(table(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == {d: d - d % 2 for d, _ in rows}


def test_repeated_lines(spark):
    random.seed(1)
    base = ["".join(random.choices("abc ", k=n)) for n in (5, 12, 18, 19, 20, 21, 38, 39, 40, 41, 60, 400)]

    def changed(line):
        at = random.randrange(len(line))
        return line[:at] + random.choice(["", "x", line[at] + "x"]) + line[at + 1 :]

    rows = [(d, "\n".join(changed(x) if random.random() < 0.4 else x for x in random.choices(base, k=3))) for d in range(50)]
    rows += [(50, None), (51, ""), (52, "short\nshort")]
    lines = [(d, i, x) for d, t in rows for i, x in enumerate((t or "").split("\n")) if x.strip()]

    def close(a, b):
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a == b or any(a[same + i :] == b[same + k :] for i, k in ((1, 1), (1, 0), (0, 1)))

    expected = {}
    for n, (d, i, x) in enumerate(lines):
        earlier = next(((e, k) for e, k, y in lines[:n] if close(x, y)), None)
        if earlier:
            expected[(d, i)] = earlier
    found = line_dedup.repeated_lines(table(spark, rows)).collect()
    assert {(r.doc_id, r.line): (r.keep_doc_id, r.keep_line) for r in found} == expected
    left = line_dedup.without_repeated_lines(table(spark, rows))
    assert left.count() == len(rows) and left.where("doc_id = 52").first().text == "short"


def test_mix_meets_its_targets(spark):
    random.seed(2)
    rows = [(i, random.choice("aaaab"), "w " * random.randrange(1, 60)) for i in range(900)] + [(900, None, None), (901, "c", "w " * 50)]
    docs = spark.createDataFrame(rows, "key long, source string, text string")
    found = source_mixing.document_copies(docs).collect()
    assert len(found) == len(rows)
    assert sorted(found) == sorted(source_mixing.document_copies(docs).collect())
    source = {key: s for key, s, _ in rows}
    for name in "abc":
        own = [r for r in found if source[r.key] == name]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 30
        assert all(0 <= r.copies <= 2 for r in own)
    assert sum({source[r.key]: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r.size for r in found))


def test_small_sources_with_large_documents_meet_their_targets(spark):
    random.seed(8)
    rows = [(i, "abc"[i % 3], "w " * (3000 if i < 6 else random.randrange(1, 200))) for i in range(300)]
    # Rows that repeat all their values, as many as all others together.
    rows += [(1000, "b", "w " * 20)] * 300
    found = source_mixing.document_copies(spark.createDataFrame(rows, "key long, source string, text string")).collect()
    assert sorted(r.key for r in found) == sorted(key for key, _, _ in rows)
    source = {key: s for key, s, _ in rows}
    for name in "abc":
        own = [r for r in found if source[r.key] == name]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) < 0.01 * own[0].target
        assert {r.copies for r in own} <= {0, 1, 2}


def test_token_ids_equal_the_reference_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = sentencepiece_codec.read_model()
    texts = [None, "", "  two  spaces ", "<s> [INST] ▁ </s>", "日本語 🎉 \x00\n\té", "x" * 5000, "abab" * 50]
    encoded = sentencepiece_codec.encode(table(spark, list(enumerate(texts))), model)
    own = SentencePieceProcessor(model_proto=model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: own.encode(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: r.text for r in sentencepiece_codec.decode(encoded, model).collect()}
    assert decoded == {i: own.decode(own.encode(t or "")) for i, t in enumerate(texts)}


def unigram_model(pieces):
    """A model file with these pieces and scores, made up for the test."""

    def field(number, value):
        if isinstance(value, int):
            return bytes([number << 3, value])
        return bytes([number << 3 | 2, len(value)]) + value

    listed = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((text, score, 1) for text, score in pieces)]
    data = b"".join(field(1, field(1, t.encode()) + b"\x15" + struct.pack("<f", s) + field(3, kind)) for t, s, kind in listed)
    return data + field(2, field(3, sentencepiece_codec.UNIGRAM)) + field(3, field(1, b"identity"))


def test_unigram_ties_equal_the_reference_library(spark):
    from sentencepiece import SentencePieceProcessor

    random.seed(7)
    pieces = [("▁", -2.0), ("$", -3.0), ("$$", -4.0), ("a", -3.0), ("b", -3.0), ("ab", -5.0), ("ba", -5.0), ("▁a", -4.0), ("aba", -8.0)]
    model = unigram_model(pieces)
    texts = ["$$$", "a $$$ $$$$$", None, ""] + ["".join(random.choices("ab$ z", k=random.randrange(1, 40))) for _ in range(500)]
    own = SentencePieceProcessor(model_proto=model)
    encoded = sentencepiece_codec.encode(table(spark, list(enumerate(texts))), model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: own.encode(t or "") for i, t in enumerate(texts)}


def test_network_beats_word_frequencies(spark):
    random.seed(3)
    sentence = "the cat sat on the mat and a dog ran to the old red barn".split()
    texts = [" ".join(sentence[i % 14 :] + sentence * 8) for i in range(3000)]
    docs = table(spark, list(enumerate(texts)))
    counts = pseudo_likelihood.word_counts(docs)
    known = pseudo_likelihood.frequent_words(counts)
    network = pseudo_likelihood.train(docs, known, 3000 * 120)
    classes, places, _ = pseudo_likelihood.classes_of(pa.array(texts[:50]), known)
    share = np.bincount(classes[places]) / len(places)
    assert pseudo_likelihood.log_chances(network, classes, places).mean() > np.log(share[classes[places]]).mean() + 0.5
    mixed = " ".join(random.sample(texts[0].split(), len(texts[0].split())))
    scores = {r.doc_id: r for r in pseudo_likelihood.score(table(spark, [(0, texts[0]), (1, mixed), (2, None)]), network, known, counts).collect()}
    assert scores[0].per_word > scores[1].per_word
    assert (scores[2].n_words, scores[2].log_likelihood, scores[2].per_word) == (0, 0.0, None)


def test_rare_words_score_less_than_frequent_ones_of_their_class(spark):
    texts = ["the station opens"] * 30 + ["the caution opens"]
    docs = table(spark, list(enumerate(texts)))
    counts = pseudo_likelihood.word_counts(docs)
    scored = pseudo_likelihood.score(table(spark, [(0, texts[0]), (1, texts[-1]), (2, "the zillion opens")]), pseudo_likelihood.new_network(), {}, counts)
    score = {r.doc_id: r.log_likelihood for r in scored.collect()}
    assert score[0] - score[1] == pytest.approx(np.log(31 / 2))
    assert score[1] - score[2] == pytest.approx(np.log(2))


def test_scores_add_up_word_by_word_whatever_the_files(spark, tmp_path):
    random.seed(4)
    words = ["".join(random.choices("abcdefgh", k=random.randrange(1, 7))) for _ in range(3000)]
    rows = [(i, " ".join(random.choices(words, k=random.randrange(0, 200)))) for i in range(400)] + [(400, None), (400, None), (None, "a b")]
    scores = []
    for files in (1, 5):
        folder = str(tmp_path / str(files))
        table(spark, rows).repartition(files).write.parquet(f"{folder}/documents.parquet")
        found = pseudo_likelihood.document_scores(spark, folder).collect()
        scores.append(sorted((r.doc_id or -1, r.n_words, round(r.log_likelihood, 3)) for r in found))
    assert scores[0] == scores[1]
    assert len(scores[0]) == len(rows)

    docs = table(spark, rows)
    counts = pseudo_likelihood.word_counts(docs)
    known = pseudo_likelihood.frequent_words(counts)
    network = pseudo_likelihood.train(docs, known, counts.agg(F.sum("n")).first()[0])
    n = {r.word: r.n for r in counts.collect()}
    own = dict(zip(n, pseudo_likelihood._word_classes(pa.array(list(n)), known).tolist()))
    text = rows[1][1].split()
    around = [0, 0, *[own[w] for w in text], 0, 0]
    total = 0.0
    for i, word in enumerate(text):
        hidden = np.tanh(network.inner + sum(network.around[k][around[i + 2 + d]] for k, d in enumerate((-2, -1, 1, 2))))
        group, member = divmod(own[word], pseudo_likelihood.MEMBERS)
        for values, chosen in (
            (hidden @ network.outer + network.bias, group),
            (hidden @ network.member_outer[group] + network.member_bias[group], member),
        ):
            total += values[chosen] - np.log(np.exp(values).sum())
        if word not in known:
            total += np.log((n[word] + 1) / (1 + sum(n[w] + 1 for w in n if own[w] == own[word])))
    assert dict((d, s) for d, _, s in scores[0])[1] == pytest.approx(total, abs=0.05)


@pytest.mark.parametrize("scale", [1, 1000])
def test_chances_are_right_for_scores_of_any_size(scale):
    scores = (np.random.default_rng(0).normal(0, 3, (50, 32)) * scale).astype(np.float32)
    chosen = np.arange(50) % 32
    exact = scores.astype(float) - scores.max(1, keepdims=True)
    exact -= np.log(np.exp(exact).sum(1, keepdims=True))
    np.testing.assert_allclose(pseudo_likelihood._log_chance(scores, chosen), exact[np.arange(50), chosen], rtol=1e-4, atol=1e-4)
    slopes = np.exp(exact)
    slopes[np.arange(50), chosen] -= 1
    np.testing.assert_allclose(pseudo_likelihood._surprise(scores, chosen), slopes / 50, atol=1e-6)
