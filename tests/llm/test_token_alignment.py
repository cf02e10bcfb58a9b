"""Token alignment against a plain recount over whole texts."""

from bisect import bisect_right
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from brewlake.llm import token_alignment as ta
from brewlake.llm.tables import saved

TEXTS = [
    "plain words, don't stop",
    " leading and trailing ",
    "three   spaces\n\nand\tlines \n x",
    "été Ελλάδα 日本語 😀😀 ሴ́",
    "odd space  wide\x1c\x85end",
    "<|endoftext|> and </s> are plain text",
    "marker ▁ is not given back",
    "",
    None,
    "x",
    " ",
    "same words same words",
    "same words same words",
    "long " * 3000,
]


def ends(tokens):
    at, found = 0, []
    for token in tokens:
        at += len(token)
        found.append(at)
    return found


def recount(texts, files):
    """The contract columns of each text, from whole texts and byte positions alone."""
    aligner = ta.Aligner(files)
    rows, held = [], Counter()
    for text in texts:
        a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        a_own, b_own = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_own) != whole or b"".join(b_own) != whole:
            rows.append(None)
            continue
        a_ends, b_ends = ends(a_own), ends(b_own)
        owner = [(a[bisect_right(a_ends, at)], b[bisect_right(b_ends, at)], bisect_right(a_ends, at), bisect_right(b_ends, at)) for at in range(len(whole))]
        links = [(x, y) for x, y, _, _ in dict.fromkeys(owner)]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups, i, j = [], 0, 0
        for cut in cuts:
            x, y = bisect_right(a_ends, cut), bisect_right(b_ends, cut)
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            i, j = x, y
        rows.append((len(a), len(b), len(cuts), links, ";".join(groups)))
        held.update(set(links))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None
        else (*r[:3], len(r[3]), sum(held[p] == most[p[0]] for p in r[3]), sum(held[p] for p in r[3]), r[4])
        for r in rows
    ]


@pytest.fixture(scope="module")
def files():
    return ta.read_tokenizers()


def test_equals_recount(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = ta.link_strength(saved(ta.align(docs, files), "alignments")).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found]
    assert got == recount(TEXTS, files)


def test_parts_of_characters_end_where_their_bytes_do():
    """A space, an emoji in two tokens, and a letter of three bytes in two tokens."""
    begin, end, own = np.array([0, 1, 1, 5, 5]), np.array([1, 5, 5, 5, 8]), np.array([1, 2, 2, 1, 2])
    assert ta.token_ends(begin, end, own).tolist() == [1, 3, 5, 6, 8]


def test_registered_query(spark, tmp_path):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, pairs string, block int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in ta.document_alignment(spark, str(tmp_path)).collect()}
    assert len(found) == len(TEXTS)
    assert found[8].groups_sha256 == "" and found[8].n_links == 0
    want = recount(TEXTS, ta.read_tokenizers())[0]
    assert tuple(found[0])[1:] == (*want[:6], sha256(want[6].encode()).hexdigest())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert ta.document_alignment(spark, str(tmp_path)).count() == 0
