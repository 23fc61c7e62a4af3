"""Token alignment against a token-by-token merge, also with pieces of a few tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tessera.llm.token_alignment import align_tokens, alignment_summaries, link_counts, merge_cuts, token_pair


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


# Texts made up for the test.
TEXTS = [None, "", " ", "  ", "a", "a ", "a  ", " a", "Hello, world!  Two  blanks\n\nand lines \n x", "naïve café noir   b", "x\x1cy \x85 z  w",
         "漢字 かな 🙂🙂 \u0000 ﻿", "holds ▁ itself", "<|endoftext|> <s> </s> <0x41>", " " * 300_000 + "end", "\n" * 200_000, "don't  stop  " * 5000, "q" * 20_000]


def merged(text, paths):
    """Ids of A, ids of B and groups, one token after the other."""
    pair = token_pair(*paths)
    if not text:
        return [], [], []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    if not b"".join(pair.bytes_a[i] for i in a) == b"".join(pair.bytes_b[i] for i in b) == (" " + text).encode():
        return [], [], []
    groups, group, left, right, in_b = [], ([], []), 0, 0, iter(b)
    for token in a:
        group[0].append(token)
        left += len(pair.bytes_a[token])
        while right < left:
            group[1].append(next(in_b))
            right += len(pair.bytes_b[group[1][-1]])
        if left == right:
            groups.append(group)
            group = ([], [])
    return a, b, groups


def regrouped(rows):
    """Groups of A and B ids from the rows of one text."""
    groups = []
    for row in sorted(rows, key=lambda r: r["piece"]):
        for a0, a1, b0, b1 in zip([0, *row["a_ends"]], row["a_ends"], [0, *row["b_ends"]], row["b_ends"]):
            groups.append((row["a_ids"][a0:a1], row["b_ids"][b0:b1]))
    return groups


@pytest.mark.parametrize("piece_tokens", [7, 1_000_000])
def test_groups_equal_a_plain_merge(spark, paths, piece_tokens):
    texts = [t for t in TEXTS if piece_tokens > 7 or len(t or "") < 1000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = align_tokens(docs, *paths, piece_tokens=piece_tokens).collect()
    for i, text in enumerate(texts):
        assert regrouped([r for r in rows if r["doc_id"] == i]) == merged(text, paths)[2], repr(text)[:50]


def test_summaries_and_counts(spark, paths):
    texts = [t for t in TEXTS if len(t or "") < 1000] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pair = token_pair(*paths)
    summaries = alignment_summaries(docs, *paths, piece_tokens=9)
    links = Counter()
    for row in summaries.collect():
        a, b, groups = merged(texts[row["doc_id"]], paths)
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (len(a), len(b), len(groups))
        assert row["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert row["links"] == [x[-1] * pair.size_b + y[-1] for x, y in groups]
        links.update(row["links"])
    best = Counter()
    for link, count in links.items():
        best[link % pair.size_b] = max(best[link % pair.size_b], count)
    assert {tuple(r) for r in link_counts(summaries, pair.size_b).collect()} == {
        (link, count, count == best[link % pair.size_b]) for link, count in links.items()}


def test_merge_pieces_have_equal_work():
    rng = np.random.default_rng(3)
    for size_a, size_b, steps in [(50, 80, 7), (1, 90, 10), (90, 1, 10), (64, 64, 16), (0, 0, 5), (5, 5, 100)]:
        a, b = (np.sort(rng.choice(200, n, replace=False)) for n in (size_a, size_b))
        in_a, in_b = merge_cuts(a, b, steps)
        assert (in_a[-1], in_b[-1]) == (size_a, size_b)
        assert (np.diff(in_a + in_b, prepend=0) <= steps + 1).all()
        for i, j in zip(in_a, in_b):
            assert not (set(a[:i]) & set(b[j:]) or set(a[i:]) & set(b[:j]))
            assert max([*a[:i], *b[:j]], default=-1) <= min([*a[i:], *b[j:]], default=999)


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, *paths).collect() == alignment_summaries(docs, *paths).collect() == []
