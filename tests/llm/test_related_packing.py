"""Packing of related documents: every id once, full sequences, neighbours together."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tessera.llm.related_packing import LexicalIndex, encode_documents, fill_sequences, pack_related, word_encoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Texts made up for the test.
TEXTS = [None, "", "  \t\n ", "one", "One one  ONE", "café noir été", "a <|endoftext|> b<|endoftext|>c", "x\x1cy\x85z", "漢字 かな 🙂🙂",
         " " * 1_000_000 + "end", "\n" * 300_000, "word " * 30_000, "y" * 50_000, "it's they'll 12345 3.14!?"]


def test_ids_equal_those_of_the_tokenizer(spark, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in encode_documents(docs, vocabulary).collect():
        ids = np.frombuffer(row["ids"], "<u2").tolist()
        assert ids == [*tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 2]


def test_words_equal_those_of_the_tokenizer(vocabulary):
    encoder, rng = word_encoder(vocabulary), random.Random(2)
    letters = "aabcdeeefghiilmnoorssttuvwy''.,-0123éèüßñÀŒſıİK|<>"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 14))) for _ in range(30_000)]
    for word, ids in zip(words, encoder.encode([w.encode() for w in words])):
        assert ids.tolist() == encoder.tokenizer.encode(word, add_special_tokens=False).ids, word


def test_pieces_give_the_documents_back(spark, vocabulary, tmp_path):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, "one", "y"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    pieces = pack_related(docs, vocabulary, str(tmp_path), shard_tokens=20_000).collect()
    whole = {r["doc_id"]: np.frombuffer(r["ids"], "<u2").astype("<u4").tobytes() for r in encode_documents(docs, vocabulary).collect()}
    sequences, found = {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] and len(whole[p["doc_id"]]) == 4 * p["doc_tokens"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        found.setdefault(p["doc_id"], []).append((p["start"], p["ids"]))
    for spans in sequences.values():
        assert [at for at, _ in sorted(spans)] == [0, *np.cumsum([n for _, n in sorted(spans)])[:-1]]
        size = sum(n for _, n in spans)
        assert size <= 4096 and size & (size - 1) == 0
    assert {d: b"".join(ids for _, ids in sorted(f)) for d, f in found.items() if d != 3} == {d: w for d, w in whole.items() if d != 3}
    # The repeated row may be cut, so its copies are compared id by id.
    for start in range(2):
        own = [ids[4 * (start - at):][:4] for at, ids in found[3] if at <= start < at + len(ids) // 4]
        assert own == [whole[3][4 * start:][:4]] * 2


def test_scores_are_those_of_bm25():
    rng = random.Random(5)
    documents = [np.array([rng.choice(range(40)) for _ in range(rng.randint(1, 30))], "<u4") for _ in range(25)]
    index, mean = LexicalIndex(documents), sum(map(len, documents)) / 25
    for query in documents[:8]:
        for document, score in zip(documents, index.scores(query)):
            expected = 0.0
            for token in set(query.tolist()):
                held = sum(token in d for d in documents)
                times = (document == token).sum()
                rarity = max(0.0, np.log((25 - held + 0.5) / (held + 0.5)))
                expected += rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(document) / mean))
            assert score == pytest.approx(expected)


def test_related_documents_share_sequences():
    rng = np.random.default_rng(1)
    topics = [rng.integers(1000 * t, 1000 * t + 50, (16, 64)).astype("<u4") for t in range(8)]
    order = rng.permutation(128).tolist()
    documents = [topics[i % 8][i // 8] for i in order]
    for sequence in fill_sequences(documents, length=1024):
        assert len({order[i] % 8 for i, _, _ in sequence}) == 1


def test_empty_table(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_related(docs, vocabulary, str(tmp_path)).collect() == []
