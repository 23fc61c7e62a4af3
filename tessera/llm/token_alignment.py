"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens, so a text has two ascending lists
of token ends.  Merging them finds the places where both end a token.  Between two
such places lies a group: the fewest tokens of A and of B that cover the same bytes.

The merge of a long text is divided into pieces of equal work: a binary search on each
diagonal of the merge finds how many ends of either list lie before it.  Pieces are
merged one by one, and each is a row of its own, so rows stay small for texts of any
length.  Tokens after a piece's last common end are stitched to the next piece, where
their group ends.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_cache import WordCache, printable_bytes
from tessera.session import job_path
from tessera.sources import save_table

VOCABULARY_A, VOCABULARY_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECE_TOKENS = 1_000_000
TEXTS_AT_ONCE = 64

#: White space as tokenizers see it: four control characters that Python counts too are none.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: Where neither tokenizer has a token across: before a blank that follows a word and isn't the last character.
CUT = re.compile(rf"(?<={OTHER})(?= .)", re.DOTALL)


class TokenPair:
    """Ids and byte lengths of both tokenizers' tokens, for texts with a blank put before them.

    A is a byte-level BPE vocabulary, B a sentencepiece model that adds the blank itself.
    Both treat a word and the white space before it by themselves, so the tokens of a word
    are looked up once.
    """

    def __init__(self, path_a: str, path_b: str):
        # Tasks already use all cores; threads of the tokenizer would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        byte_of = printable_bytes()
        self.size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.bytes_a = [bytes(byte_of[c] for c in self.a.id_to_token(i)) if all(c in byte_of for c in self.a.id_to_token(i)) else b""
                        for i in range(self.size_a)]
        pieces = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.cuts = not any(re.search(rf"{OTHER} ", p.replace("▁", " ")) for p in pieces)
        self.known = WordCache(self._find)

    def _find(self, words: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Ids of words that start with a blank; None where their tokens' bytes aren't the word's."""
        for word, a, b in zip(words, self.a.encode_batch_fast(words, add_special_tokens=False),
                              self.b.encode([w[1:] for w in words], num_threads=1)):
            a, data = a.ids, word.encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))
            yield (array("i", a).tobytes(), array("i", b).tobytes()) if same else None

    def encode(self, texts: list[str]) -> Iterator[list[np.ndarray]]:
        """Of each text, ids and ends of A's tokens, then of B's; all empty where the tokens don't give the text back."""
        split = [(CUT.split(" " + text) if self.cuts else [" " + text]) if text else [] for text in texts]
        known = self.known.values(set().union(*split))
        for words in split:
            tokens = list(map(known.__getitem__, words))
            if None in tokens:
                tokens = []
            a, b = (np.frombuffer(b"".join([t[side] for t in tokens]), "<i4") for side in (0, 1))
            yield [a, np.cumsum(self.sizes_a[a]), b, np.cumsum(self.sizes_b[b])]


@lru_cache(maxsize=2)
def token_pair(path_a: str, path_b: str) -> TokenPair:
    """Both tokenizers; a worker process keeps them with their known words."""
    return TokenPair(path_a, path_b)


def merge_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Divide the merge of two ascending arrays into pieces of ``steps`` elements.

    Returns how many elements of ``a`` and of ``b`` lie before each piece's end.  Of
    equal elements the one of ``a`` comes first; both fall into the same piece.
    """
    diagonals = np.minimum(np.arange(1, (len(a) + len(b)) // steps + 2) * steps, len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        searched = low < high
        # a[middle] lies before the diagonal's last element of b, so the cut lies behind it.
        before = searched & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(searched & ~before, middle, high)
    others = diagonals - low
    split = (low > 0) & (others < len(b))
    split[split] = a[low[split] - 1] == b[others[split]]
    return low, others + split


def align_tokens(docs: DataFrame, path_a: str, path_b: str, piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Groups of tokens that cover the same bytes, in one row per piece of a text.

    Columns: ``doc_id``, ``piece`` (from 0), ``a_ids`` and ``b_ids`` (the tokens of the piece's groups),
    ``a_ends`` and ``b_ends`` (how many of them each group and those before it hold).

    A text that is null or empty, or that the tokens of A or B don't give back, has one row
    with empty lists.  Repeated rows are aligned as often as they occur.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _some(_aligned_pieces(batches, path_a, path_b, piece_tokens), lambda row: len(row[2]) + len(row[3])):
            docs, pieces, *lists = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), *map(_lists, lists)],
                                             ["doc_id", "piece", "a_ids", "b_ids", "a_ends", "b_ends"])

    return docs.select("doc_id", "text").mapInArrow(
        align, "doc_id long, piece int, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")


def _aligned_pieces(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str, piece_tokens: int) -> Iterator[tuple]:
    """Rows of :func:`align_tokens`, text by text."""
    pair = token_pair(path_a, path_b)
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            texts = [text or "" for text in part["text"].to_pylist()]
            for doc, (a_ids, a, b_ids, b) in zip(part["doc_id"].to_pylist(), pair.encode(texts)):
                a_from, b_from, a_at, b_at, piece = 0, 0, 0, 0, 0
                for a_to, b_to in zip(*map(np.ndarray.tolist, merge_cuts(a, b, piece_tokens))):
                    _, in_a, in_b = np.intersect1d(a[a_at:a_to], b[b_at:b_to], assume_unique=True, return_indices=True)
                    a_ends, b_ends = in_a + (a_at + 1), in_b + (b_at + 1)
                    a_at, b_at = a_to, b_to
                    if len(a_ends) or not len(a):
                        last_a, last_b = (a_ends[-1], b_ends[-1]) if len(a_ends) else (0, 0)
                        yield doc, piece, a_ids[a_from:last_a], b_ids[b_from:last_b], a_ends - a_from, b_ends - b_from
                        a_from, b_from, piece = last_a, last_b, piece + 1


def _some(rows: Iterator[tuple], size: Callable[[tuple], int]) -> Iterator[list[tuple]]:
    """``rows`` in lists of a bounded total ``size``, a single large row by itself."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += size(row) + 1
        if held > PIECE_TOKENS:
            yield some
            some, held = [], 0
    if some:
        yield some


def _lists(parts: tuple[np.ndarray, ...]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).astype(np.int32, copy=False)))


def alignment_summaries(docs: DataFrame, path_a: str, path_b: str, piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """One row per text, from the rows of :func:`align_tokens`: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups_sha256`` and ``links``.

    A link is a token of A and one of B that end together, the last two of each group, written as
    ``a * size_b + b``.  The digest is that of all groups as text, ``a1,a2|b1;a3|b2,b3``; without tokens it is ''.
    """
    def written_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pair = token_pair(path_a, path_b)
        if pair.size_a * pair.size_b > 1 << 31:
            raise ValueError("a pair of token ids doesn't fit into 32 bits")
        # What to write for each id inside a group and at the end of its side, for A and then for B.
        words = [f"{i}{mark}" for size, last in ((pair.size_a, "|"), (pair.size_b, ";")) for i in range(size) for mark in (",", last)]
        pieces = _aligned_pieces(batches, path_a, path_b, piece_tokens)
        row = next(pieces, None)
        while row:
            doc, n_a, n_b, digest, links = row[0], 0, 0, hashlib.sha256(), []
            while row:
                _, piece, a, b, a_ends, b_ends = row
                # Each token's place in the text: all tokens of its own side before it, and the other side's of the groups written.
                places_a = np.arange(len(a)) + np.repeat(np.append(0, b_ends)[:-1], np.diff(a_ends, prepend=0))
                places_b = np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))
                order = np.empty(len(a) + len(b), np.int64)
                order[places_a], order[places_b] = 2 * a.astype(np.int64), 2 * (b.astype(np.int64) + pair.size_a)
                order[places_a[a_ends - 1]] += 1
                order[places_b[b_ends - 1]] += 1
                digest.update((";" * (piece > 0) + "".join(map(words.__getitem__, order.tolist()))[:-1]).encode())
                n_a, n_b = n_a + len(a), n_b + len(b)
                links.append((a[a_ends - 1].astype(np.int64) * pair.size_b + b[b_ends - 1]).astype(np.int32))
                row = next(pieces, None)
                if row and row[1] == 0:
                    break
            yield doc, n_a, n_b, digest.hexdigest() if n_a else "", np.concatenate(links)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _some(written_texts(batches), lambda row: len(row[4])):
            docs, n_a, n_b, digests, links = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in (docs, n_a, n_b, list(map(len, links)))), pa.array(digests), _lists(links)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select("doc_id", "text").mapInArrow(
        summarize, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>")


def link_counts(summaries: DataFrame, size_b: int) -> DataFrame:
    """Columns ``link``, ``count`` (over all texts) and ``is_best``: no other token of A is linked more often with that of B.

    Of two tokens that end together, one ends with the other.  So a token is linked with no more
    different ones than both have bytes, and the result has at most as many rows as both
    vocabularies have bytes, whatever the texts.
    """
    counts = summaries.select(F.explode("links").alias("link")).groupBy("link").count()
    highest = F.max("count").over(Window.partitionBy(F.col("link") % size_b))
    return counts.select("link", "count", (F.col("count") == highest).alias("is_best"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two public vocabularies align on each text of the table ``documents``.

    ``n_best`` and ``count_sum`` tell how usual a text's links are: the links that are the most frequent
    ones of their token of B, and the sum of all links' frequencies.  ``TOKENIZER_DIR`` holds the vocabularies.
    """
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY_A, VOCABULARY_B)]
    texts = save_table(alignment_summaries(spark.read.parquet(f"{base_dir}/documents.parquet"), *paths), job_path(spark, "token_alignment", base_dir))
    counts = link_counts(texts, token_pair(*paths).size_b).orderBy("link").toArrow()
    known, counted, best = (counts[c].to_numpy() for c in ("link", "count", "is_best"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["links"].offsets.to_numpy() - batch["links"].offsets[0].as_py()
            found = np.searchsorted(known, batch["links"].flatten().to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(values[found], dtype=np.int64))[ends]) for values in (best, counted)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names if c != "links"), *map(pa.array, sums)],
                                             [*(c for c in batch.schema.names if c != "links"), "n_best", "count_sum"])

    weighed = texts.mapInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long")
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
