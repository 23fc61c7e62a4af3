"""Token ids in a binary layout: documents packed into rows of equal length.

Every document becomes token ids and an end mark.  Documents longer than a row
are split, without loss, into full rows and a rest.  Pieces are packed longest
first, each into the row with the least room that still holds it; a segment tree
over the free capacities finds that row.  Tasks pack what they read, in pools of a
bounded number of tokens, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

ROW_TOKENS = 2048
POOL_TOKENS = 4_000_000
VOCABULARY = "byte_bpe_50k.tiktoken"

#: How the vocabulary's makers split text into words before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = ("part int, row int, input_ids binary, position_ids binary, cu_lengths array<int>, "
          "doc_ids array<long>, offsets array<long>, n_tokens int")


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """The tokenizer of a rank file; its end mark is the first free id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


# The word pattern looks ahead from each white-space character, so a library call gets no longer run of them.
SPACE_RUN = 100_000
_SPACES = re.compile(rf"\s{{1,{SPACE_RUN}}}+")


def token_ids(encoding, text: str) -> list[int]:
    """Token ids of a text of any length; very long runs of white space are encoded in pieces, which give them back."""
    ids, at = [], 0
    if len(text) > SPACE_RUN:
        for run in _SPACES.finditer(text):
            if run.end() - run.start() == SPACE_RUN:
                ids += encoding.encode_ordinary(text[at : run.end()])
                at = run.end()
    return ids + encoding.encode_ordinary(text[at:])


class _Capacities:
    """Rows by their free room, with a segment tree that finds the least sufficient room."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers, no row longer than ``length``: best-fit decreasing."""
    rows: list[list[int]] = []
    free = _Capacities(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[piece])
        room, row = found or (length, len(rows))
        if found is None:
            rows.append([])
        rows[row].append(piece)
        free.add(room - sizes[piece], row)
    return rows


def pack_documents(docs: DataFrame, vocabulary: str, length: int = ROW_TOKENS, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Packed rows of the documents' token ids.

    ``input_ids`` and ``position_ids`` hold ``length`` little-endian 16-bit
    numbers (32-bit for vocabularies beyond 65,536), so the column is the id
    matrix row by row.  ``cu_lengths`` are the cumulative lengths of the row's
    segments, from 0; positions start again at 0 in each.  ``doc_ids`` and
    ``offsets`` name each segment's document and the segment's place in it.
    Room after the last segment (``n_tokens``) is filled with the end mark.
    ``part`` and ``row`` number the rows.

    A null or empty text is an end mark alone.  Repeated rows are packed as often as
    they occur.  A row without doc_id keeps a null there.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        kind = np.dtype("<u2" if encoding.n_vocab <= 1 << 16 else "<u4")
        part, number, pieces, pooled = TaskContext.get().partitionId(), 0, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = best_fit([len(ids) for _, _, ids in pieces], length)
            for at in range(0, len(rows), 256):
                out = []
                for row in rows[at : at + 256]:
                    own = [pieces[i] for i in row]
                    ends = np.cumsum([0, *(len(ids) for _, _, ids in own)])
                    ids, places = np.full(length, encoding.n_vocab - 1, kind), np.zeros(length, kind)
                    for start, (_, _, piece) in zip(ends, own):
                        ids[start : start + len(piece)] = piece
                        places[start : start + len(piece)] = np.arange(len(piece))
                    places[ends[-1] :] = np.arange(length - ends[-1])
                    out.append((part, number, ids.tobytes(), places.tobytes(), ends.tolist(), [d for d, _, _ in own], [o for _, o, _ in own], int(ends[-1])))
                    number += 1
                types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 [c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), encoding.n_vocab - 1], kind)
                pieces += [(doc.as_py(), at, ids[at : at + length]) for at in range(0, len(ids), length)]
                pooled += len(ids)
                if pooled >= pool_tokens:
                    yield from packed()
                    pieces, pooled = [], 0
        if pieces:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All texts of the table ``documents`` as packed token ids; ``TOKENIZER_DIR`` holds the vocabulary."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
