"""Pack related documents into the same training sequence.

Documents are cut into shards, each small enough for one task.  A shard has an
inverted index of its documents with BM25 weights.  Each sequence starts with a seed
document; the index returns the seed's nearest neighbours that no sequence holds yet,
and they fill the sequence in that order.  The neighbour that reaches its end is cut,
and the rest of it seeds the next one.  So sequences are full, and no id is lost.

The vocabulary lists frequent tokens first, so the highest ids of a document are its
rarest tokens.  Documents are dealt to shards in the order of these, which
brings those with the same rare words together.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textcodes import text_bytes
from tessera.llm.word_cache import WordCache, printable_bytes
from tessera.session import job_path
from tessera.sources import save_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
LENGTH = 4096
SHARD_TOKENS = 1_000_000
SHARD_DOCUMENTS = 8192
# Token ids that one task reads: 128 MB.
TASK_TOKENS = 64_000_000
#: How fast a repeated term stops counting, and how much long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

WORD_END = "</w>"
#: Texts of ASCII characters and Latin letters with accents, up to U+017E.
LATIN_TEXT = re.compile(r"[\t-\r -~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017E]*+")
#: How the vocabulary's makers split such texts: English endings, letters, single digits, and the rest.
WORD_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00DF-\u017F]+|[0-9]|[^\sa-z0-9\u00DF-\u017F]+")


class WordEncoder:
    """Token ids of whole texts, for a vocabulary whose tokens never hold white space.

    Such a tokenizer treats each word by itself.  A faster library merges the words of Latin texts.  Other
    scripts, marks and special tokens are left to the tokenizer, which looks each word up once.
    """

    def __init__(self, path: str):
        # Tasks already use all cores; threads of the tokenizer would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Ids of small vocabularies take two bytes.
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.merger = self._word_merger()
        self.known = WordCache(self._find)

    def _word_merger(self):
        """The same vocabulary for a faster library, in which a blank marks a word's end."""
        import tiktoken

        byte_of = printable_bytes()
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            ends = token.endswith(WORD_END) and token != WORD_END
            ranks[bytes(byte_of[c] for c in (token[: -len(WORD_END)] if ends else token)) + b" " * ends] = i
        return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _find(self, words: list[bytes]) -> Iterator[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return (array(self.kind, e.ids).tobytes() for e in found)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        out, others = [], {}
        for place, data in enumerate(texts):
            text = data.decode("utf-8", "replace")
            if "<|" in text or not LATIN_TEXT.fullmatch(text):
                others[place] = data.split()
            parts = WORD_PARTS.findall(text.lower()) if place not in others else []
            out.append(np.array(self.merger.encode_ordinary(" ".join(parts) + " ") if parts else [], self.kind))
        ids = self.known.values(set().union(*others.values()))
        for place, words in others.items():
            out[place] = np.frombuffer(b"".join(map(ids.__getitem__, words)), self.kind)
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file; a worker process keeps it with its known words."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Columns ``doc_id``, ``rare`` (its two highest ids as one number), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian numbers of 16 bits, or 32 for large vocabularies, ``end_id`` last.  Null is the empty text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [np.append(ids, ids.dtype.type(end_id)) for ids in encoder.encode(list(text_bytes(part["text"])))]
                top = [np.unique(ids)[-2:].tolist() for ids in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([t[-1] << 32 | t[0] for t in top], pa.int64()),
                     pa.array([len(ids) for ids in found], pa.int64()), pa.array([ids.tobytes() for ids in found], pa.binary())],
                    ["doc_id", "rare", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, rare long, n_tokens long, ids binary")


class LexicalIndex:
    """Inverted index of a shard: BM25 weight of each token in each document.

    A token that half of the documents hold says nothing about them and weighs 0.
    """

    def __init__(self, documents: list[np.ndarray]):
        self.size = len(documents)
        lengths = np.array([len(d) for d in documents])
        bits = self.size.bit_length()
        keys = np.concatenate(documents).astype(np.int64) << bits | np.repeat(np.arange(self.size), lengths)
        # Small numbers sort faster.
        keys = np.sort(keys.astype(np.uint32) if keys.max() < 1 << 32 else keys)
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        times, keys = np.diff(firsts, append=len(keys)), keys[firsts].astype(np.int64)
        tokens, holders = keys >> bits, keys & ((1 << bits) - 1)
        starts = np.flatnonzero(np.diff(tokens, prepend=-1))
        held = np.diff(starts, append=len(tokens))
        rarity = np.maximum(0, np.log((self.size - held + 0.5) / (held + 0.5)))
        share = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[holders] / lengths.mean())
        weights = np.repeat(rarity, held) * times * (SATURATION + 1) / (times + share)
        telling = weights > 0
        self.holders, self.weights = holders[telling], weights[telling]
        tokens = tokens[telling]
        self.tokens, self.starts = np.unique(tokens, return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """BM25 score of every document of the shard for a query of token ids."""
        wanted = np.flatnonzero(np.isin(self.tokens, ids))
        if not len(wanted):
            return np.zeros(self.size)
        starts, sizes = self.starts[wanted], self.ends[wanted] - self.starts[wanted]
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.holders[places], self.weights[places], self.size)


def fill_sequences(documents: list[np.ndarray], length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, end) that hold each id of a shard once.

    Documents longer than a sequence fill some by themselves; their last piece is
    packed like a short document.  All sequences are full, but for the last ids of the shard:
    they form sequences whose lengths are powers of two, which need no padding either.
    """
    sequences = [[(i, at, at + length)] for i, ids in enumerate(documents) for at in range(0, len(ids) - length + 1, length)]
    begins = [len(ids) // length * length for ids in documents]
    left = np.array([len(ids) > begin for ids, begin in zip(documents, begins)])
    if not left.any():
        return sequences
    index = LexicalIndex([ids[begin:] for ids, begin in zip(documents, begins)])
    row, room, seed = [], length, 0
    while left.any():
        if not left[seed]:
            seed = int(np.argmax(left))
        ranks = index.scores(documents[seed][-length:])
        ranks[seed] = np.inf
        open_ = np.flatnonzero(left)
        for i in open_[np.argsort(-ranks[open_], kind="stable")].tolist():
            end = min(len(documents[i]), begins[i] + room)
            row.append((i, begins[i], end))
            room -= end - begins[i]
            begins[i] = end
            left[i] = end < len(documents[i])
            if not room:
                sequences.append(row)
                row, room, seed = [], length, i
                break
    return sequences + _powers_of_two(row, length - room)


def _powers_of_two(row: list[tuple[int, int, int]], size: int) -> list[list[tuple[int, int, int]]]:
    """The pieces of a sequence of ``size`` ids, cut into sequences with a power of two each."""
    out, pieces = [], row[::-1]
    while size:
        room = 1 << size.bit_length() - 1
        size -= room
        out.append([])
        while room:
            i, start, end = pieces.pop()
            if end - start > room:
                pieces.append((i, start + room, end))
                end = start + room
            out[-1].append((i, start, end))
            room -= end - start
    return out


def pack_related(docs: DataFrame, vocabulary: str, work_path: str, length: int = LENGTH, end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian 32-bit), ``doc_tokens`` (ids of the document, end mark included),
    ``sequence_id`` and ``offset`` (ids of the sequence before the piece).

    Null and empty texts are an end mark alone.  Repeated rows are packed as often as they
    occur.  Rows without doc_id keep a null there.  Token ids are saved below ``work_path``.
    """
    encoded = save_table(encode_documents(docs, vocabulary, end_id), work_path)
    tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        names, texts, pooled = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal number
            pieces = []
            for sequence in fill_sequences(texts, length):
                offset = 0
                for i, start, end in sequence:
                    pieces.append((names[i], start, end - start, texts[i][start:end].astype("<u4").tobytes(), len(texts[i]), number, offset))
                    offset += end - start
                number += 1
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)],
                                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for name, size, ids in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), text_bytes(batch["ids"])):
                names.append(name)
                texts.append(np.frombuffer(ids, f"<u{len(ids) // size}"))
                pooled += len(texts[-1])
                if pooled >= shard_tokens or len(texts) == SHARD_DOCUMENTS:
                    yield packed()
                    names, texts, pooled = [], [], 0
        if texts:
            yield packed()

    order = ["rare", "doc_id", "n_tokens"]
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens // TASK_TOKENS)
    shards = encoded.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return shards.select("doc_id", "n_tokens", "ids").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def related_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All texts of the table ``documents`` in sequences of related ones, with a checksum of each
    piece's ids; ``TOKENIZER_DIR`` holds the vocabulary."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    pieces = pack_related(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), job_path(spark, "related_sequences", base_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
