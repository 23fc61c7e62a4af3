"""Benchmark decontamination: find test items that stand inside long documents.

How much of a short item a document holds is its containment, the share of the
item's five-word shingles that the document has.  Items are partitioned by size,
and each has a MinHash sketch: its shingles with the smallest codes, more of them in
a partition of longer items.  A document that contains an item to the threshold has
enough of the sketch, whatever the document's own length; the number that is surely
reached (but for a chance of one in 10^9) is set for each partition.  Candidates are
then verified by the exact containment of the whole item.

A benchmark of bounded size goes to every task as a sorted index, in which a document
looks up its own shingles, so its cost hardly depends on the number of items.  A larger
benchmark stays in Spark: the shingles of documents and items are joined as tables.

An item of fewer than five words has no such shingle.  It is found where its whole
word sequence stands, if asked for: such a match is no proof that the item leaked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textcodes import shingle_set, signed, text_bytes, window_codes, word_codes

WIDTH = 5
PERCENT = 75
INDEX_BYTES = 32 << 20


def sketch_size(size: int) -> int:
    """Shingles in the sketch of an item with ``size`` shingles: all of a short item, a quarter of a long one."""
    return size if size <= 16 else max(16, 1 << ((size - 1).bit_length() - 2))


def least_hits(size: int, kept: int, percent: int = PERCENT) -> int:
    """Sketch members that an item contained to ``percent`` has in a document, with a chance of 1 - 10^-9.

    The sketch is a random choice of ``kept`` of ``size`` shingles, of which ``held`` are in the document.
    """
    held = -(-percent * size // 100)
    total, chance = math.comb(size, kept), 0.0
    for hits in range(kept + 1):
        chance += math.comb(held, hits) * math.comb(size - held, kept - hits) / total
        if chance > 1e-9:
            return max(1, hits)
    return 1


def _item_shingles(data: bytes) -> np.ndarray:
    """Sorted distinct shingles of an item; one of fewer than five words has its whole word sequence as the only one."""
    return shingle_set(data.lower(), WIDTH)


def _places(codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """All places in the sorted ``codes`` that hold a member of ``wanted``, whose members are distinct."""
    first = np.searchsorted(codes, wanted)
    here = np.flatnonzero(first < len(codes))
    here = here[codes[first[here]] == wanted[here]]
    first, count = first[here], np.searchsorted(codes, wanted[here], "right") - first[here]
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class _Index:
    """Sketches and shingles of all items, as sorted arrays."""

    def __init__(self, items: list[tuple[int, bytes]], short_items: bool):
        counted = [(item, data, len(word_codes(data))) for item, data in items]
        counted = [c for c in counted if c[2] >= (1 if short_items else WIDTH)]
        self.widths = sorted({min(n, WIDTH) for _, _, n in counted})
        self.ids = [item for item, _, _ in counted]
        self.sets = [_item_shingles(data) for _, data, _ in counted]
        kept = [sketch_size(len(s)) for s in self.sets]
        self.needed = np.array([least_hits(len(s), k) for s, k in zip(self.sets, kept)], np.int64)
        codes = np.concatenate([s[:k] for s, k in zip(self.sets, kept)] or [np.empty(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.codes, self.owners = codes[order], np.repeat(np.arange(len(kept)), kept)[order]

    def search(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Item, its number of shingles and how many of them the document has."""
        doc = _windows(data, self.widths)
        if not len(doc):
            return
        near, hits = np.unique(self.owners[_places(self.codes, doc)], return_counts=True)
        for i in near[hits >= self.needed[near]]:
            own = self.sets[i]
            shared = int((doc[np.minimum(np.searchsorted(doc, own), len(doc) - 1)] == own).sum())
            if 100 * shared >= PERCENT * len(own):
                yield self.ids[i], len(own), shared


def _windows(data: bytes, widths: list[int]) -> np.ndarray:
    """Sorted distinct codes of a document's runs of so many words."""
    words = word_codes(data.lower())
    return np.unique(np.concatenate([window_codes(words, n) for n in widths] or [words[:0]]))


def _small_index(benchmark: DataFrame, index_bytes: int, short_items: bool) -> _Index | None:
    """The index of the whole benchmark, or None if its texts are larger than ``index_bytes``."""
    size = benchmark.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    if size > index_bytes:
        return None
    return _Index([(row[0], row[1].encode()) for row in benchmark.select("item_id", "text").dropna(subset="text").collect()], short_items)


def _held_items(docs: DataFrame, benchmark: DataFrame, short_items: bool) -> DataFrame:
    """``text_key``, ``item_key``, ``n_shingles`` and ``n_shared`` of each text and each item it holds, by joins alone."""
    widths = list(range(1 if short_items else WIDTH, WIDTH + 1))

    def text_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch["key"].to_pylist(), text_bytes(batch["text"])):
                codes = _windows(data, widths)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), key)), signed(codes)], ["text_key", "code"])

    def item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch["key"].to_pylist(), text_bytes(batch["text"])):
                if len(word_codes(data)) < widths[0]:
                    continue
                codes = _item_shingles(data)
                size, kept = len(codes), sketch_size(len(codes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, key)), signed(codes), pa.array(np.full(size, size)),
                     pa.array(np.where(np.arange(size) < kept, least_hits(size, kept), 0))], ["item_key", "code", "n_shingles", "needed"])

    texts = docs.select(_key().alias("key"), "text").mapInArrow(text_shingles, "text_key long, code long")
    items = benchmark.select(_key().alias("key"), "text").dropDuplicates(["key"]).mapInArrow(
        item_shingles, "item_key long, code long, n_shingles long, needed long")
    # Copies of a text repeat its shingles, so distinct ones are counted.
    near = texts.join(items.filter("needed > 0"), "code").groupBy("text_key", "item_key").agg(
        F.count_distinct("code").alias("hits"), F.first("needed").alias("least")).filter("hits >= least").select("text_key", "item_key")
    return near.join(items, "item_key").join(texts, ["text_key", "code"]).groupBy("text_key", "item_key", "n_shingles").agg(
        F.count_distinct("code").alias("n_shared")).filter(100 * F.col("n_shared") >= PERCENT * F.col("n_shingles"))


def _key() -> Column:
    return F.xxhash64("text")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no item of ``benchmark`` (see :func:`find_leaks`)."""
    index = _small_index(benchmark, index_bytes, short_items=False)
    if index is None:
        return docs.join(_held_items(docs, benchmark, short_items=False), _key() == F.col("text_key"), "left_anti")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([next(index.search(data), None) is None for data in text_bytes(batch["text"])], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES, short_items: bool = False) -> DataFrame:
    """One row for each document and each item it holds: ``doc_id``, ``item_id``, ``n_shingles``, ``n_shared``, ``containment``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; case of A-Z doesn't matter.  Items of fewer than five words are
    too short to prove a leak and find nothing, as do null texts.  With ``short_items``,
    they are reported too, with ``n_shingles`` 1, where their whole word sequence
    stands.  Rows that repeat are reported as often as they occur.  Items whose texts
    take more than ``index_bytes`` together are joined with the documents instead of
    being sent to every task; the result is the same.
    """
    index = _small_index(benchmark, index_bytes, short_items)
    if index is None:
        items = benchmark.select(F.col("item_id").cast("long"), _key().alias("item_key"))
        found = docs.select(F.col("doc_id").cast("long"), _key().alias("text_key")).join(
            _held_items(docs, benchmark, short_items), "text_key").join(items, "item_key").select("doc_id", "item_id", "n_shingles", "n_shared")
    else:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(doc, *hit) for doc, data in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"])) for hit in index.search(data)]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*hits)],
                                                     ["doc_id", "item_id", "n_shingles", "n_shared"])

        found = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, n_shingles long, n_shared long")
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the table ``benchmark`` inside documents of the table ``documents``, short ones included."""
    return find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"),
                      short_items=True)
