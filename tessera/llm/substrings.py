"""Substring deduplication: remove passages that an earlier document has already said.

A passage counts from 13 words on.  Windows grow level by level, and only those
that repeat at one length are looked at in the next, about twice as long:

1. Every 13-word window names the 7-word window in it with the smallest code.  Equal
   long windows name equal short ones, so one in four short windows stands for all.
   Those found in one document only can't be part of a repeated passage.
2. Two 7-word windows that overlap in one word make a 13-word window.  Where the short
   one repeats, the long one is compared with those of all documents.

A window that also starts in a document with a smaller id is removed.  Whole copies
are recognised by their text and take no part in the second level.

A passage may stand in very many documents.  Each task therefore settles what it can
among the documents it reads together: only the first of them that hold a window are
compared with the rest of the corpus, and the others are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.textcodes import mix, signed, text_bytes, window_codes, word_codes
from tessera.session import ensure_checkpoint_dir

WORDS = 13
HALF = (WORDS + 1) // 2
SLICE = 256


def _windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the short windows, and for each long window the smallest of them in it."""
    short = window_codes(word_codes(data), HALF)
    count = len(short) - (WORDS - HALF)
    if count <= 0:
        return short, np.empty(0, np.uint64)
    least = short[:count].copy()
    for i in range(1, WORDS - HALF + 1):
        np.minimum(least, short[i : i + count], out=least)
    return short, least


def _by_code(codes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by code and document, and in that order the place where each code's rows start."""
    order = np.lexsort((docs, codes))
    is_first = np.diff(codes[order], prepend=~codes[order[:1]]) != 0  # the first row always
    return order, np.maximum.accumulate(np.where(is_first, np.arange(len(order)), 0))


def _apart(settled: np.ndarray, by: np.ndarray) -> pa.Array:
    """0 for windows that still have to be compared; settled ones get other numbers, to be spread by."""
    return pa.array(np.where(settled, by * 2 + 1, 0))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the third document on, a seed is known to repeat; two are enough to tell other tasks."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            found = [np.unique(_windows(data)[1]) for data in text_bytes(part["text"])]
            seeds, docs = np.concatenate(found), np.repeat(part["doc_id"].to_numpy(), [len(f) for f in found])
            order, starts = _by_code(seeds, docs)
            docs = docs[order]
            yield pa.RecordBatch.from_arrays(
                [signed(seeds[order]), pa.array(docs), _apart(np.arange(len(order)) - starts >= 2, docs)], ["seed", "doc_id", "apart"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A window's ``mark`` has its text's version in the upper half and its first word in the lower.

    A window that a smaller document of the slice has too is settled: it will be removed.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part, codes, marks = batch.slice(at, SLICE), [], []
            for version, seeds, data in zip(part["version"].to_pylist(), part["seeds"], text_bytes(part["text"])):
                short, least = _windows(data)
                places = np.flatnonzero(np.isin(least, seeds.values.to_numpy().view(np.uint64)))
                codes.append(mix(short[places] * np.uint64(0x9E3779B97F4A7C15) + short[places + WORDS - HALF]))
                marks.append((version >> 32 << 32) | places.astype(np.int64))
            docs = np.repeat(part["doc_id"].to_numpy(), [len(c) for c in codes])
            codes = np.concatenate(codes)
            order, starts = _by_code(codes, docs)
            docs, marks = docs[order], np.concatenate(marks)[order]
            yield pa.RecordBatch.from_arrays(
                [signed(codes[order]), pa.array(docs), pa.array(marks), _apart(docs > docs[starts], marks)],
                ["code", "doc_id", "mark", "apart"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part, rows = batch.slice(at, SLICE), []
            for copy, version, marks, data in zip(part["is_copy"].to_pylist(), part["version"].to_pylist(), part["marks"], text_bytes(part["text"])):
                words = data.split()
                n = len(words)
                if copy and n >= WORDS:
                    words = []
                elif marks.is_valid:
                    edges = np.zeros(n + 1, np.int64)
                    starts = marks.values.to_numpy()
                    starts = starts[starts >> 32 == version >> 32] & 0xFFFFFFFF
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + WORDS, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                kept = b" ".join(words)
                rows.append((n, n - len(words), kept.decode()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` (words joined by one blank) of each row.

    ``docs`` has ``doc_id`` and ``text``.  All windows are judged on the input.
    Texts of fewer than 13 words and null texts lose nothing.  Rows with one
    doc_id don't count as repeats of each other, and a row without doc_id is
    neither judged nor a source of repeats.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", "text", F.xxhash64("text", F.length("text")).alias("version"))
    owned = named.filter("doc_id is not null")
    firsts = Window.partitionBy("version").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    copies = owned.filter("text is not null").select("doc_id", "version").distinct().withColumn(
        "first", F.min("doc_id").over(firsts)).filter("first < doc_id").groupBy("doc_id").agg(
        F.collect_list("version").alias("copied")).checkpoint()
    is_copy = F.coalesce(F.array_contains("copied", F.col("version")), F.lit(False))

    seeds = docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(_seeds, "seed long, doc_id long, apart long")
    alike = Window.partitionBy("seed", "apart").orderBy("doc_id")
    repeated = seeds.withColumns({"before": F.lag("doc_id").over(alike), "after": F.lead("doc_id").over(alike)}).filter(
        "before is not null or after is not null or apart != 0").groupBy("doc_id").agg(F.collect_list("seed").alias("seeds"))

    # Both joins with the texts are on doc_id alone, so the texts are shuffled once.
    windows = owned.join(repeated.join(copies, "doc_id", "left"), "doc_id").filter(~is_copy).select(
        "doc_id", "version", "text", "seeds").mapInArrow(_candidates, "code long, doc_id long, mark long, apart long")
    earlier = Window.partitionBy("code", "apart").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    covered = windows.withColumn("first", F.min("doc_id").over(earlier)).filter("first < doc_id or apart != 0").groupBy("doc_id").agg(
        F.collect_list("mark").alias("marks"))
    judged = owned.join(covered.join(copies, "doc_id", "full"), "doc_id", "left").select(
        "doc_id", "text", "version", "marks", is_copy.alias("is_copy"))
    nameless = named.filter("doc_id is null").select(
        "doc_id", "text", "version", F.lit(None).cast("array<long>").alias("marks"), F.lit(False).alias("is_copy"))
    return judged.union(nameless).mapInArrow(_kept, "doc_id long, n_words long, n_removed long, text string")


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document of the table ``documents``, with a checksum of the kept words."""
    kept = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
