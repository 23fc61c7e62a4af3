"""N-gram Jaccard join: documents whose sets of five-word shingles overlap by 75 % or more.

The join runs in three steps.

1. Documents with the same set become one.  Each remaining set gets 64 keys,
   each made of five MinHash values.  Sets that share a key fall into one
   *neighbourhood* (a connected component over shared keys).  Two sets at the
   threshold miss each other in all 64 keys with a chance of 3 in 10^8, and
   more similar ones far more rarely.
2. Inside a neighbourhood a T-occurrence search finds the links exactly: the
   shorter inverted lists of a set's shingles are merged and counted, the
   longest ones are only probed by binary search for the documents that are
   still able to reach the required overlap (DivideSkip).  Two documents that
   already hang together are not compared again, so a group of copies costs
   one link for each copy and not one for each pair.
3. Links and equal sets are closed to connected components.

A neighbourhood whose sets exceed ``block_shingles`` is cut into blocks, and
each pair of blocks becomes a task of its own: tasks stay bounded and no pair is
left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.textcodes import list_array, mix, shingle_set, text_bytes
from tessera.session import ensure_checkpoint_dir

WIDTH = 5
KEYS, VALUES_PER_KEY = 64, 5
BLOCK_SHINGLES = 4_000_000

_SEEDS = np.random.default_rng(5).integers(1, 2**31, KEYS * VALUES_PER_KEY, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_KEY_FACTORS = np.random.default_rng(6).integers(1, 2**63, (KEYS, VALUES_PER_KEY), dtype=np.uint64) | np.uint64(1)


def _min_hash_keys(codes: np.ndarray) -> np.ndarray:
    """``KEYS`` codes, each of the smallest values under ``VALUES_PER_KEY`` hash functions."""
    least = np.full(len(_SEEDS), 2**32 - 1, np.uint32)
    short = (codes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, np.multiply.outer(_SEEDS, short[at : at + 512]).min(axis=1), out=least)
    values = least.reshape(KEYS, VALUES_PER_KEY).astype(np.uint64)
    return mix((values * _KEY_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = [shingle_set(data.lower(), WIDTH) for data in text_bytes(part["text"])]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                list_array([_min_hash_keys(s) if len(s) else s for s in sets]),
            ], ["doc_id", "n_shingles", "set_code", "keys"])


class _Forest:
    """Which documents of a neighbourhood hang together so far."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: int, b: int) -> None:
        self.root[self.root == self.root[a]] = self.root[b]


def link_sets(sets: list[np.ndarray], percent: int = 75) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets which are similar directly or through others.

    Every pair with ``100 * |A & B| >= percent * |A | B|`` ends up connected;
    a pair that other links connect already isn't listed again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    codes = np.concatenate([sets[i] for i in order])
    owners = np.repeat(np.arange(len(order)), sizes)
    by_code = np.argsort(codes, kind="stable")
    owners = owners[by_code]
    heads = np.flatnonzero(np.r_[True, np.diff(codes[by_code]) != 0])
    lengths = np.diff(np.r_[heads, len(codes)])
    list_of = np.empty(len(codes), np.int64)
    list_of[by_code] = np.repeat(np.arange(len(heads)), lengths)
    forest, links, at = _Forest(len(order)), [], 0
    for i, size in enumerate(sizes):
        lists = list_of[at : at + size]
        at += size
        lists = lists[lengths[lists] > 1]
        needed = -(-percent * int(size) // 100)
        if len(lists) < needed:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        n_long = min(needed - 1, int(needed / (0.0085 * np.log2(lengths[lists[-1]]) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = np.concatenate([owners[heads[k] : heads[k] + lengths[k]] for k in short])
        found, hits = np.unique(merged[merged < i], return_counts=True)
        keep = (hits >= needed - n_long) & (100 * sizes[found] >= percent * size)
        found, hits = found[keep], hits[keep]
        nearest = np.argsort(-hits, kind="stable")
        found, hits = found[nearest], hits[nearest]
        step = 16
        while len(found):
            some, overlap = found[:step], hits[:step].copy()
            for k in long:
                postings = owners[heads[k] : heads[k] + lengths[k]]
                place = np.searchsorted(postings, some)
                overlap += postings[np.minimum(place, len(postings) - 1)] == some
            linked = some[100 * overlap >= percent * (size + sizes[some] - overlap)]
            for j in linked:
                if forest.root[i] != forest.root[j]:
                    forest.join(i, j)
                    links.append((order[i], order[j]))
            found, hits = found[step:], hits[step:]
            apart = forest.root[found] != forest.root[i]
            found, hits, step = found[apart], hits[apart], step * 2
    return links


def _link_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by task; a task's sets are held until its last row."""
    task, ids, sets = None, [], []

    def links() -> pd.DataFrame:
        found = link_sets(sets) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([
            pa.array([ids[i] for i, _ in found], pa.int64()), pa.array([ids[j] for _, j in found], pa.int64())], ["a", "b"])

    for batch in batches:
        for key, doc, data in zip(batch["task"].to_pylist(), batch["doc_id"].to_pylist(), text_bytes(batch["text"])):
            if key != task:
                if len(ids) > 1:
                    yield links()
                task, ids, sets = key, [], []
            ids.append(doc)
            sets.append(shingle_set(data.lower(), WIDTH))
    if len(ids) > 1:
        yield links()


def jaccard_components(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Columns ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored.  ``component_id`` is the smallest doc_id that links reach.  A null
    or empty text has no shingles and is linked with nothing.  Rows that share
    a doc_id count as versions of one document and share its component.  A row
    without doc_id takes no part in links: its component is null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_code long, keys array<long>").checkpoint()
    sets = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_code", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.min("keys").alias("keys"))

    keyed = sets.select("first", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("first").alias("least"), F.max("first").alias("most")).filter("least < most")
    near = connected_components(keyed.join(shared, "key").filter("first > least").select("first", "least"))

    sized = near.join(sets.select(F.col("first").alias("node"), "n_shingles"), "node").checkpoint()
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    tasks = sized.select("node", "component").distinct().join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    links = (
        docs.join(tasks, "doc_id")
        .select("doc_id", "text", F.concat_ws("/", "component", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
        .repartition("task").sortWithinPartitions("task").mapInArrow(_link_tasks, "a long, b long")
    )
    same = signed.filter("n_shingles > 0").join(sets.select("set_code", "n_shingles", "first"), ["set_code", "n_shingles"])
    joined = connected_components(links.union(same.filter("doc_id > first").select("doc_id", "first")))
    return signed.select("doc_id", "n_shingles").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near duplicates.

    The document with the smallest doc_id of each component stays, as one row; rows without doc_id all stay.
    """
    firsts = jaccard_components(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.union(docs.filter("doc_id is null"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the table ``documents``."""
    return jaccard_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
