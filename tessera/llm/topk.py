"""Exact top-k search by inner product over norm-sorted vectors.

Components become whole numbers (``floor(256 * x)``), so scores are exact.  Queries
and candidates are dealt to blocks of bounded size, and each pair of blocks is one task.
Inside it, candidates come by descending length.  Both sides are rotated by the
singular vectors of a sample, which puts most of a product into the first few
coordinates; the rest of a product can't exceed the product of the remaining
lengths (Cauchy-Schwarz), so most candidates are ruled out after a partial sum,
and the search ends where even the full lengths can't reach the k-th best score.
Many queries take each step together, so that products are those of whole matrices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
SAMPLE = 4096
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 16_384
HEAD = 16
QUERY_STEP, FIRST_STEP, STEP = 256, 64, 1024
EXACT = 2.0 ** 52  # whole numbers up to here are exact as floats


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (whole numbers) of each usable vector."""
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(number, lambda x: F.floor(x * SCALE)).alias("v"))


def rotation(vectors: DataFrame, sample: int = SAMPLE) -> dict[int, np.ndarray]:
    """Right singular vectors, strongest first, of a bounded seeded sample, by number of components."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["v"]
    turns = {}
    for n in {len(v) for v in rows if len(v)}:
        some = np.stack([v for v in rows if len(v) == n]).astype(float)
        turns[n] = np.linalg.eigh(some.T @ some)[1][:, ::-1]
    return turns


def best_per_query(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best entries of each query, in order; equal scores go by id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[order][kept], scores[order][kept]


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, turn: np.ndarray | None) -> pd.DataFrame:
    """The ``k`` best candidates of each query; a query never finds its own id."""
    q, c = np.stack(queries["v"]).astype(np.int64), np.stack(candidates["v"]).astype(np.int64)
    q_ids, c_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    turn = np.eye(q.shape[1]) if turn is None else turn
    lengths = np.linalg.norm(c.astype(float), axis=1)
    order = np.lexsort((c_ids, -lengths))
    c, c_ids, lengths = c[order], c_ids[order], lengths[order]
    q_length = np.linalg.norm(q.astype(float), axis=1)
    if q_length.max() * lengths[0] < EXACT:  # no sum can grow beyond this product, and float matrices multiply faster
        q, c = q.astype(float), c.astype(float)
    q_turned, c_turned = q @ turn, c @ turn
    q_rest, c_rest = np.linalg.norm(q_turned[:, HEAD:], axis=1), np.linalg.norm(c_turned[:, HEAD:], axis=1)
    q_head, c_head = q_turned[:, :HEAD], c_turned[:, :HEAD].copy()
    del c_turned
    found = []
    for first in range(0, len(q), QUERY_STEP):
        # Rows of ``best`` are queries by position; ``least`` is a query's k-th best score so far.
        best = (np.empty(0, np.int64), np.empty(0, c_ids.dtype), np.empty(0, np.int64))
        least = np.full(len(q[first:first + QUERY_STEP]), -np.inf)
        at, step = 0, FIRST_STEP
        while at < len(c):
            longest = q_length[first:first + QUERY_STEP] * lengths[at]
            slack = 1e-9 * longest + 1e-6  # of the rotated sums, which are rounded
            waiting = np.flatnonzero(longest + slack >= least)
            if not len(waiting):
                break
            some, rows = slice(at, at + step), first + waiting
            limit = least[waiting, None]
            bound = q_head[rows] @ c_head[some].T + np.outer(q_rest[rows], c_rest[some]) + slack[waiting, None]
            near = (bound >= limit) & (c_ids[some] != q_ids[rows, None])
            wanted = np.flatnonzero(near.any(axis=0))
            scores = q[rows] @ c[at + wanted].T
            i, j = np.nonzero(near[:, wanted] & (scores >= limit))
            new = (rows[i], c_ids[at + wanted[j]], scores[i, j].astype(np.int64))
            best = best_per_query(*(np.concatenate(both) for both in zip(best, new)), k)
            last = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1)
            least[best[0][last] - first] = best[2][last]
            at, step = at + step, min(2 * step, STEP)
        found.append(pd.DataFrame({"query_id": q_ids[best[0]], "vec_id": best[1], "score": best[2]}, dtype="int64"))
    return pd.concat(found, ignore_index=True)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, hold
    null or non-finite components, or lack an id take no part; a query is only compared
    with vectors of as many components.  Ties go to the smaller vec_id.
    Exactly repeated rows count once.
    """
    sized = whole_vectors(vectors).withColumn("n", F.size("v"))
    # Repeated rows count here as well: they only make blocks smaller.
    counts = sized.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, packs = counts[0] // candidate_block + 1, counts[1] // QUERY_BLOCK + 1
    place = F.xxhash64("vec_id")
    # One to two samples' worth of rows, so that only these are compared with each other.
    few = vectors.filter(F.pmod(place, F.lit(max(1, counts[0] // SAMPLE))) == 0)
    turns = rotation(whole_vectors(few).distinct())
    sized = sized.distinct()
    candidates = sized.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    queries = sized.filter(is_query).withColumn("pack", F.pmod(place, F.lit(packs)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right) or not key[2]:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        return search_block(left, right, k, turns.get(int(key[2])))

    keys = ["block", "pack", "n"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners of every 50th vector of the table ``embeddings``."""
    return top_k(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
