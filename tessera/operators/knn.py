"""Exact k-nearest-neighbour search that skips references that are too far away.

References are sorted so that like rows lie together, heaviest category first, and cut into blocks.  The
range of a block's numbers and categories gives the least distance that any of its rows can have from a query.  Each
query first meets the blocks that look nearest; its ``k``-th distance there is a bound, and
of all other blocks it meets only those whose least distance is within it.  So no neighbour is lost, and the number of
compared rows depends on how crowded a query's surroundings are, not on the size of the table.

Queries and the references of a block meet in a ``cogroup``; a block that many queries meet is copied to several tasks.
Numpy compares them in slices and keeps only each query's ``k`` best, so memory per task is bounded.

Ties in distance go to the smaller reference id.  Distances are Minkowski
with power ``p``: over the numbers in ``vec`` and, if both sides have them, over
categories.  A category stands for one indicator column per value, of which a
row has its own value only; two rows with different values differ by the weights
of both, so the indicator columns are never built.  A ``group`` column pairs queries
only with references of the same group value or, for cross-validation over folds, of any other value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordering import ranked
from tessera.session import ensure_checkpoint_dir

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("group", T.LongType()), T.StructField("qid", T.LongType()),
    T.StructField("rid", T.LongType()), T.StructField("label", T.IntegerType()),
    T.StructField("dist", T.DoubleType()),
])
# Blocks that a query meets before its bound is known; two, as the last block may be nearly empty.
FIRST_BLOCKS = 2
# Queries that meet a block in one task.
QUERIES_PER_TASK = 8192


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _local_top_k(k: int, p: float, apart: bool, slice_rows: int = 64):
    def run(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({c: [] for c in CANDIDATE_SCHEMA.names})]
        if q.empty or r.empty:
            return out[0]
        r = r.sort_values("rid")
        rid, label, group = (r[c].to_numpy() for c in ("rid", "label", "group"))
        numbers, categories, weights = _matrix(r["vec"]), _matrix(r["categories"]), _matrix(r["weights"]) ** p
        take = min(k, len(r))
        for start in range(0, len(q), slice_rows):
            part = q.iloc[start:start + slice_rows]
            score = (np.abs(_matrix(part["vec"])[:, None, :] - numbers) ** p).sum(axis=2)
            differ = _matrix(part["categories"])[:, None, :] != categories
            score += (differ * ((_matrix(part["weights"]) ** p)[:, None, :] + weights)).sum(axis=2)
            score[(part["group"].to_numpy()[:, None] == group) == apart] = np.inf
            # All that are as near as the k-th; of equals, the first ids are kept.
            row, at = np.nonzero((score <= np.partition(score, take - 1, axis=1)[:, take - 1:take]) & np.isfinite(score))
            order = np.lexsort((at, score[row, at], row))
            row, at = row[order], at[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, at = row[kept], at[kept]
            out.append(pd.DataFrame({
                "group": part["group"].to_numpy()[row], "qid": part["qid"].to_numpy()[row],
                "rid": rid[at], "label": label[at], "dist": score[row, at] ** (1.0 / p),
            }))
        return pd.concat(out[1:], ignore_index=True)

    return run


def _blocks(references: DataFrame, block_rows: int) -> DataFrame:
    """``references`` with their ``block``: rows of like categories and numbers, heaviest category first."""
    n = references.select(F.size("weights").alias("n")).first()
    columns = range(n["n"] if n else 0)
    means = references.agg(F.count("*"), *[F.avg(F.col("weights")[c]) for c in columns]).first()[1:]
    heaviest = sorted(columns, key=lambda c: -(means[c] or 0))
    order = [F.col(name)[c] for c in heaviest for name in ("weights", "categories")]
    placed = ranked(references, [*order, F.col("vec")[0], F.col("rid"), F.col("group")], rank_col="_place")
    return placed.withColumn("block", F.floor((F.col("_place") - 1) / block_rows)).drop("_place")


def _boxes(blocks: DataFrame) -> dict[str, np.ndarray]:
    """Ranges of each block: ``low`` and ``high`` of groups, numbers, categories and weights, a row per block."""
    sizes = blocks.select(F.size("vec"), F.size("weights")).first() or (0, 0)
    columns = {"group": [F.col("group")], "vec": [F.col("vec")[i] for i in range(sizes[0])],
               **{name: [F.col(name)[i] for i in range(sizes[1])] for name in ("categories", "weights")}}
    rows = blocks.groupBy("block").agg(*[F.array(*[f(c).cast("double") for c in own]).alias(f"{name}_{end}")
                                         for name, own in columns.items() for end, f in (("low", F.min), ("high", F.max))]).collect()
    return {c: np.array([r[c] for r in rows], dtype=float).reshape(len(rows), -1) for c in (rows[0].asDict() if rows else ["block"])}


def _visits(boxes: dict[str, np.ndarray], p: float, apart: bool, slice_rows: int = 1024):
    """The blocks that each query meets: those that look nearest or, once it has a ``bound``, all others within it."""
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), slice_rows):
                part = batch.iloc[start:start + slice_rows]
                group, x, places, weights = (_matrix(part[c]) if c != "group" else part[c].to_numpy()[:, None] for c in ("group", "vec", "categories", "weights"))
                least, likely = np.zeros((2, len(part), len(boxes["block"])))
                for i in range(x.shape[1]):
                    low, high = boxes["vec_low"][:, i], boxes["vec_high"][:, i]
                    least += np.maximum(0, np.maximum(low - x[:, i, None], x[:, i, None] - high)) ** p
                    likely += np.abs(x[:, i, None] - (low + high) / 2) ** p
                for i in range(places.shape[1]):
                    low, high, own = boxes["categories_low"][:, i], boxes["categories_high"][:, i], places[:, i, None]
                    weight, lightest, heaviest = weights[:, i, None], boxes["weights_low"][:, i], boxes["weights_high"][:, i]
                    # Rows of one value have one weight, so a block of other weights lacks the value.
                    lacking = (own < low) | (own > high) | (weight < lightest) | (weight > heaviest)
                    least += lacking * (weight**p + lightest**p)
                    likely += ((own != low) | (own != high)) * (weight**p + heaviest**p)
                low, high = boxes["group_low"][:, 0], boxes["group_high"][:, 0]
                closed = (group == low) & (group == high) if apart else (group < low) | (group > high)
                likely[closed] = np.inf
                first = np.argsort(likely, axis=1, kind="stable")[:, :FIRST_BLOCKS]
                met = np.zeros(likely.shape, bool)
                np.put_along_axis(met, first, True, axis=1)
                if "bound" in part:
                    # A little more than the bound, as sums of floating-point numbers are not exact.
                    met = ~met & (least <= part["bound"].to_numpy()[:, None] ** p * (1 + 1e-9) + 1e-9)
                row, at = np.nonzero(met & ~closed)
                yield part.iloc[row].drop(columns="bound", errors="ignore").assign(block=boxes["block"][at, 0].astype(np.int64))

    return run


def nearest_neighbours(queries: DataFrame, references: DataFrame, k: int, p: float = 2.0,
                       block_rows: int = 512, apart: bool = False) -> DataFrame:
    """Rows (group, qid, rid, label, dist, position) of the ``k`` nearest references per query.

    ``queries`` has columns group, qid, vec; ``references`` has group, rid,
    label, vec.  Both may have ``categories`` (a number per category, 0 for none)
    and ``weights`` (of these values, 0 for none).  A query only meets references
    of the same group or, if ``apart``, of all other groups.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    if "categories" not in queries.columns:
        queries, references = (rows.withColumns({"categories": F.array().cast("array<long>"), "weights": F.array().cast("array<double>")})
                               for rows in (queries, references))
    point = ["vec", "categories", "weights"]
    queries = queries.select("group", "qid", *point)
    blocks = _blocks(references.select("group", "rid", "label", *point), block_rows).checkpoint()
    boxes = _boxes(blocks)

    def parts(n: int) -> int:
        # Set by hand, as few bytes cause much work here.
        return max(1, -(-n // QUERIES_PER_TASK))

    n_queries = queries.count()

    def search(waiting: DataFrame) -> DataFrame:
        visits = waiting.repartition(parts(n_queries)).mapInPandas(_visits(boxes, p, apart), T.StructType([*queries.schema.fields, T.StructField("block", T.LongType())])).checkpoint()
        tasks = F.broadcast(visits.groupBy("block").agg(F.ceil(F.count("*") / QUERIES_PER_TASK).alias("tasks")))
        q = visits.join(tasks, "block").withColumn("task", F.pmod(F.xxhash64("group", "qid"), "tasks")).drop("tasks")
        copies = tasks.select("block", F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1).alias("copies"))
        r = blocks.join(copies, "block").withColumn("task", F.explode("copies")).drop("copies")
        q, r = (rows.repartition(parts(visits.count()), "block", "task") for rows in (q, r))
        return (q.groupBy("block", "task").cogroup(r.groupBy("block", "task"))
                .applyInPandas(_local_top_k(k, p, apart), CANDIDATE_SCHEMA))

    w = Window.partitionBy("group", "qid").orderBy(F.col("dist").asc(), F.col("rid").asc())

    def nearest(candidates: DataFrame) -> DataFrame:
        return candidates.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)

    first = nearest(search(queries)).checkpoint()
    bounds = first.filter(F.col("position") == k).select("group", "qid", F.col("dist").alias("bound"))
    rest = search(queries.join(bounds, ["group", "qid"], "left").fillna(float("inf"), "bound"))
    return nearest(first.drop("position").unionByName(rest))


def vote(neighbours: DataFrame, k: int) -> DataFrame:
    """Majority vote of the first ``k`` neighbours; an exact tie takes the nearest one's label."""
    return votes(neighbours, [k]).drop("k")


def votes(neighbours: DataFrame, sizes: list[int]) -> DataFrame:
    """The :func:`vote` of the first ``k`` neighbours for each ``k`` in ``sizes``."""
    voters = neighbours.withColumn("k", F.explode(F.array(*map(F.lit, sizes)))).filter(F.col("position") <= F.col("k"))
    return (voters.groupBy("group", "qid", "k")
            .agg(F.sum("label").cast("int").alias("votes"),
                 F.min(F.struct("position", "label")).alias("_nearest"))
            .withColumn("prediction",
                        F.when(F.col("votes") * 2 > F.col("k"), 1)
                         .when(F.col("votes") * 2 < F.col("k"), 0)
                         .otherwise(F.col("_nearest.label")).cast("int"))
            .drop("_nearest"))
