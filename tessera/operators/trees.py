"""Grow many decision trees over the same rows together, level by level.

A search over tree settings fits the same rows again and again.  Here all trees grow at
once: one pass over the rows per level counts, for every open node of every tree, the rows
and positives of each bin of each feature.  Spark adds the counts up and picks each node's best split, so
the passes are as many as the levels, however many trees there are.

Deep nodes are many and hold few rows each.  From a chosen size down, a node's rows are therefore sent to one
task, which grows the rest of the branch, scores it and gives back the scores alone.

Two settings need no trees of their own.  A tree of less depth is the top of the deepest one, and a
larger least size for splitting ends some of its branches earlier; both are scored on the same tree.

A feature is ordered (split at a bin) or a category (one bin against all others).  The caller keeps the
upper part of the trees, a few numbers per node.  Random choices depend on a node's way from
the root, so they are the same wherever a branch grows.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_AT_ONCE = 4096
#: Branches are finished in up to so many tasks.
FINISHING_TASKS = 1000
#: Rows of this fold test the trees that leave no other fold out; no tree grows on them.
TEST_FOLD = 0


@dataclass(frozen=True)
class TreePlan:
    """Settings that shape a tree: ``criterion`` gini or entropy, ``splitter`` best or random (one random
    border per feature), ``features`` tried per node (None: all), and ``least_leaf`` rows per leaf."""

    criterion: str = "gini"
    splitter: str = "best"
    features: int | None = None
    least_leaf: int = 1


@dataclass
class Forest:
    """Nodes of all trees in flat arrays; the first nodes are the roots, one per plan and left-out fold."""

    plans: list[TreePlan]
    folds: list[int]
    ordered: int
    feature: np.ndarray = field(init=False)

    def __post_init__(self):
        roots = len(self.plans) * len(self.folds)
        self.feature, self.bin, self.left = (np.full(roots, -1, np.int64) for _ in range(3))
        self.rows, self.positives = np.zeros(roots, np.int64), np.zeros(roots, np.int64)
        self.tree = np.arange(roots)
        self.left_out = np.tile(self.folds, len(self.plans))
        self.depth, self.key = np.zeros(roots, np.int64), _mixed(np.arange(roots)).astype(np.int64)
        # Nodes from here on were made last and may still be split.
        self.opened = 0

    def step(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The children that rows (by row of ``bins``) reach from ``nodes`` (rows x trees); leaves stay."""
        feature = self.feature[nodes]
        value = np.take_along_axis(bins, np.maximum(feature, 0), axis=1)
        goes_left = np.where(feature < self.ordered, value <= self.bin[nodes], value == self.bin[nodes])
        return np.where(feature < 0, nodes, self.left[nodes] + ~goes_left)

    def roots(self, rows: int) -> np.ndarray:
        return np.tile(np.arange(len(self.left_out)), (rows, 1))

    def grow(self, splits: dict[str, np.ndarray]) -> None:
        """Split nodes; each gets two children at the end of the arrays, the left one first."""
        node, first = splits["node"], len(self.feature)
        self.opened = first
        self.rows[node], self.positives[node] = splits["rows"], splits["positives"]
        cut = np.flatnonzero(splits["feature"] >= 0)
        node = node[cut]
        self.feature[node], self.bin[node] = splits["feature"][cut], splits["bin"][cut]
        self.left[node] = first + 2 * np.arange(len(node))
        new = np.full(2 * len(node), -1, np.int64)
        self.feature, self.bin, self.left = (np.append(x, new) for x in (self.feature, self.bin, self.left))
        self.tree = np.append(self.tree, np.repeat(self.tree[node], 2))
        self.depth = np.append(self.depth, np.repeat(self.depth[node] + 1, 2))
        self.key = np.append(self.key, _mixed(np.repeat(self.key[node], 2), np.tile([1, 2], len(node))).astype(np.int64))
        for name in ("rows", "positives"):
            left = splits[f"left_{name}"][cut]
            both = np.stack([left, splits[name][cut] - left], axis=1).ravel()
            setattr(self, name, np.append(getattr(self, name), both))

    def mixed(self) -> np.ndarray:
        """Which nodes have rows of both classes; the others stay leaves."""
        return (self.positives > 0) & (self.positives < self.rows)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            bins = part["bins"].flatten().to_numpy().reshape(len(part), -1)
            yield bins.astype(np.int64), part["label"].to_numpy(), part["fold"].to_numpy()


def _histograms(rows: DataFrame, forest: Forest, level: int, seed: int, open_nodes: np.ndarray) -> DataFrame:
    """Rows and positives per open node, feature and bin, with the bin's random number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, label, fold in _chunks(batches):
            nodes = forest.roots(len(bins))
            for _ in range(level):
                nodes = forest.step(nodes, bins)
            row, tree = np.nonzero(open_nodes[nodes] & (fold[:, None] != forest.left_out) & (fold[:, None] != TEST_FOLD))
            node = nodes[row, tree]
            for feature in range(bins.shape[1]):
                tried = _tried(forest, node, feature, bins.shape[1], seed)
                keys = node[tried] << 32 | bins[row[tried], feature]
                found, place = np.unique(keys, return_inverse=True)
                counts = np.bincount(place, minlength=len(found)), np.bincount(place, label[row[tried]], len(found))
                own, bin_ = found >> 32, found & 0xFFFFFFFF
                draw = _mixed(forest.key[own], feature, bin_, seed)
                columns = [forest.tree[own] // len(forest.folds), own, np.full(len(found), feature), bin_, draw, *counts]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["plan", "node", "feature", "bin", "draw", "n", "p"])

    counted = rows.select("bins", "label", "fold").mapInArrow(count, "plan long, node long, feature long, bin long, draw long, n long, p long")
    return counted.groupBy("plan", "node", "feature", "bin", "draw").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))


def _mixed(*numbers) -> np.ndarray:
    """Repeatable random numbers below 2**32 from whole numbers."""
    total = np.zeros(1, np.uint64)
    for number in numbers:
        total = (total ^ np.atleast_1d(number).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total = total ^ (total >> np.uint64(29))
    return total >> np.uint64(32)


def _tried(forest: Forest, node: np.ndarray, feature: int, n_features: int, seed: int) -> np.ndarray:
    """Which rows' nodes try the feature: it must have one of the node's smallest random numbers."""
    limits = np.array([p.features or n_features for p in forest.plans])[forest.tree[node] // len(forest.folds)]
    if (limits >= n_features).all():
        return np.ones(len(node), bool)
    key = forest.key[node]
    own = _mixed(key, feature, seed)
    return sum((_mixed(key, other, seed) < own).astype(int) for other in range(n_features) if other != feature) < limits


def _best_splits(histograms: DataFrame, forest: Forest) -> dict[str, np.ndarray]:
    """The split of each open node with the greatest gain; of equal ones, that of the first feature and bin."""
    node = Window.partitionBy("node", "feature")
    up_to = node.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    ordered = F.col("feature") < forest.ordered
    plans = histograms.sparkSession.createDataFrame(
        [(i, p.criterion == "gini", p.splitter == "random", p.least_leaf) for i, p in enumerate(forest.plans)],
        "plan long, gini boolean, random boolean, least long")

    def impurity(n, p):
        share = p / n
        entropy = -sum(F.when(s > 0, s * F.log2(s)).otherwise(0.0) for s in (share, 1 - share))
        return n * F.when(F.col("gini"), 2 * share * (1 - share)).otherwise(entropy)

    cuts = histograms.withColumns({
        "rows": F.sum("n").over(node), "positives": F.sum("p").over(node),
        "ln": F.when(ordered, F.sum("n").over(up_to)).otherwise(F.col("n")),
        "lp": F.when(ordered, F.sum("p").over(up_to)).otherwise(F.col("p"))})
    cuts = cuts.join(F.broadcast(plans), "plan")
    rn, rp = F.col("rows") - F.col("ln"), F.col("positives") - F.col("lp")
    fits = (F.least("ln", rn) >= F.col("least")) & (rn > 0)
    gain = F.round(impurity(F.col("rows"), F.col("positives")) - impurity(F.col("ln"), F.col("lp")) - impurity(F.greatest(rn, F.lit(1)), rp), 9)
    drawn = F.row_number().over(node.orderBy(~F.col("fits"), "draw", "bin"))
    cuts = cuts.withColumn("fits", fits).withColumn("drawn", F.when(F.col("random"), drawn).otherwise(1)).withColumn(
        "gain", F.when(F.col("fits") & (F.col("drawn") == 1), gain))
    best = F.max(F.when(F.col("gain") >= 0, F.struct("gain", -F.col("feature"), -F.col("bin"), "ln", "lp"))).alias("best")
    found = cuts.groupBy("node").agg(F.max("rows").alias("rows"), F.max("positives").alias("positives"), best).select(
        "node", "rows", "positives", F.coalesce(-F.col("best.col2"), F.lit(-1)).alias("feature"), F.coalesce(-F.col("best.col3"), F.lit(-1)).alias("bin"),
        F.coalesce("best.ln", F.lit(0)).alias("left_rows"), F.coalesce("best.lp", F.lit(0)).alias("left_positives")).toArrow()
    return {c: found[c].to_numpy() for c in found.column_names}


def _impurity(n: np.ndarray, positives: np.ndarray, criterion: str) -> np.ndarray:
    share = positives / np.maximum(n, 1)
    if criterion == "gini":
        return n * (2 * share * (1 - share))
    return n * -sum(s * np.log2(np.where(s > 0, s, 1)) for s in (share, 1 - share))


def _node_histograms(node: np.ndarray, bins: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
    """Node, bin, rows and positives of every node and bin that has rows, in this order."""
    width = int(bins.max()) + 1
    if (int(node.max()) + 1) * width <= 4 * len(node):
        keys = node * width + bins
        counts = np.bincount(keys)
        found = np.flatnonzero(counts)
        return found // width, found % width, counts[found], np.bincount(keys[label == 1], minlength=len(counts))[found]
    # Most bins of a category with many values are empty.
    keys = np.sort(node << 33 | bins << 1 | label)
    start = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
    return keys[start] >> 33, keys[start] >> 1 & 0xFFFFFFFF, np.diff(start, append=len(keys)), np.add.reduceat(keys & 1, start)


def _splits_here(forest: Forest, nodes: np.ndarray, bins: np.ndarray, label: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """As :func:`_best_splits`, for a forest of one tree whose training rows, now at ``nodes``, are all here."""
    plan, first_node = forest.plans[0], forest.opened
    rows, positives = forest.rows[first_node:], forest.positives[first_node:]
    inside = np.flatnonzero((nodes >= first_node) & forest.mixed()[nodes])
    node = nodes[inside] - first_node
    whole = _impurity(rows, positives, plan.criterion)
    best = {"gain": np.full(len(rows), -1.0)} | {c: np.full(len(rows), -1) for c in ("feature", "bin", "left_rows", "left_positives")}
    for feature in range(bins.shape[1]):
        tried = _tried(forest, np.arange(len(rows)) + first_node, feature, bins.shape[1], seed)
        at, near = (inside, node) if tried.all() else (inside[tried[node]], node[tried[node]])
        if not len(at):
            continue
        own, bin_, left, left_p = _node_histograms(near, bins[:, feature][at], label[at])
        first = np.flatnonzero(np.diff(own, prepend=-1))
        sizes = np.diff(first, append=len(own))
        if feature < forest.ordered:
            left, left_p = (np.cumsum(x) - np.repeat((np.cumsum(x) - x)[first], sizes) for x in (left, left_p))
        right = rows[own] - left
        fits = (np.minimum(left, right) >= plan.least_leaf) & (right > 0)
        if plan.splitter == "random":
            draw = np.where(fits, _mixed(forest.key[own + first_node], feature, bin_, seed).astype(np.int64), 1 << 32)
            smallest = np.flatnonzero(draw == np.repeat(np.minimum.reduceat(draw, first), sizes))
            drawn = np.zeros(len(own), bool)
            drawn[smallest[np.diff(own[smallest], prepend=-1) > 0]] = True
            fits &= drawn
        gain = whole[own] - _impurity(left, left_p, plan.criterion) - _impurity(right, positives[own] - left_p, plan.criterion)
        gain = np.where(fits, np.round(gain, 9), -1)
        top = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, first), sizes))
        top = top[np.diff(own[top], prepend=-1) > 0]
        top = top[(gain[top] >= 0) & (gain[top] > best["gain"][own[top]])]
        for name, found in (("gain", gain), ("feature", np.full(len(own), feature)), ("bin", bin_), ("left_rows", left), ("left_positives", left_p)):
            best[name][own[top]] = found[top]
    return best | {"node": np.arange(len(rows)) + first_node, "rows": rows, "positives": positives}


def grow_forest(rows: DataFrame, plans: list[TreePlan], folds: list[int], ordered: int, depth: int, seed: int = 0,
                finish_below: int = 0) -> Forest:
    """One tree per plan and fold, grown on the rows of all other folds.

    ``rows`` has ``bins`` (array of int, 0 or more; the first ``ordered`` features are ordered), ``label`` (0 or 1)
    and ``fold``.  Trees that leave out ``TEST_FOLD`` grow on all folds.  Nodes of fewer than ``finish_below`` rows
    aren't split; :func:`score_forest` finishes them when it is given the same number.
    """
    forest = Forest(plans, folds, ordered)
    known = {r["fold"]: (r["n"], r["p"]) for r in rows.filter(F.col("fold") != TEST_FOLD).groupBy("fold").agg(
        F.count("*").alias("n"), F.sum("label").cast("long").alias("p")).collect()}
    for i, left_out in enumerate(forest.left_out):
        forest.rows[i], forest.positives[i] = np.sum([c for fold, c in known.items() if fold != left_out] or [(0, 0)], axis=0)
    for level in range(depth):
        open_nodes = forest.mixed() & (forest.rows >= finish_below) & (np.arange(len(forest.feature)) >= forest.opened)
        if not open_nodes.any():
            break
        forest.grow(_best_splits(_histograms(rows, forest, level, seed, open_nodes), forest))
    return forest


def _right(forest: Forest, bins: np.ndarray, label: np.ndarray, fold: np.ndarray, depths: list[int], least_splits: list[int],
           waiting: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Tree, depth, least size for splitting, rows and right predictions, without rows that ended higher up in ``waiting`` nodes."""
    own = fold[:, None] == forest.left_out
    ends = {least: forest.roots(len(bins)) for least in least_splits}
    for level in range(forest.depth[0], max(depths) + 1):
        for least, node in ends.items() if level in depths else ():
            counted = own & ~(waiting[node] & (forest.depth[node] < level))
            right = counted & ((2 * forest.positives[node] > forest.rows[node]) == (label[:, None] == 1))
            yield from ((t, level, least, n, r) for t, (n, r) in enumerate(zip(counted.sum(0).tolist(), right.sum(0).tolist())) if n)
        ends = {least: np.where(forest.rows[node] >= least, forest.step(node, bins), node) for least, node in ends.items()}


def score_forest(rows: DataFrame, forest: Forest, depths: list[int], least_splits: list[int], seed: int = 0,
                 finish_below: int = 0) -> DataFrame:
    """Rows and right predictions per ``plan``, ``fold``, ``depth`` and ``least_split``, over the rows of the tree's own fold.

    ``seed`` and ``finish_below`` are those that the forest was grown with; the latter is 0 or greater than all of ``least_splits``.
    """
    n_folds = len(forest.folds)
    waiting = forest.mixed() & (forest.feature < 0) & (forest.rows < finish_below) & (forest.depth < max(depths))
    names = ["plan", "fold", "depth", "least_split", "n", "r"]
    schema = ", ".join(f"{name} long" for name in names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, label, fold in _chunks(batches):
            out = [(t // n_folds, forest.folds[t % n_folds], *found) for t, *found in _right(forest, bins, label, fold, depths, least_splits, waiting)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 6, names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, label, fold in _chunks(batches):
            nodes = forest.roots(len(bins))
            for _ in range(forest.depth.max()):
                nodes = forest.step(nodes, bins)
            columns = [c.astype(np.min_scalar_type(c.max())) for c in (*bins.T, label)]
            for tree, left_out in enumerate(forest.left_out):
                useful = waiting[nodes[:, tree]] & ((fold != TEST_FOLD) | (left_out == TEST_FOLD))
                for node in np.unique(nodes[useful, tree]):
                    part = np.flatnonzero(useful & (nodes[:, tree] == node))
                    packed = pickle.dumps([c[part] for c in columns] + [fold[part] == left_out])
                    yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([packed], pa.binary())], ["node", "packed"])

    def finish(parts: pd.DataFrame) -> pd.DataFrame:
        root = int(parts["node"].iloc[0])
        *bins, label, own = (np.concatenate(c) for c in zip(*map(pickle.loads, parts["packed"])))
        bins, label = np.stack(bins, axis=1).astype(np.int64), label.astype(np.int64)
        plan, fold = int(forest.tree[root]) // n_folds, int(forest.left_out[forest.tree[root]])
        branch = Forest([forest.plans[plan]], [fold], forest.ordered)
        for name in ("rows", "positives", "depth", "key"):
            getattr(branch, name)[0] = getattr(forest, name)[root]
        nodes, answers = np.zeros((int((~own).sum()), 1), np.int64), label[~own]
        train = np.asfortranarray(bins[~own])  # read feature by feature
        for _ in range(branch.depth[0], max(depths)):
            branch.grow(_splits_here(branch, nodes[:, 0], train, answers, seed))
            if len(branch.feature) == branch.opened:
                break
            nodes = branch.step(nodes, train)
        below = [d for d in depths if d > branch.depth[0]]
        found = _right(branch, bins[own], label[own], np.full(int(own.sum()), fold), below, least_splits, np.zeros(len(branch.feature), bool))
        return pd.DataFrame([(plan, fold, *counts) for _, *counts in found], columns=names)

    needed = rows.select("bins", "label", "fold")
    scored = needed.mapInArrow(score, schema)
    if waiting.any():
        # Set by hand, as few bytes cause much work here.
        sent = needed.mapInArrow(send, "node long, packed binary").repartition(min(int(waiting.sum()), FINISHING_TASKS), "node")
        scored = scored.unionByName(sent.groupBy("node").applyInPandas(finish, schema))
    return scored.groupBy("plan", "fold", "depth", "least_split").agg(F.sum("n").alias("rows"), F.sum("r").alias("right"))


def tree_plans(criteria: list[str], splitters: list[str], features: list[int | None], leaves: list[int]) -> list[TreePlan]:
    """All combinations of settings."""
    return [TreePlan(*p) for p in itertools.product(criteria, splitters, features, leaves)]
