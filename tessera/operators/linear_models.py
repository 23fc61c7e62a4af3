"""Linear classifiers on numbers and categories, of which one may have a value per few rows.

A usual solver keeps one weight per category value and sends as many numbers to the driver in
every step.  Here the weights of the category with the most values, the own weights, stay in the tasks.  A row has one
such value at most, so once all other weights (the shared ones) are given, each own weight depends on the rows of its
value alone.  Rows of one value lie in one partition.  A pass finds their best own weights, and adds up the slope and the
curvature that are left for the shared weights; Newton's method on these leads to the optimum over all weights.

The models of all penalties and left-out folds are fitted together.  A pass gives Spark's driver a few numbers per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.trees import TEST_FOLD

MOST_PASSES = 60
ROWS_PER_PARTITION = 10_000
#: Values with more than one in so many rows get a shared weight, so that their rows needn't meet in one partition.
COMMON_SHARE = 200
#: Margin and width of losses width * log(1 + exp((margin - y f(x)) / width)); each fit starts from the optimum of the one before.
LOGISTIC = [(0.0, 1.0)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class LinearModels:
    """One model per penalty C and left-out fold; ``shared`` holds a row of weights for each, the intercept last.

    ``setting`` is the place of each model's penalty in the list that was asked for.
    """

    setting: np.ndarray
    penalties: np.ndarray
    left_out: np.ndarray
    places: np.ndarray
    shared: np.ndarray
    loss: tuple[float, float] = LOGISTIC[0]


class _Part:
    """The rows of one partition, sorted by their own value; those without one come first."""

    def __init__(self, batches: Iterator[pa.RecordBatch], places: np.ndarray):
        table = pa.Table.from_batches(batches).combine_chunks()
        table = table.take(pa.array(np.argsort(table["own"].to_numpy(), kind="stable")))

        def matrix(name):
            return table[name].combine_chunks().flatten().to_numpy().astype(float).reshape(len(table), -1)
        categories, weights = matrix("categories"), matrix("weights")
        shared = sum((categories[:, c, None] == places) * weights[:, c, None] for c in range(categories.shape[1]))
        self.x = np.hstack([matrix("vec"), shared, np.ones((len(table), 1))])
        self.sign = table["label"].to_numpy()[:, None] * 2.0 - 1
        self.fold, self.id = table["fold"].to_numpy()[:, None], table["id"].to_numpy()
        own = table["own"].to_numpy()
        self.first = int(np.searchsorted(own, 0, side="right"))
        self.own, self.starts, self.value = np.unique(own[self.first:], return_index=True, return_inverse=True)
        self.scale = table["own_weight"].to_numpy()[self.first:][self.starts, None] ** 2

    def add(self, numbers: np.ndarray) -> np.ndarray:
        """Sums per own value."""
        return np.add.reduceat(numbers[self.first:], self.starts, axis=0)

    def effects(self, models: LinearModels, used: np.ndarray, given: np.ndarray) -> np.ndarray:
        """What the best own weights add to the rows of each own value, per model."""
        if not len(self.own):
            return np.zeros((0, given.shape[1]))
        (margin, width), room = models.loss, models.penalties * self.scale
        sign, used, rows = self.sign[self.first:], used[self.first:], given[self.first:]
        up, down = self.add(np.vstack([np.zeros((self.first, used.shape[1])), used * (sign > 0)])), \
            self.add(np.vstack([np.zeros((self.first, used.shape[1])), used * (sign < 0)]))

        def furthest(pull, start):
            # Past this point the penalty outweighs all rows that pull this way.
            tail = margin + start + width * np.log(np.maximum(pull * room / width, 1e-300))
            return np.minimum(pull * room, np.maximum(width, tail))
        high = furthest(up, np.maximum.reduceat(-rows, self.starts, axis=0))
        low = -furthest(down, np.maximum.reduceat(rows, self.starts, axis=0))
        at = np.clip(0.0, low, high)
        for _ in range(200):
            slack = _sigmoid((margin - sign * (rows + at[self.value])) / width) * used
            slope = at / room - np.add.reduceat(sign * slack, self.starts, axis=0)
            bend = 1 / room + np.add.reduceat(slack * (1 - slack), self.starts, axis=0) / width
            high, low = np.where(slope > 0, at, high), np.where(slope < 0, at, low)
            to = at - slope / bend
            to = np.where((to > high) | (to < low), (high + low) / 2, to)
            moved, at = np.abs(to - at).max(initial=0), to
            if moved < 1e-11:
                break
        return at

    def scores(self, models: LinearModels) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row and model: whether the model learns from the row, and f(x); per own value: its effect."""
        used = (self.fold != models.left_out) & (self.fold != TEST_FOLD)
        given = self.x @ models.shared.T
        effects = self.effects(models, used, given)
        given[self.first:] += effects[self.value]
        return used, given, effects


def _laid_out(rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with the place and weight of their own value (0: none), and the places that get shared weights."""
    n, width = rows.agg(F.count("*"), F.max(F.size("categories"))).first()
    counts = rows.select(F.posexplode("categories").alias("column", "place")).filter("place > 0").groupBy("column", "place").count()
    sizes = {r["column"]: r["values"] for r in counts.groupBy("column").agg(F.count("*").alias("values")).collect()}
    most = max(range(width or 1), key=lambda c: sizes.get(c, 0))
    common = counts.filter((F.col("column") != most) | (F.col("count") > max(ROWS_PER_PARTITION, n // COMMON_SHARE)))
    places = sorted(r["place"] for r in common.select("place").distinct().collect())
    place = F.col("categories")[most]
    has = (place > 0) & ~place.isin(places)
    out = rows.select("id", "vec", "categories", "weights", F.col("label").cast("double").alias("label"), F.col("fold").cast("long").alias("fold"),
                      F.when(has, place).otherwise(0).cast("long").alias("own"), F.when(has, F.col("weights")[most]).otherwise(0.0).alias("own_weight"))
    # Rows without an own value may lie anywhere.
    return out.repartition(max(1, -(-n // ROWS_PER_PARTITION)), "own", F.when(F.col("own") == 0, F.col("id"))), np.array(places, dtype=float)


def fit_linear_models(rows: DataFrame, penalties: list[float], folds: list[int], loss: list[tuple[float, float]]) -> tuple[DataFrame, LinearModels]:
    """One model per penalty C and fold, fitted on the rows of all other folds but ``TEST_FOLD``.

    ``rows`` has ``id``, ``vec``, ``categories`` and ``weights`` (0 for none), ``label`` (0 or 1) and ``fold``.
    Minimises |w|²/(2C) + Σ loss; the intercept is not penalised.  If only one label is there to learn from, the intercept
    is infinite.  Returns the rows as laid out and cached for the models, and the models.
    """
    rows, places = _laid_out(rows)
    rows = rows.cache()
    found = rows.filter(F.col("fold") != TEST_FOLD).groupBy("fold", "label").count().collect()
    settings = [(i, fold) for i in range(len(penalties)) for fold in folds if any(r["fold"] != fold for r in found)]
    width = (rows.select(F.size("vec")).first() or [0])[0] + len(places) + 1
    setting, left_out = np.array(settings, dtype=int).reshape(-1, 2).T
    models = LinearModels(setting, np.array(penalties, dtype=float)[setting], left_out, places, np.zeros((len(settings), width)))
    waiting = set()
    for m, (_, fold) in enumerate(settings):
        labels = {r["label"] for r in found if r["fold"] != fold}
        if len(labels) == 1:
            models.shared[m, -1] = np.inf if labels == {1.0} else -np.inf
        else:
            waiting.add(m)
    for models.loss in loss:
        _descend(rows, models, sorted(waiting))
    return rows, models


def _descend(rows: DataFrame, models: LinearModels, waiting: list[int]) -> None:
    """Newton's method for the shared weights of the ``waiting`` models; a step that makes one worse is halved."""
    best: dict[int, tuple[float, np.ndarray]] = {}
    for _ in range(MOST_PASSES):
        if not waiting:
            break
        now = _some(models, waiting)
        solved = rows.filter(F.col("fold") != TEST_FOLD).mapInArrow(_slopes(now), "model long, sums binary") \
            .groupBy("model").applyInPandas(_newton(now), "model long, value double, gain double, step array<double>").collect()
        moved = []
        for row in solved:
            m = waiting[row["model"]]
            at = models.shared[m].copy()
            if m in best and not row["value"] <= best[m][0] + 1e-9 * abs(best[m][0]):
                models.shared[m] = (best[m][1] + at) / 2
                moved.append(m)
                continue
            best[m] = (row["value"], at)
            models.shared[m] = at - np.array(row["step"])
            if row["gain"] > 1e-9 * max(1.0, row["value"]):
                moved.append(m)
        waiting = sorted(moved)


def _some(models: LinearModels, chosen: list[int]) -> LinearModels:
    return LinearModels(models.setting[chosen], models.penalties[chosen], models.left_out[chosen], models.places, models.shared[chosen], models.loss)


def _slopes(models: LinearModels):
    """Per model, the loss of a partition's rows with its slope and curvature for the shared weights."""
    margin, width = models.loss

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        part = _Part(batches, models.places)
        used, score, effects = part.scores(models)
        short = (margin - part.sign * score) / width
        slack = _sigmoid(short) * used
        loss = (width * np.logaddexp(0, short) * used).sum(0)
        slope, bend = part.x.T @ (-part.sign * slack), slack * (1 - slack) / width
        if len(part.own):
            room = models.penalties * part.scale
            loss += (effects**2 / (2 * room)).sum(0)
            own_bend = 1 / room + part.add(bend)
        sums = []
        for m in range(len(models.penalties)):
            bent = part.x * bend[:, m, None]
            curve = part.x.T @ bent
            if len(part.own):
                shift = part.add(bent)
                curve -= shift.T @ (shift / own_bend[:, m, None])
            sums.append(np.concatenate([[loss[m]], slope[:, m], curve.ravel()]).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int64()), pa.array(sums, pa.binary())], ["model", "sums"])

    return run


def _newton(models: LinearModels):
    """Adds up the partitions of a model and solves for its next step."""

    def run(parts: pd.DataFrame) -> pd.DataFrame:
        m, total = int(parts["model"].iloc[0]), sum(np.frombuffer(part) for part in parts["sums"])
        at = models.shared[m]
        penalty = np.full(len(at), 1 / models.penalties[m])
        penalty[-1] = 0
        slope, curve = total[1:len(at) + 1] + penalty * at, total[len(at) + 1:].reshape(len(at), -1) + np.diag(penalty)
        # The intercept alone may have no curvature where no row is near its margin.
        curve[-1, -1] += 1e-9 * max(1.0, curve[-1, -1])
        step = np.linalg.solve(curve, slope)
        return pd.DataFrame({"model": [m], "value": [total[0] + (penalty * at**2).sum() / 2], "gain": [float(slope @ step)], "step": [step.tolist()]})

    return run


def left_out_scores(rows: DataFrame, models: LinearModels) -> DataFrame:
    """Rows (penalty, id, fold, label, score) of each model's left-out fold, with the place of the model's penalty.

    A positive score speaks for label 1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        part = _Part(batches, models.places)
        _, score, _ = part.scores(models)
        row, model = np.nonzero(part.fold == models.left_out)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (models.setting[model], part.id[row].astype(np.int64), part.fold[row, 0], part.sign[row, 0] > 0, score[row, model])],
            ["penalty", "id", "fold", "label", "score"])

    return rows.mapInArrow(run, "penalty long, id long, fold long, label boolean, score double")


def category_effects(rows: DataFrame, models: LinearModels) -> DataFrame:
    """Rows (place, effect): the weight that the first model gives to each category value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        part = _Part(batches, models.places)
        _, _, effects = part.scores(models)
        yield pa.RecordBatch.from_arrays([pa.array(part.own), pa.array(effects[:, 0] / np.sqrt(part.scale[:, 0]))], ["place", "effect"])

    shared = models.shared[0, -1 - len(models.places):-1]
    common = rows.sparkSession.createDataFrame([(int(p), float(w)) for p, w in zip(models.places, shared)], "place long, effect double")
    return rows.mapInArrow(run, "place long, effect double").unionByName(common)
