"""Joint fitting of trees and kernel machines, and exact dealing, against plain versions."""

from __future__ import annotations

import math
import threading
from collections import Counter

import numpy as np
import pytest

from tessera.operators import trees
from tessera.operators.dealing import seeded_places
from tessera.plans.launches import models

ORDERED = 2


@pytest.fixture(scope="module")
def samples():
    """Two ordered features, one category, a label that depends on them with some noise, and folds 0 to 3."""
    rng = np.random.default_rng(4)
    bins = np.stack([rng.integers(0, 6, 90), rng.integers(0, 4, 90), rng.integers(0, 5, 90)], axis=1)
    label = ((bins[:, 0] > 2) ^ (bins[:, 2] == 3) ^ (rng.random(90) < 0.15)).astype(int)
    return bins, label, rng.integers(0, 4, 90)


@pytest.fixture(scope="module")
def sample_rows(spark, samples):
    rows = [(b.tolist(), int(y), int(f)) for b, y, f in zip(*samples)]
    return spark.createDataFrame(rows, "bins array<int>, label int, fold int").repartition(3).cache()


def impurity(label, criterion):
    share = label.mean() if len(label) else 0.0
    if criterion == "gini":
        return len(label) * 2 * share * (1 - share)
    return -len(label) * sum(s * math.log2(s) for s in (share, 1 - share) if s > 0)


def plain_tree(bins, label, depth, plan):
    """Nested (rows, positives, split, left, right); the split is None in a leaf."""
    best = None
    if depth and 0 < label.sum() < len(label):
        for feature in range(bins.shape[1]):
            for cut in np.unique(bins[:, feature]):
                left = bins[:, feature] <= cut if feature < ORDERED else bins[:, feature] == cut
                if min(left.sum(), (~left).sum()) >= plan.least_leaf:
                    gain = impurity(label, plan.criterion) - impurity(label[left], plan.criterion) - impurity(label[~left], plan.criterion)
                    if best is None or round(gain, 9) > best[0]:
                        best = round(gain, 9), (feature, int(cut)), left
    if best is None:
        return len(label), int(label.sum()), None
    return (len(label), int(label.sum()), best[1],
            *(plain_tree(bins[side], label[side], depth - 1, plan) for side in (best[2], ~best[2])))


def nested(forest, node):
    own = int(forest.rows[node]), int(forest.positives[node])
    if forest.feature[node] < 0:
        return *own, None
    left = forest.left[node]
    return *own, (int(forest.feature[node]), int(forest.bin[node])), nested(forest, left), nested(forest, left + 1)


def test_trees_equal_plain_ones(samples, sample_rows):
    bins, label, fold = samples
    plans = trees.tree_plans(["gini", "entropy"], ["best"], [None], [1, 5])
    forest = trees.grow_forest(sample_rows, plans, [0, 1, 2, 3], ORDERED, 4)
    for i, plan in enumerate(plans):
        for left_out in range(4):
            own = (fold != left_out) & (fold != trees.TEST_FOLD)
            assert nested(forest, 4 * i + left_out) == plain_tree(bins[own], label[own], 4, plan)


def plain_prediction(tree, row, depth, least_split):
    rows, positives, split, *sides = tree
    if split is None or not depth or rows < least_split:
        return int(2 * positives > rows)
    feature, cut = split
    left = row[feature] <= cut if feature < ORDERED else row[feature] == cut
    return plain_prediction(sides[0] if left else sides[1], row, depth - 1, least_split)


def test_scores_of_less_depth_and_larger_nodes(samples, sample_rows):
    bins, label, fold = samples
    forest = trees.grow_forest(sample_rows, [trees.TreePlan()], [0, 2], ORDERED, 5)
    found = {(r.fold, r.depth, r.least_split): (r.rows, r.right) for r in trees.score_forest(sample_rows, forest, [1, 3, 5], [2, 20]).collect()}
    expected = {}
    for place, left_out in enumerate([0, 2]):
        tree = nested(forest, place)
        for depth in (1, 3, 5):
            for least in (2, 20):
                own = np.flatnonzero(fold == left_out)
                expected[left_out, depth, least] = len(own), sum(plain_prediction(tree, bins[i], depth, least) == label[i] for i in own)
    assert found == expected


def test_branches_finished_in_tasks_score_the_same(sample_rows):
    plans = trees.tree_plans(["gini", "entropy"], ["best", "random"], [None, 2], [1, 3])
    found = []
    for finish_below in (0, 25, 1000):
        forest = trees.grow_forest(sample_rows, plans, [0, 1, 2, 3], ORDERED, 6, seed=5, finish_below=finish_below)
        scores = trees.score_forest(sample_rows, forest, [1, 2, 4, 6], [2, 8], seed=5, finish_below=finish_below)
        found.append((len(forest.feature), sorted(map(tuple, scores.collect()))))
    assert found[0][0] > found[1][0] > found[2][0] == len(plans) * 4
    assert found[0][1] == found[1][1] == found[2][1]


def test_random_trees_repeat_and_keep_their_limits(sample_rows):
    plans = trees.tree_plans(["gini"], ["random"], [None, 1], [6])
    first, again = (trees.grow_forest(sample_rows, plans, [0], ORDERED, 6, seed=3) for _ in range(2))
    other = trees.grow_forest(sample_rows, plans, [0], ORDERED, 6, seed=4)
    assert [nested(first, i) for i in (0, 1)] == [nested(again, i) for i in (0, 1)] != [nested(other, i) for i in (0, 1)]
    assert (first.feature >= 0).sum() > 2 and first.rows.min() >= 6


def test_places_are_exact_and_do_not_follow_the_rows(spark):
    rows = [(i, i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, kind int")
    places = {r.id: (r.kind, r.place) for r in seeded_places(df, "id", 1, ("kind",)).collect()}
    for kind in range(3):
        own = [p for k, p in places.values() if k == kind]
        assert sorted(own) == list(range(1, len(own) + 1))
    backwards = spark.createDataFrame(rows[::-1], "id int, kind int").repartition(7)
    assert {r.id: (r.kind, r.place) for r in seeded_places(backwards, "id", 1, ("kind",)).collect()} == places
    assert abs(np.corrcoef([(i, p) for i, (_, p) in places.items()], rowvar=False)[0, 1]) < 0.2


def test_fits_do_not_see_each_others_properties(spark):
    """Each of two calls that run at the same time sets a property, waits for the other and reads its own."""
    both = threading.Barrier(2)

    def call(name):
        spark.sparkContext.setLocalProperty("tessera.test", name)
        both.wait(60)
        return spark.sparkContext.getLocalProperty("tessera.test")

    assert models.run_side_by_side(spark, call, ["a", "b"]) == ["a", "b"]


def test_comparison_runs_its_searches_side_by_side(spark, monkeypatch):
    """Each made-up search waits until all four have begun."""
    begun = threading.Barrier(4, timeout=30)
    monkeypatch.setattr(models, "search_input", lambda spark, base_dir: None)
    for place, name in enumerate(["logistic", "svm", "decision_tree", "knn"]):
        def search(spark, base_dir, data, name=name, score=place / 4):
            begun.wait()
            return models._grid_rows(spark, name, ["a", "b"], [0.1, score + 0.2], score)
        monkeypatch.setattr(models, f"{name}_grid_search", search)
    found = models.model_comparison(spark, "").collect()
    assert [(r.method, r.params, r.test_accuracy) for r in found] == [("knn", "b", 0.75), ("decision_tree", "b", 0.5), ("svm", "b", 0.25), ("logistic", "b", 0.0)]


@pytest.mark.parametrize("values", [3, 1000])
def test_histograms_of_few_and_many_values(values):
    rng = np.random.default_rng(2)
    node, bins, label = rng.integers(0, 4, 200), rng.integers(0, values, 200), rng.integers(0, 2, 200)
    rows, positives = Counter(zip(node, bins)), Counter(zip(node[label == 1], bins[label == 1]))
    assert list(zip(*trees._node_histograms(node, bins, label))) == [(*key, rows[key], positives[key]) for key in sorted(rows)]
