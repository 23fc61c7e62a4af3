"""Feature preparation against SQL; classifiers against independent numpy solutions."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from tessera.operators.knn import nearest_neighbours, vote
from tessera.operators.linear_models import LOGISTIC, fit_linear_models, left_out_scores
from tessera.plans.launches import (
    enriched_launches, models)
from tests.conftest import data_dir


def _newton(x, y):
    """Weights and intercept (last) of the L2 logistic regression with C = 1; the intercept isn't penalised."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    penalty = np.ones(xb.shape[1])
    penalty[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + penalty * w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_knn_blocks_do_not_change_the_answer(spark):
    rng = np.random.default_rng(3)
    pts = rng.integers(0, 4, size=(60, 3)).astype(float)  # many equal distances
    rows = [(0, i, int(i % 2), pts[i].tolist()) for i in range(60)]
    refs = spark.createDataFrame(rows, "group long, rid long, label int, vec array<double>")
    qs = spark.createDataFrame([(0, i, pts[i].tolist()) for i in range(10)], "group long, qid long, vec array<double>")
    one = {(r["qid"], r["position"]): r["rid"] for r in nearest_neighbours(qs, refs, 7, 2, block_rows=1000).collect()}
    many = {(r["qid"], r["position"]): r["rid"] for r in nearest_neighbours(qs, refs, 7, 2, block_rows=8).collect()}
    assert one == many
    assert vote(nearest_neighbours(qs, refs, 7, 2, block_rows=8), 7).count() == 10


def test_neighbours_come_from_other_folds(spark):
    """400 made-up rows with rare, heavy categories; small blocks, most of which a query skips."""
    rng = np.random.default_rng(8)
    vec, place = rng.integers(0, 6, size=(400, 2)).astype(float), rng.integers(0, 90, 400)
    weight = np.where(place > 0, 5.0 + place % 4, 0.0)
    rows = spark.createDataFrame([(i % 5, i, i % 2, vec[i].tolist(), [int(place[i])], [float(weight[i])]) for i in range(400)],
                                 "group long, qid long, label int, vec array<double>, categories array<long>, weights array<double>")
    found = nearest_neighbours(rows, rows.withColumnRenamed("qid", "rid"), 4, 2, block_rows=16, apart=True).collect()
    got = {(r.qid, r.position): r.rid for r in found}
    for i in range(400):
        far = ((vec - vec[i]) ** 2).sum(1) + (place != place[i]) * (weight**2 + weight[i] ** 2)
        expected = sorted((far[j], j) for j in range(400) if j % 5 != i % 5)[:4]
        assert [got[i, n] for n in range(1, 5)] == [j for _, j in expected]


def test_confusion_matrix_has_four_cells(spark, sf):
    rows = models.knn_confusion_matrix(spark, sf).collect()
    assert sorted((r["actual"], r["predicted"]) for r in rows) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert len({r["accuracy"] for r in rows}) == 1


@pytest.mark.parametrize("search", ["logistic_grid_search", "knn_grid_search"])
def test_grid_search_reports_one_best(spark, sf, search):
    rows = getattr(models, search)(spark, sf).collect()
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["test_accuracy"] is not None
    assert best[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in rows)


def test_tree_svm_and_comparison_agree_on_scores(spark, monkeypatch):
    """The comparison lists the best row of each search; small grids keep the test short."""
    monkeypatch.setattr(models, "TREE_DEPTHS", [2, 4])
    monkeypatch.setattr(models, "TREE_LEAVES", [1])
    monkeypatch.setattr(models, "SVM_GAMMA", [0.1])
    monkeypatch.setattr(models, "SVM_C", [0.1, 1.0])
    monkeypatch.setattr(models, "LOGISTIC_C", [0.1])
    monkeypatch.setattr(models, "KNN_K", [1, 3])
    base = data_dir("sf0.01")
    best = {}
    for search in (models.linear_svm_grid_search, models.svm_grid_search, models.decision_tree_grid_search):
        rows = search(spark, base).collect()
        (top,) = [r for r in rows if r.is_best]
        assert top.cv_accuracy == max(r.cv_accuracy for r in rows) and 0 <= top.test_accuracy <= 1
        best[top.method] = (top.params, top.cv_accuracy, top.test_accuracy)
    found = models.model_comparison(spark, base).collect()
    assert [r["rank"] for r in found] == [1, 2, 3, 4]
    assert all(a.test_accuracy >= b.test_accuracy for a, b in zip(found, found[1:]))
    assert {r.method: (r.params, r.cv_accuracy, r.test_accuracy) for r in found if r.method in best} == {
        method: row for method, row in best.items() if method != "linear_svm"}


def test_linear_models_keep_rare_values_out_of_shared_weights(spark):
    """600 made-up rows with 300 serials: the driver holds six weights per model, and scores equal those of a dense model."""
    rng = np.random.default_rng(4)
    vec, site, serial = rng.normal(size=(600, 2)), rng.integers(1, 4, 600), rng.integers(3, 304, 600)
    serial[serial == 3] = 0  # no serial
    label, fold = (vec[:, 0] + rng.normal(size=600) + serial % 2 > 0.5).astype(int), np.arange(600) % 3
    rows = spark.createDataFrame(
        [(i, v.tolist(), [int(a), int(b)], [1.5, 4.0 if b else 0.0], int(y), int(f)) for i, (v, a, b, y, f) in enumerate(zip(vec, site, serial, label, fold))],
        "id long, vec array<double>, categories array<int>, weights array<double>, label int, fold int")
    laid_out, fitted = fit_linear_models(rows, [1.0], [0, 1, 2], LOGISTIC)
    assert fitted.shared.shape == (3, 6)
    scores = {r.id: r.score for r in left_out_scores(laid_out, fitted).collect()}
    x = np.hstack([vec, (site[:, None] == range(1, 4)) * 1.5, (serial[:, None] == range(4, 304)) * 4.0])
    for left_out in range(3):
        learned = (fold != left_out) & (fold != 0)
        expected = np.hstack([x, np.ones((600, 1))]) @ _newton(x[learned], label[learned])
        assert all(abs(scores[i] - expected[i]) < 1e-5 for i in np.nonzero(fold == left_out)[0])


def test_categories_count_as_indicator_columns(spark):
    """Distances over categories equal those over the indicator columns that they stand for."""
    rng = np.random.default_rng(5)
    weights = rng.uniform(1, 3, size=6)
    weights[0] = 0.0  # no value
    rows = [(i, rng.normal(size=2), rng.integers(0, 6, size=2)) for i in range(40)]
    dense = {i: np.concatenate([v, *[np.eye(6)[c] * weights for c in cs]]) for i, v, cs in rows}
    points = spark.createDataFrame(
        [(0, i, i, i % 2, v.tolist(), cs.tolist(), weights[cs].tolist()) for i, v, cs in rows],
        "group long, qid long, rid long, label int, vec array<double>, categories array<long>, weights array<double>")
    for p in (1, 2):
        found = nearest_neighbours(points.drop("rid", "label"), points.drop("qid"), 5, p, block_rows=16).collect()
        assert len(found) == 200
        for r in found:
            distances = sorted((np.abs(dense[r.qid] - dense[i]) ** p).sum() ** (1 / p) for i in dense)
            assert abs(r.dist - distances[r.position - 1]) < 1e-9
