"""Landing classifiers on the standardised launch features.

The grid searches share one table of rows, dealt exactly into test rows and ten folds with
equal shares of both classes.  Logistic regressions, trees and kernel machines are fitted for all settings and
folds together (:mod:`tessera.operators.linear_models`, :mod:`tessera.operators.trees`,
:mod:`tessera.operators.kernel_svm`); linear machines submit their few fits concurrently.  The nearest-neighbour classifier uses the exact
search of :mod:`tessera.operators.knn`; its cross-validation answers all folds in one search
for neighbours in other folds.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from tessera.operators.kernel_svm import Kernel, fit_machines, landmark_rows, score_machines
from tessera.operators.knn import nearest_neighbours, vote, votes
from tessera.operators.linear_models import LOGISTIC, fit_linear_models, left_out_scores
from tessera.operators.ordering import rank_small
from tessera.operators.trees import TEST_FOLD, grow_forest, score_forest, tree_plans
from tessera.plans.launches.features import BOOLEAN_FEATURES, FOLDS, NUMERIC_FEATURES, model_input, search_input
from tessera.session import job_path
from tessera.sources import save_table

# Model fits submitted at once during cross-validation.
PARALLEL_FITS = 8
# Training rows per partition of the cached cross-validation input (at most
# twelve entries per row: about 100 MB per partition).
ROWS_PER_PARTITION = 200_000
# The same where each row meets hundreds of trees or machines: few rows keep a task busy.
ROWS_OF_MANY_MODELS = 8_000
LOGISTIC_C = [0.01, 0.1, 1.0]
SVM_C = [float(c) for c in np.logspace(-3, 3, 5)]
TREE_DEPTHS = list(range(2, 19, 2))
TREE_LEAVES = [1, 2, 4]
TREE_IMPURITY = ["gini", "entropy"]
TREE_SPLITTERS = ["best", "random"]
TREE_SPLITS = [2, 5, 10]
# Features tried per node: all, or as many as the square root of their number.
TREE_SUBSETS = {"all": None, "sqrt": 3}
# Branches of fewer rows grow in one task each (about 100 bytes per row).
TREE_BRANCH_ROWS = 250_000
SVM_KERNELS = ["linear", "rbf", "poly", "sigmoid"]
SVM_GAMMA = [float(g) for g in np.logspace(-3, 3, 5)]
# Training rows that kernel machines compare the others with.
SVM_LANDMARKS = 64
KNN_K = list(range(1, 11))
KNN_P = [1, 2]
# Columns that place a flight among others for the neighbour search.
POINT = ["vec", "categories", "weights"]

GRID_SCHEMA = T.StructType([
    T.StructField("method", T.StringType()), T.StructField("params", T.StringType()),
    T.StructField("cv_accuracy", T.DoubleType()), T.StructField("is_best", T.BooleanType()),
    T.StructField("test_accuracy", T.DoubleType()),
])


def _sized(df: DataFrame, n_rows: int, most: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` in as many partitions as its rows need at ``most`` rows each.

    Every solver iteration runs one task per partition, so a small training
    set spread over many partitions pays task overhead for nothing, while a
    large one keeps partitions of a bounded size.
    """
    return df.repartition(max(1, -(-n_rows // most)))


def _accuracy(pred: DataFrame) -> float | None:
    r = pred.agg(F.avg((F.col("prediction").cast("int") == F.col("Class")).cast("double"))).first()[0]
    return r


def _train_test(data: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    data = data.withColumn("label", F.col("Class").cast("double"))
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    return train, test, train.count()


def logistic_landing_classifier(spark: SparkSession, base_dir: str, c: float = 1.0) -> DataFrame:
    """Probability and predicted landing class of each test launch."""
    data = model_input(spark, base_dir).withColumn("fold", F.when(F.col("split") == "train", 1).otherwise(TEST_FOLD))
    rows, models = fit_linear_models(data.select(F.col("FlightNumber").alias("id"), F.col("Class").alias("label"), "*"), [c], [TEST_FOLD], LOGISTIC)
    scores = save_table(left_out_scores(rows, models), job_path(spark, "logistic_landing_classifier", base_dir, str(c)))
    rows.unpersist()
    prob = 1 / (1 + F.exp(-F.col("score")))
    return scores.select(
        F.col("id").cast("int").alias("FlightNumber"), F.col("label").cast("int").alias("Class"), prob.alias("probability"),
        (prob >= 0.5).cast("int").alias("prediction"))


def _knn_frames(spark: SparkSession, base_dir: str, data: DataFrame | None = None):
    data = data if data is not None else model_input(spark, base_dir)
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    return train, test


def knn_landing_classifier(spark: SparkSession, base_dir: str, k: int = 5, p: int = 2,
                           data: DataFrame | None = None) -> DataFrame:
    """Majority vote of the k nearest training launches for each test launch."""
    train, test = _knn_frames(spark, base_dir, data)
    queries = test.select(F.lit(0).cast("long").alias("group"), F.col("FlightNumber").cast("long").alias("qid"), *POINT)
    refs = train.select(F.lit(0).cast("long").alias("group"), F.col("FlightNumber").cast("long").alias("rid"),
                        F.col("Class").alias("label"), *POINT)
    votes = vote(nearest_neighbours(queries, refs, k, p), k)
    return (test.select("FlightNumber", "Class")
            .join(votes.select(F.col("qid").cast("int").alias("FlightNumber"), "votes", "prediction"),
                  "FlightNumber", "left")
            .select("FlightNumber", "Class", "votes", "prediction"))


def confusion(pred: DataFrame) -> DataFrame:
    """Four (actual, predicted) rows with counts, zeros included, and overall accuracy."""
    cells = pred.agg(*[F.count_if((F.col("Class") == a) & (F.col("prediction") == b)).alias(f"c{a}{b}")
                       for a in (0, 1) for b in (0, 1)],
                     F.avg((F.col("Class") == F.col("prediction")).cast("double")).alias("accuracy"))
    return cells.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("rows"),
                 F.col("accuracy").alias("accuracy"))
        for a in (0, 1) for b in (0, 1)])))


def knn_confusion_matrix(spark: SparkSession, base_dir: str, k: int = 5, p: int = 2) -> DataFrame:
    """Confusion matrix and accuracy of the nearest-neighbour classifier on test launches."""
    return confusion(knn_landing_classifier(spark, base_dir, k, p))


# ---------------------------------------------------------------------------
# Grid searches


def _grid_rows(spark: SparkSession, method: str, params: list[str], scores: list[float],
               test_accuracy: float | None) -> DataFrame:
    best = _best_index(scores)
    rows = [(method, p, None if s is None else float(s), i == best, test_accuracy if i == best else None)
            for i, (p, s) in enumerate(zip(params, scores))]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def _best_index(scores: list[float | None]) -> int:
    """Position of the highest score (first on ties), or -1 when no score exists."""
    known = [(s, -i) for i, s in enumerate(scores) if s is not None]
    return -max(known)[1] if known else -1


def run_side_by_side(spark: SparkSession, function: Callable, tasks: list) -> list:
    """Results of ``function`` for each task, ``PARALLEL_FITS`` at once.

    Each call gets its own copy of this thread's Spark properties.  Calls that share one copy
    overwrite each other's query ids while they run.
    """
    calls = [(inheritable_thread_target(spark)(function), task) for task in tasks]
    with ThreadPool(min(PARALLEL_FITS, len(calls))) as pool:
        return pool.map(lambda call: call[0](call[1]), calls, chunksize=1)


def _cross_validate(spark, base_dir, method, estimator, grid, describe, data=None):
    """Fit every grid point on 10 folds; ``describe`` names a point from its position and map.

    All fold × grid fits are submitted together from a thread pool, so the
    cluster runs up to ``PARALLEL_FITS`` of them at once instead of waiting on
    the slowest fit of each fold in turn.  The training rows are cached once;
    each fold is a filter over that cache.
    """
    train, test, n = _train_test(data if data is not None else search_input(spark, base_dir))
    train = _sized(train, n).cache()
    est = estimator(n)
    maps = grid(est, n)

    def fit_fold(task):
        # Fold accuracy is a plain aggregate: a shared MLlib evaluator would
        # have its JVM params rewritten by every thread at once.
        fold, i = task
        model = est.fit(train.filter(F.col("fold") != fold), maps[i])
        return i, _accuracy(model.transform(train.filter(F.col("fold") == fold)))

    # Folds that hold validation rows (all ten unless the training set is tiny);
    # a fold needs rows outside it to train on as well.
    folds = sorted(r["fold"] for r in train.select("fold").distinct().collect())
    tasks = list(itertools.product(folds, range(len(maps)))) if len(folds) > 1 else []
    totals = [0.0] * len(maps)
    if tasks:
        for i, score in run_side_by_side(spark, fit_fold, tasks):
            totals[i] += score
    scores = [t / len(folds) if tasks else None for t in totals]
    best_i = _best_index(scores)
    # The last fit has all training rows, so penalties that depend on their number are set anew.
    final = grid(est, n * FOLDS / (FOLDS - 1))
    test_acc = _accuracy(est.fit(train, final[best_i]).transform(test)) if best_i >= 0 else None
    train.unpersist()
    params = [describe(i, m) for i, m in enumerate(maps)]
    return _grid_rows(spark, method, params, scores, test_acc)


def _linear_search(spark: SparkSession, method: str, points: dict[tuple, str], penalties: list[float], loss: list, data: DataFrame) -> DataFrame:
    """Grid rows of linear models, one for each of ``penalties``; all of them and all folds are fitted together."""
    rows, models = fit_linear_models(data.withColumnRenamed("FlightNumber", "id"), penalties, [*range(FOLDS + 1)], loss)
    right = F.count_if((F.col("score") > 0) == F.col("label")).alias("right")
    scored = left_out_scores(rows, models).groupBy("penalty", "fold").agg(F.count("*").alias("rows"), right)
    found = _searched(spark, method, points, scored, ["penalty"])
    rows.unpersist()
    return found


def logistic_grid_search(spark: SparkSession, base_dir: str, data: DataFrame | None = None) -> DataFrame:
    """10-fold CV accuracy of logistic regression over C; test accuracy of the best C."""
    data = data if data is not None else search_input(spark, base_dir)
    points = {(i,): f"C={c:g}" for i, c in enumerate(LOGISTIC_C)}
    return _linear_search(spark, "logistic_regression", points, LOGISTIC_C, LOGISTIC, data)


def linear_svm_grid_search(spark: SparkSession, base_dir: str, data: DataFrame | None = None) -> DataFrame:
    """10-fold CV accuracy of a linear SVM over C; test accuracy of the best C."""
    def estimator(n):
        return LinearSVC(featuresCol="features", labelCol="label", maxIter=100, standardization=False)

    def grid(est, n):
        fold_n = n * (FOLDS - 1) / FOLDS
        return ParamGridBuilder().addGrid(est.regParam, [1.0 / (c * fold_n) for c in SVM_C]).build()
    return _cross_validate(spark, base_dir, "linear_svm", estimator, grid,
                           lambda i, m: f"kernel=linear,C={SVM_C[i]:.4g}", data)


def _searched(spark: SparkSession, method: str, points: dict[tuple, str], scored: DataFrame, keys: list[str]) -> DataFrame:
    """Grid rows from right predictions per point (``keys``) and fold; those of the test fold give the test accuracy."""
    accuracy = {(tuple(r[k] for k in keys), r["fold"]): r["right"] / r["rows"] for r in scored.collect()}
    scores = []
    for point in points:
        own = [accuracy[point, fold] for fold in range(1, FOLDS + 1) if (point, fold) in accuracy]
        scores.append(sum(own) / len(own) if own else None)
    best = _best_index(scores)
    return _grid_rows(spark, method, list(points.values()), scores, accuracy.get((list(points)[best], TEST_FOLD)) if best >= 0 else None)


def svm_grid_search(spark: SparkSession, base_dir: str, data: DataFrame | None = None) -> DataFrame:
    """10-fold CV accuracy of support vector machines over kernel, C and gamma; test accuracy of the best setting.

    All rows are compared with ``SVM_LANDMARKS`` of the training rows; up to that many rows the kernels are exact.
    """
    data = data if data is not None else search_input(spark, base_dir)
    kernels = [Kernel(name, gamma) for name in SVM_KERNELS for gamma in (SVM_GAMMA if name != "linear" else [1.0])]
    points = {(k, c): f"kernel={kernel.name},C={penalty:.4g}" + (f",gamma={kernel.gamma:.4g}" if kernel.name != "linear" else "")
              for k, kernel in enumerate(kernels) for c, penalty in enumerate(SVM_C)}
    rows = data.withColumnRenamed("FlightNumber", "id")
    train = rows.filter(F.col("fold") != TEST_FOLD)
    n = train.count()
    if not n:
        return _grid_rows(spark, "svm", list(points.values()), [None] * len(points), None)
    rows = _sized(rows, n, ROWS_OF_MANY_MODELS).cache()
    machines = fit_machines(rows, kernels, SVM_C, [*range(FOLDS + 1)], landmark_rows(train, SVM_LANDMARKS, 0))
    found = _searched(spark, "svm", points, score_machines(rows, machines), ["kernel", "penalty"])
    rows.unpersist()
    return found


def decision_tree_grid_search(spark: SparkSession, base_dir: str, data: DataFrame | None = None) -> DataFrame:
    """10-fold CV accuracy of a decision tree over criterion, splitter, depth, feature subset and least sizes of
    leaves and of nodes to split; test accuracy of the best setting."""
    data = data if data is not None else search_input(spark, base_dir)
    plans = tree_plans(TREE_IMPURITY, TREE_SPLITTERS, list(TREE_SUBSETS.values()), TREE_LEAVES)
    names = {count: name for name, count in TREE_SUBSETS.items()}
    points = {(i, depth, least): f"criterion={p.criterion},splitter={p.splitter},max_depth={depth},max_features={names[p.features]},"
                                 f"min_samples_leaf={p.least_leaf},min_samples_split={least}"
              for i, p in enumerate(plans) for depth in TREE_DEPTHS for least in TREE_SPLITS}
    rows = _sized(data, data.count(), ROWS_OF_MANY_MODELS).cache()
    forest = grow_forest(rows, plans, [*range(FOLDS + 1)], len(NUMERIC_FEATURES + BOOLEAN_FEATURES), max(TREE_DEPTHS), finish_below=TREE_BRANCH_ROWS)
    scored = score_forest(rows, forest, TREE_DEPTHS, TREE_SPLITS, finish_below=TREE_BRANCH_ROWS)
    found = _searched(spark, "decision_tree", points, scored, ["plan", "depth", "least_split"])
    rows.unpersist()
    return found


def knn_grid_search(spark: SparkSession, base_dir: str, data: DataFrame | None = None) -> DataFrame:
    """10-fold CV accuracy of k-NN over k = 1..10 and p in {1, 2}; test accuracy of the best.

    One neighbour search per distance power answers every fold and every k:
    a training row's neighbours come from the other folds, and the
    ten nearest give the votes of every k by prefix.
    """
    data = data if data is not None else search_input(spark, base_dir)
    train, _ = _knn_frames(spark, base_dir, data)
    rows = train.select(F.col("fold").cast("long").alias("group"), F.col("FlightNumber").cast("long").alias("qid"), "Class", *POINT)
    refs = rows.withColumnsRenamed({"qid": "rid", "Class": "label"})
    scores, params = [], []
    for p in KNN_P:
        voted = votes(nearest_neighbours(rows, refs, max(KNN_K), p, apart=True), KNN_K).join(rows.select("group", "qid", "Class"), ["group", "qid"])
        accuracy = {r["k"]: r["a"] for r in voted.groupBy("k", "group").agg(F.avg((F.col("prediction") == F.col("Class")).cast("double")).alias("a"))
                    .groupBy("k").agg(F.avg("a").alias("a")).collect()}
        scores += [accuracy.get(k) for k in KNN_K]
        params += [f"n_neighbors={k},p={p}" for k in KNN_K]
    best_i = _best_index(scores)
    if best_i < 0:
        return _grid_rows(spark, "knn", params, scores, None)
    best_p, best_k = list(itertools.product(KNN_P, KNN_K))[best_i]
    test_pred = knn_landing_classifier(spark, base_dir, best_k, best_p, data)
    return _grid_rows(spark, "knn", params, scores, _accuracy(test_pred))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best setting of each tuned classifier with CV and test accuracy, best method first.

    The searches share one table of rows and folds and run side by side: each has many short
    steps that leave part of the cluster to the others.
    """
    data = search_input(spark, base_dir)
    searches = [knn_grid_search, svm_grid_search, logistic_grid_search, decision_tree_grid_search]
    found = run_side_by_side(spark, lambda search: search(spark, base_dir, data), searches)
    best = reduce(DataFrame.unionByName, found).filter("is_best").drop("is_best")
    order = [F.col("test_accuracy").desc_nulls_last(), F.col("cv_accuracy").desc(), F.col("method").asc()]
    return rank_small(best, order).select("rank", "method", "params", "cv_accuracy", "test_accuracy")
