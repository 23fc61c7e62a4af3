"""Forecast the chance of a booster landing for launches after the labelled history.

The landing model is fitted on the whole history and saved with the scales of its
features, so that launches which become known later can be scored without a new fit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.broadcast import with_scalars
from tessera.operators.linear_models import LOGISTIC, category_effects, fit_linear_models
from tessera.operators.ordering import ranked
from tessera.operators.trees import TEST_FOLD
from tessera.plans.launches import DEFAULT_CUT, enrich, launch_inputs, select_launches, with_class
from tessera.plans.launches.features import category_scales, encode, number_scales
from tessera.session import job_path
from tessera.sources import save_table


def fit_landing_model(history: DataFrame, folder: str, c: float = 1.0) -> None:
    """Fit the landing model on labelled launches; ``folder``, a new one, gets all that scoring needs."""
    spark = history.sparkSession
    numbers = save_table(number_scales(history), f"{folder}/numbers")
    categories = save_table(category_scales(history), f"{folder}/categories")
    train = save_table(encode(history, numbers, categories).select(
        F.monotonically_increasing_id().alias("id"), F.col("Class").alias("label"), F.lit(1).alias("fold"), "vec", "categories", "weights"),
        f"{folder}/history")
    rows, models = fit_linear_models(train, [c], [TEST_FOLD], LOGISTIC)
    # A category value's weight in the model times the weight of its indicator is what it adds to a launch's score.
    added = categories.join(category_effects(rows, models), "place").withColumn("weight", F.col("weight") * F.col("effect")).drop("effect")
    save_table(added, f"{folder}/model/categories")
    *weights, intercept = models.shared[0].tolist()
    number_weights = weights[:len(weights) - len(models.places)]
    save_table(spark.createDataFrame([(number_weights, intercept)], "_weights array<double>, _intercept double"), f"{folder}/model/numbers")
    rows.unpersist()


def landing_chances(launches: DataFrame, folder: str) -> DataFrame:
    """``launches`` with the ``probability`` of a landing by the model saved in ``folder``.

    A missing payload mass counts as the mean of the history, and a category value that
    the history lacks as none.
    """
    numbers, categories, weights = (launches.sparkSession.read.parquet(f"{folder}/{name}/version-*") for name in
                                    ("numbers", "model/categories", "model/numbers"))
    encoded = with_scalars(encode(launches, numbers, categories), weights)
    parts = F.concat(F.zip_with("vec", "_weights", lambda x, w: x * w), "weights")
    score = F.aggregate(parts, F.col("_intercept"), lambda total, part: total + part)
    return encoded.select(*launches.columns, (1 / (1 + F.exp(-score))).alias("probability"))


def landing_forecast(spark: SparkSession, base_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Chance of a landing for every launch after ``cut``, learned from all launches up to it.

    The later launches continue the flight numbers of the history.
    """
    inputs = launch_inputs(spark, base_dir)
    folder = f"{job_path(spark, 'landing_forecast', base_dir, cut)}/{uuid.uuid4().hex}"
    history = save_table(with_class(enrich(*inputs, cut)), f"{folder}/launches")
    later = ranked(select_launches(*inputs, cut, later=True), [F.col("Date"), F.col("id")], rank_col="_later")
    numbered = with_scalars(later, history.agg(F.count(F.lit(1)).alias("_before"))).withColumn(
        "FlightNumber", (F.col("_before") + F.col("_later")).cast("int")).drop("_before", "_later")
    fit_landing_model(history, folder)
    return landing_chances(numbered, folder).select("id", "FlightNumber", "Date", "LaunchSite", "probability")
