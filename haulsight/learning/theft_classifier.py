"""Classify fuel drops as thefts or false alarms, using inspectors' verdicts as labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, log1p, when

from haulsight.functions.fuel import is_fuel_level_in_range
from haulsight.learning.common import (
    TrainingResult,
    feature_vector,
    is_held_out,
    report_metrics,
)
from haulsight.plans.fuel_theft import (
    latest_verdicts,
    theft_alerts,
    with_subsequent_levels,
)
from haulsight.session import materialize
from haulsight.thresholds import (
    MAX_GAP_SECONDS,
    MOVING_SPEED_THRESHOLD,
    MAX_PLAUSIBLE_SPEED,
    THEFT_DROP_THRESHOLD,
)

_LOOKAHEAD_SECONDS = 120
_FUEL_LEVEL_TOLERANCE = 2.0
_NEUTRAL_PROBABILITY = 0.5


def _build_features() -> dict[str, Column]:
    net_change = col("best_level") - col("previous_fuel_level")
    is_reporting = col("seconds") <= MAX_GAP_SECONDS
    return {
        "drop": least(-col("fuel_diff"), lit(100.0)),
        "impossible_level": ~is_fuel_level_in_range()
        | ~col("previous_fuel_level").between(0, 100),
        "after_silence": ~is_reporting,
        "parked": is_reporting & (col("speed") < MOVING_SPEED_THRESHOLD),
        "speed": when(col("speed") <= MAX_PLAUSIBLE_SPEED, log1p("speed")),
        "nothing_follows": col("followers") == 0,
        "level_returns": F.abs(net_change) < _FUEL_LEVEL_TOLERANCE,
        "loss_lasts": net_change < THEFT_DROP_THRESHOLD,
        "loss_lasts_while_reporting": is_reporting
        & (net_change < THEFT_DROP_THRESHOLD),
    }


def alert_features(log: DataFrame) -> DataFrame:
    """Return every theft alert with ``features`` built from machine movement and subsequent gauge readings."""
    columns = (
        "log_id",
        "id",
        "timestamp",
        "fuel_level",
        "previous_fuel_level",
        "fuel_diff",
        "seconds",
        "speed",
    )
    alerts = with_subsequent_levels(
        materialize(theft_alerts(log).select(*columns)), log, _LOOKAHEAD_SECONDS
    )
    return alerts.select(
        "log_id", "id", feature_vector(_build_features().values()).alias("features")
    )


def score(alerts: DataFrame, folder: str) -> DataFrame:
    """Add a theft probability ``score`` to the output of :func:`alert_features`, using the model in ``folder``."""
    scored = LogisticRegressionModel.load(f"{folder}/model").transform(alerts)
    return scored.select(
        *alerts.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def train(log: DataFrame, reviews: DataFrame, folder: str) -> TrainingResult:
    """Fit a logistic regression on each alert's latest verdict, save it in a new ``folder`` and score all alerts.

    If the training set lacks either class, no model is saved and every score is 0.5.
    """
    labels = latest_verdicts(reviews).withColumnRenamed("is_theft", "label")
    training_cols = {
        "held_out": is_held_out("log_id"),
        "outcome": col("label").cast("double"),
    }
    alerts = materialize(
        alert_features(log).join(labels, "log_id", "left").withColumns(training_cols)
    )
    labelled = alerts.filter("label IS NOT NULL")
    count_rows = labelled.groupBy("held_out", "label").count().collect()
    class_counts = {(held_out, label): count for held_out, label, count in count_rows}

    if {(False, True), (False, False)} <= class_counts.keys():
        estimator = LogisticRegression(labelCol="outcome", regParam=0.01, tol=1e-4)
        estimator.fit(labelled.filter("NOT held_out")).save(f"{folder}/model")
        scored = score(alerts, folder)
    else:
        scored = alerts.withColumn("score", lit(_NEUTRAL_PROBABILITY))

    metrics = {
        "held_out_thefts": class_counts.get((True, True), 0),
        "held_out_others": class_counts.get((True, False), 0),
    }
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="outcome"
    )
    test_df = scored.filter("held_out AND label IS NOT NULL")
    metrics["area_under_roc"] = (
        evaluator.evaluate(test_df) if all(metrics.values()) else None
    )
    return report_metrics(
        scored.select("log_id", "id", "label", "held_out", "score"), folder, metrics
    )
