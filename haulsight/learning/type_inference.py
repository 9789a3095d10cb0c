"""Infer a machine's type from its movement and fuel burn, to fill gaps and detect errors in the register."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from haulsight.functions.numbers import sum_where
from haulsight.learning.common import (
    TrainingResult,
    feature_vector,
    is_held_out,
    report_metrics,
)
from haulsight.plans.steps import burn_steps
from haulsight.session import materialize
from haulsight.thresholds import MOVING_SPEED_THRESHOLD


def _build_features() -> dict[str, Column]:
    is_moving = col("speed") >= MOVING_SPEED_THRESHOLD
    return {
        "moving_speed": try_divide(
            sum_where(is_moving, "metres"), sum_where(is_moving, "seconds")
        ),
        "moving_burn": try_divide(
            sum_where(is_moving, "burn"), sum_where(is_moving, "hours")
        ),
        "moving_share": sum_where(is_moving, "seconds") / F.sum("seconds"),
    }


def machine_features(log: DataFrame) -> DataFrame:
    """Return every machine in the log with its ``features`` and its latest non-null type, ``known_type``."""
    latest_type_record = F.max(
        when(isnotnull("type"), struct("loaded_at", "log_id", "type"))
    )
    machines = (
        log.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(latest_type_record["type"].alias("known_type"))
    )
    usage = (
        burn_steps(log)
        .groupBy("id")
        .agg(*(expr.alias(name) for name, expr in _build_features().items()))
    )
    # Types differ multiplicatively, so a log transform brings each close to the normal distribution the model assumes.
    features = feature_vector(F.round(log1p(name), 6) for name in _build_features())
    return machines.join(usage, "id", "left").select(
        "id", "known_type", features.alias("features")
    )


def predict(machines: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_type`` to the output of :func:`machine_features`, using the model saved in ``folder``."""
    return (
        PipelineModel.load(f"{folder}/model")
        .transform(machines)
        .select(*machines.columns, "predicted_type")
    )


def train(log: DataFrame, folder: str) -> TrainingResult:
    """Fit Gaussian naive Bayes in a single pass, save it in a new ``folder`` and predict every machine's type."""
    machines = materialize(
        machine_features(log).withColumn("held_out", is_held_out("id"))
    )
    train_df = machines.filter("known_type IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        predictions = machines.withColumn("predicted_type", lit(None).cast("string"))
    else:
        indexer = StringIndexer(inputCol="known_type", outputCol="label").fit(train_df)
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
        )
        pipeline = Pipeline(stages=[NaiveBayes(modelType="gaussian"), label_converter])
        pipeline.fit(indexer.transform(train_df)).save(f"{folder}/model")
        predictions = predict(machines, folder)

    is_correct = (col("predicted_type") == col("known_type")).cast("double")
    test_df = predictions.filter("held_out AND known_type IS NOT NULL")
    metrics = test_df.agg(
        count("*").alias("held_out_machines"), avg(is_correct).alias("accuracy")
    ).first()
    return report_metrics(
        predictions.select("id", "known_type", "held_out", "predicted_type"),
        folder,
        metrics.asDict(),
    )
