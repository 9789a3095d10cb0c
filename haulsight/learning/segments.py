"""Segment machines by usage profile, for fleet planning."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from haulsight.learning.common import feature_vector
from haulsight.plans.steps import burn_steps
from haulsight.session import materialize

_FEATURE_COLUMNS = ("mean_speed", "burn_per_hour")


def machine_usage(log: DataFrame) -> DataFrame:
    """Return each machine's mean speed and hourly fuel burn during normal operation."""
    return (
        burn_steps(log)
        .groupBy("id")
        .agg(
            (F.sum("metres") / F.sum("seconds")).alias("mean_speed"),
            (F.sum("burn") / F.sum("hours")).alias("burn_per_hour"),
        )
    )


def _with_feature_vector(usage: DataFrame) -> DataFrame:
    return usage.withColumn("usage", feature_vector(map(col, _FEATURE_COLUMNS)))


def _assign_segments(usage: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(_with_feature_vector(usage)).select(
        *usage.columns, "segment"
    )


def assign(usage: DataFrame, folder: str) -> DataFrame:
    """Add a ``segment`` column to the output of :func:`machine_usage`, using the model saved in ``folder``."""
    return _assign_segments(usage, PipelineModel.load(f"{folder}/model"))


def train(log: DataFrame, folder: str, n_segments: int = 4) -> DataFrame:
    """Cluster the machines with k-means, and save the scaler and centroids in ``folder``, which must be new.

    If all machines have identical features, they are assigned to segment 0 and no model is saved.
    """
    usage = materialize(machine_usage(log))
    if not usage.agg(
        F.min(struct(*_FEATURE_COLUMNS)) != F.max(struct(*_FEATURE_COLUMNS))
    ).first()[0]:
        return usage.withColumn("segment", lit(0))
    scaler = StandardScaler(inputCol="usage", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=n_segments, predictionCol="segment", seed=0, maxIter=100, tol=1e-3
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(usage))
    model.save(f"{folder}/model")
    return _assign_segments(usage, model)
