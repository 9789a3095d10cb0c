"""Shared model utilities: holdout split, feature vector assembly and metrics reporting."""

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from haulsight.sources.folders import Folder

_LOGGER = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run: predictions for all rows and evaluation metrics on the holdout set."""

    predictions: DataFrame
    quality: dict


def is_held_out(key: str) -> Column:
    """Check whether a key is in the 20% holdout set, which is excluded from training but still scored."""
    return col(key) % 5 == 0


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble features into a Spark ML vector, filling nulls with 0."""
    return array_to_vector(
        array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))
    )


def report_metrics(
    predictions_df: DataFrame, folder: str, metrics: dict
) -> TrainingResult:
    """Log ``quality`` and store it beside the model, as ``quality.json``."""
    _LOGGER.info("quality of the model in %s: %s", folder, metrics)
    Folder(predictions_df.sparkSession, folder).write_text(
        "quality.json", json.dumps(metrics)
    )
    return TrainingResult(predictions_df, metrics)
