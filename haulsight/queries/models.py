"""Train, evaluate and save the models, and return their predictions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from haulsight.learning import (
    burn_model,
    fuel_forecast,
    segments,
    theft_classifier,
    type_inference,
)
from haulsight.session import new_scratch_path
from haulsight.sources.inputs import InputTables


def theft_alert_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each theft alert with a classifier trained on inspector verdicts.

    Inspectors can prioritize alerts by ``score``. One row per alert, with its latest verdict as ``label``.
    ``held_out`` marks the 20% test split, whose ROC AUC is saved with the model.
    """
    inputs = InputTables(spark, data_dir)
    model_dir = new_scratch_path(spark, "theft-classifier")
    return theft_classifier.train(
        inputs.log(), inputs.theft_reviews(), model_dir
    ).predictions


def equipment_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each machine's type from its speed and fuel consumption.

    Imputes missing types in the equipment register; a ``predicted_type`` that differs from ``known_type`` suggests
    a data entry error. ``held_out`` marks the 20% test split, whose accuracy is saved with the model.
    """
    return type_inference.train(
        InputTables(spark, data_dir).log(), new_scratch_path(spark, "type-inference")
    ).predictions


def fuel_level_forecast(
    spark: SparkSession, data_dir: str, test_from: dt.date = dt.date(2024, 1, 13)
) -> DataFrame:
    """Forecast the fuel level five minutes ahead for readings in the test period.

    The model is trained on data before ``test_from``. One row per gauge reading from that date on, with the
    ``actual`` level if one was reported; a level far below the ``forecast`` indicates an unexpected loss.
    """
    model_dir = new_scratch_path(spark, "fuel-forecast")
    return fuel_forecast.train(
        InputTables(spark, data_dir).log(), model_dir, test_from
    ).predictions


def fuel_burn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of each type's fuel consumption per hour and per kilometre.

    One row per type, fitted by least squares on its burn steps. The coefficients are null when time and distance
    are collinear.
    """
    return burn_model.train(
        InputTables(spark, data_dir).log(), new_scratch_path(spark, "burn-model")
    )


def unexplained_fuel_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's daily fuel consumption residual against the model for its type.

    One row per machine, type and day. Unlike ``fuel_burn_outliers``, it controls for distance driven, so heavy use
    isn't mistaken for a leak.
    """
    return burn_model.compute_burn_residuals(
        InputTables(spark, data_dir).log(), fuel_burn_model(spark, data_dir)
    )


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines into four usage profiles.

    Machines in the same ``segment`` have similar mean speeds and hourly burn rates, and can share a service plan.
    The scaling parameters and centroids are saved so that new machines can be assigned later.
    """
    return segments.train(
        InputTables(spark, data_dir).log(), new_scratch_path(spark, "usage-segments")
    )
