"""Forecast each machine's fuel level five minutes ahead."""

import datetime as dt

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from haulsight.functions.times import start_of_day
from haulsight.learning.common import TrainingResult, feature_vector, report_metrics
from haulsight.operators.blocks import (
    replicate_into_blocks,
    drop_block_replicas,
    seconds_frame,
)
from haulsight.operators.sequence import with_running_sums
from haulsight.plans.steps import gauge_steps
from haulsight.session import materialize
from haulsight.thresholds import MAX_GAP_SECONDS, THEFT_DROP_THRESHOLD

HORIZON_SECONDS = 300
_TOLERANCE_SECONDS = 30
# Changes outside these ranges are refills, thefts or faults. They are unpredictable and would bias the fit.
_NORMAL_STEP_RANGE = (-3.0, 1.0)
_NORMAL_HORIZON_RANGE = (THEFT_DROP_THRESHOLD, 1.0)
# Smoothing term added to each rate's denominator, so that rates from a short history shrink towards zero.
_PRIOR_SECONDS = 120


def _build_features() -> Column:
    def smoothed_rate(value_col: str, seconds_col: str) -> Column:
        return col(value_col) / (col(seconds_col) + _PRIOR_SECONDS)

    periods = ("lifetime", "recent")
    measures = ("change", "seconds")
    return feature_vector(
        smoothed_rate(f"{period}_{measure}", f"{period}_seconds")
        for period in periods
        for measure in measures
    )


def gauge_history(log: DataFrame) -> DataFrame:
    """Return each gauge reading with its normal consumption so far and the ``actual`` level at the horizon."""
    is_normal = (col("seconds") <= MAX_GAP_SECONDS) & col("fuel_diff").between(
        *_NORMAL_STEP_RANGE
    )
    steps = gauge_steps(log).withColumns(
        {
            "change": when(is_normal, col("fuel_diff")).otherwise(0.0),
            "seconds": when(is_normal, col("seconds")).otherwise(0),
        }
    )
    lifetime_cols = {
        "lifetime_change": col("change"),
        "lifetime_seconds": col("seconds"),
    }
    totals = with_running_sums(steps, "id", ["timestamp"], **lifetime_cols)

    max_lookahead = HORIZON_SECONDS + _TOLERANCE_SECONDS
    recent_window = seconds_frame(-HORIZON_SECONDS, 0)
    horizon_window = seconds_frame(HORIZON_SECONDS, max_lookahead)
    window_cols = {
        "recent_change": F.sum("change").over(recent_window),
        "recent_seconds": F.sum("seconds").over(recent_window),
        "actual": first("fuel_level").over(horizon_window),
        "actual_at": first("timestamp").over(horizon_window),
    }
    blocks = replicate_into_blocks(
        totals, look_back=HORIZON_SECONDS, look_ahead=max_lookahead
    ).withColumns(window_cols)
    return drop_block_replicas(blocks).select(
        "log_id", "id", "timestamp", "fuel_level", *lifetime_cols, *window_cols
    )


def predict(history: DataFrame, folder: str) -> DataFrame:
    """Add a ``forecast`` column to the output of :func:`gauge_history`, using the model saved in ``folder``."""
    predictions = LinearRegressionModel.load(f"{folder}/model").transform(
        history.withColumn("features", _build_features())
    )
    forecast = greatest(
        lit(0.0), least(lit(100.0), col("fuel_level") + col("prediction"))
    )
    return predictions.select(*history.columns, forecast.alias("forecast"))


def train(log: DataFrame, folder: str, test_from: dt.date) -> TrainingResult:
    """Fit a model of fuel level change on data before ``test_from``, and forecast every reading from that date on.

    The model is saved in ``folder``, which must be new. With no training data, the forecast is the current level.
    """
    history = materialize(gauge_history(log))
    change = col("actual") - col("fuel_level")
    train_df = history.filter(
        (col("actual_at") < start_of_day(test_from))
        & change.between(*_NORMAL_HORIZON_RANGE)
    )
    test_df = history.filter(col("timestamp") >= start_of_day(test_from))
    if train_df.isEmpty():
        forecasts = test_df.withColumn("forecast", col("fuel_level"))
    else:
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        estimator.fit(
            train_df.select(_build_features().alias("features"), change.alias("label"))
        ).save(f"{folder}/model")
        forecasts = predict(test_df, folder)

    metrics = forecasts.agg(
        count("actual").alias("tested_readings"),
        percentile_approx(F.abs(col("actual") - col("forecast")), 0.5).alias(
            "median_error"
        ),
        percentile_approx(F.abs(change), 0.5).alias("median_error_if_unchanged"),
    ).first()
    columns = ("log_id", "id", "timestamp", "fuel_level", "actual", "forecast")
    return report_metrics(forecasts.select(*columns), folder, metrics.asDict())
