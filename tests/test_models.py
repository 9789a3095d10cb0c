"""Test model quality on held-out rows and check that those rows do not leak into training."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from haulsight.learning import fuel_forecast, segments, theft_classifier, type_inference
from haulsight.sources.inputs import InputTables
from tests.building import timestamp_at, make_df, make_log_row, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_view

TEST_START_DATE = dt.date(2024, 1, 13)


@pytest.fixture(scope="module")
def fleet(spark, sample_tables) -> InputTables:
    return InputTables(spark, str(sample_tables / "sf0.1"))


@pytest.fixture(scope="module")
def rough(spark, rough_dir) -> InputTables:
    return InputTables(spark, rough_dir)


def test_theft_classifier_meets_auc_threshold(fleet, tmp_path):
    result = theft_classifier.train(fleet.log(), fleet.theft_reviews(), str(tmp_path))
    test_pdf = result.predictions.where("held_out AND label IS NOT NULL").toPandas()
    positive_scores, negative_scores = (
        test_pdf.score[test_pdf.label == label].to_numpy() for label in (True, False)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert min(len(positive_scores), len(negative_scores)) >= 50 and auc >= 0.8
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def test_held_out_labels_do_not_affect_scores(rough, tmp_path):
    flipped_df = rough.theft_reviews().withColumn(
        "is_theft", col("is_theft") != (col("log_id") % 5 == 0)
    )
    baseline_df, retrained_df = (
        theft_classifier.train(
            rough.log(), reviews_df, str(tmp_path / name)
        ).predictions.drop("label")
        for name, reviews_df in (
            ("first", rough.theft_reviews()),
            ("second", flipped_df),
        )
    )
    assert_same_rows(baseline_df.toArrow(), retrained_df.toArrow())
    assert (
        baseline_df.where("score BETWEEN 0 AND 1").count()
        == run_view("FROM theft_alerts", rough.folder).num_rows
    )


def test_single_class_labels_give_neutral_scores(rough, tmp_path):
    result = theft_classifier.train(
        rough.log(), rough.theft_reviews().where("is_theft"), str(tmp_path)
    )
    assert collect_sorted_tuples(result.predictions.select("score").distinct()) == [
        (0.5,)
    ]


def test_infers_types_of_held_out_machines(fleet, tmp_path):
    result = type_inference.train(fleet.log(), str(tmp_path))
    test_pdf = result.predictions.where(
        "held_out AND known_type IS NOT NULL"
    ).toPandas()
    accuracy = np.mean(test_pdf.known_type == test_pdf.predicted_type)
    assert len(test_pdf) >= 100 and accuracy >= 0.75
    assert result.quality["accuracy"] == pytest.approx(accuracy)


def test_held_out_types_do_not_affect_predictions(rough, tmp_path):
    relabelled_df = rough.log().withColumn(
        "type", when(col("id") % 5 == 0, "Crane").otherwise(col("type"))
    )
    baseline, retrained = (
        collect_sorted_tuples(
            type_inference.train(log_df, str(tmp_path / name)).predictions,
            "id",
            "predicted_type",
        )
        for name, log_df in (("first", rough.log()), ("second", relabelled_df))
    )
    assert baseline == retrained and not {None, "Crane"} & {
        predicted for _, predicted in baseline
    }


@pytest.mark.parametrize("known_type", ["Grader", None])
def test_type_inference_handles_single_training_machine(spark, tmp_path, known_type):
    log_df = make_df(
        spark,
        "iot_log",
        [make_log_row(1, 0, type=known_type), make_log_row(2, 0, id=5, location=None)],
    )
    predictions_df = type_inference.train(log_df, str(tmp_path)).predictions
    assert collect_sorted_tuples(predictions_df, "id", "predicted_type") == [
        (1, known_type),
        (5, known_type),
    ]


def test_forecast_halves_persistence_baseline_error(fleet, tmp_path):
    predictions_pdf = fuel_forecast.train(
        fleet.log(), str(tmp_path), TEST_START_DATE
    ).predictions.toPandas()
    test_pdf = predictions_pdf.dropna(subset="actual")
    assert predictions_pdf.forecast.between(0, 100).all() and len(test_pdf) >= 1_000
    assert (test_pdf.actual - test_pdf.forecast).abs().median() <= (
        test_pdf.actual - test_pdf.fuel_level
    ).abs().median() / 2


def test_forecast_does_not_use_future_rows(rough, tmp_path):
    cutoff_filter = col("timestamp") <= timestamp_at(5 * 86_400 + 200)
    full_df, truncated_df = (
        fuel_forecast.train(log_df, str(tmp_path / name), TEST_START_DATE).predictions
        for name, log_df in (
            ("whole", rough.log()),
            ("cut", rough.log().where(cutoff_filter)),
        )
    )
    assert_same_rows(
        full_df.where(cutoff_filter).drop("actual").toArrow(),
        truncated_df.drop("actual").toArrow(),
    )
    actuals_sql = """
        SELECT now.log_id, arg_min(later.fuel_level, later.timestamp) AS actual
        FROM gauge_steps AS now LEFT JOIN gauge_steps AS later
            ON later.id = now.id AND epoch(later.timestamp) - epoch(now.timestamp) BETWEEN 300 AND 330
        WHERE now.day >= '2024-01-13' GROUP BY ALL"""
    assert_same_rows(
        full_df.select("log_id", "actual").toArrow(),
        run_view(actuals_sql, rough.folder),
    )


def test_forecast_falls_back_to_current_level_without_training_data(spark, tmp_path):
    log_df = make_df(
        spark, "iot_log", [make_log_row(1, 0, 50.0), make_log_row(2, 300, 48.0)]
    )
    predictions_df = fuel_forecast.train(
        log_df, str(tmp_path), dt.date(2024, 1, 8)
    ).predictions
    assert collect_sorted_tuples(predictions_df, "log_id", "actual", "forecast") == [
        (1, 48.0, 50.0),
        (2, None, 48.0),
    ]


def test_segments_are_compact_and_reproducible_from_saved_model(fleet, tmp_path):
    segmented_df = segments.train(fleet.log(), str(tmp_path))
    machines_pdf = segmented_df.toPandas()
    features = machines_pdf[["mean_speed", "burn_per_hour"]]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(machines_pdf.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(squared_distances.argmin(axis=1) == machines_pdf.segment) >= 0.98
    assert (
        squared_distances[machines_pdf.index, machines_pdf.segment].sum()
        <= (scaled**2).to_numpy().sum() / 2
    )
    assert collect_sorted_tuples(
        segments.assign(segmented_df.drop("segment"), str(tmp_path))
    ) == collect_sorted_tuples(segmented_df)


def test_assigns_segment_to_single_machine(spark, tmp_path):
    log_df = make_df(
        spark,
        "iot_log",
        [make_log_row(1, 0, 50.0), make_log_row(2, 36, 49.0, north_metres=36)],
    )
    assert collect_sorted_tuples(segments.train(log_df, str(tmp_path))) == [
        (1, pytest.approx(1, rel=1e-4), pytest.approx(100), 0)
    ]
