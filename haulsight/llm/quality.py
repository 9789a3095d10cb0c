"""Score documents for quality and toxicity from a small labelled set using co-training (Blum and Mitchell, 1998).

Each label has one classifier per view (:mod:`haulsight.llm.quality_views`). In each round, both classifiers score
all unlabelled documents, and each one's most confident predictions are added to the shared training set as
pseudo-labels. Finally, each view is calibrated on held-out labels and their log odds are combined.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, when, xxhash64

from haulsight.llm.arrays import split_batches, map_to_columns
from haulsight.llm.quality_views import VIEWS, extract_views
from haulsight.llm.sparse_logistic import SparseLogistic, prior_log_odds, sigmoid
from haulsight.llm.staging import stage
from haulsight.operators.rows import union_all

LABELS = ("quality", "toxic")

_COMBINED_VIEW = "combined"
_CHUNK_BYTES = 4 * 2**20
_MODEL_SCHEMA = "label string, view string, features array<bigint>, weights array<double>, intercept double"

Classifiers = Mapping[tuple[str, str], SparseLogistic]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. Training uses at most ``max_labelled + 4 * exchanges * offers`` documents."""

    # Larger labelled sets are downsampled to this size by a hash of ``doc_id``.
    max_labelled: int = 10_000
    exchanges: int = 2
    # Maximum pseudo-labels per view, label and round, split between the classes in proportion to the class prior.
    offers: int = 500
    # Minimum probability for a view to propose a pseudo-label, or to veto the other view's.
    confidence: float = 0.95
    # One in this many labelled documents is held out for calibration.
    calibrate_on: int = 5


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier for each label and view, plus each label's prior log odds."""

    classifiers: Classifiers
    priors: Mapping[str, float]

    @classmethod
    def learn(
        cls,
        views: DataFrame,
        labels: DataFrame,
        config: CoTrainingConfig = CoTrainingConfig(),
    ) -> "QualityModel":
        """Co-train on the output of :func:`extract_views`, which is scanned several times and should be staged.

        ``labels`` has ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1. Null labels are ignored. Conflicting
        labels are resolved by majority vote, and ties are left unlabelled. Documents are deduplicated by content.
        If a label has only one class, that class is always predicted. If it has no examples, its score is 0.5.
        """
        votes = (
            expr(f"int(nullif(sign(avg(double({label})) - 0.5), 0) > 0) AS {label}")
            for label in LABELS
        )
        labelled = stage(
            labels.groupBy("doc_id").agg(*votes).dropna(how="all", subset=list(LABELS))
        )
        matched = labelled.join(views, "doc_id", "left_semi")
        seed_set = _collect_views(
            matched.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_labelled),
            views,
        )
        sample = _TrainingSample(
            seed_set,
            np.arange(config.calibrate_on - 1, len(seed_set), config.calibrate_on),
        )
        priors = {label: prior_log_odds(sample.answers(label)) for label in LABELS}

        for _ in range(config.exchanges):
            classifiers = {
                (label, view): sample.fit(label, view)
                for label in LABELS
                for view in VIEWS
            }
            new_rows = _collect_views(
                _select_pseudo_labels(
                    views, labelled, cls(classifiers, priors), config
                ),
                views,
            )
            if not len(new_rows):
                break
            sample = _TrainingSample(
                pa.concat_tables([sample.table, new_rows.cast(seed_set.schema)]),
                sample.held_out,
            )
            labelled = labelled.unionByName(
                views.sparkSession.createDataFrame(new_rows.select(labelled.columns))
            )
        final = {
            (label, view): sample.fit(label, view, finally_on_all=True)
            for label in LABELS
            for view in VIEWS
        }
        return cls(final, priors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        classifiers = {
            (label, view): SparseLogistic(
                np.array(features, np.int64), np.array(weights), intercept
            )
            for label, view, features, weights, intercept in spark.read.schema(
                _MODEL_SCHEMA
            )
            .parquet(path)
            .collect()
        }
        priors = {
            label: classifiers.pop((label, _COMBINED_VIEW)).intercept
            for label in LABELS
        }
        return cls(classifiers, priors)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        classifiers = self.classifiers.items()
        rows = [
            (*key, model.features.tolist(), model.weights.tolist(), model.intercept)
            for key, model in classifiers
        ]
        rows += [
            (label, _COMBINED_VIEW, [], [], prior)
            for label, prior in self.priors.items()
        ]
        spark.createDataFrame(rows, _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    def score(self, views: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, combined and per-view ``quality`` and ``toxic`` probabilities, and ``keep``.

        ``keep`` is true when ``quality`` is at least 0.5 and ``toxic`` is at most 0.5.
        """
        score_columns = [
            *LABELS,
            *(f"{label}_by_{view}" for label in LABELS for view in VIEWS),
        ]
        schema = ", ".join(
            ["doc_id bigint", *(f"{name} double" for name in score_columns)]
        )
        scored = map_to_columns(
            views,
            partial(_score_batches, classifiers=self.classifiers, priors=self.priors),
            schema,
        )
        return scored.withColumn(
            "keep", (col("quality") >= 0.5) & (col("toxic") <= 0.5)
        )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on ``labels`` and score every row of ``documents``, including duplicates and rows with a null ID."""
    views = stage(extract_views(documents))
    return QualityModel.learn(views, labels, config).score(views)


@dataclass(frozen=True)
class _TrainingSample:
    """The views and labels of the training documents. ``held_out`` indexes only human-labelled rows."""

    table: pa.Table
    held_out: np.ndarray

    def answers(self, label: str) -> np.ndarray:
        """Return each row's target, or NaN if it is unlabelled or duplicates an earlier labelled row's content."""
        targets = self.table[label].to_numpy().astype(np.float64)
        seen = set()
        for row in np.flatnonzero(~np.isnan(targets)):
            content_hash = xxhash.xxh3_64_intdigest(
                self.table["content"][row].as_buffer()
            )
            targets[row] = np.nan if content_hash in seen else targets[row]
            seen.add(content_hash)
        return targets

    def fit(
        self, label: str, view: str, finally_on_all: bool = False
    ) -> SparseLogistic:
        targets = self.answers(label)
        train_targets = targets.copy()
        train_targets[self.held_out] = np.nan
        model = SparseLogistic.fit(self.table[view], train_targets)
        calibration_rows = self.held_out[~np.isnan(targets[self.held_out])]
        log_odds = model.log_odds(self.table[view])[calibration_rows]
        if finally_on_all:
            model = SparseLogistic.fit(self.table[view], targets)
        return model.calibrated(
            log_odds, targets[calibration_rows], prior_log_odds(targets)
        )


def _collect_views(labelled: DataFrame, views: DataFrame) -> pa.Table:
    """Collect the views of ``labelled``, which must be bounded by a limit, in an order independent of partitioning."""
    return views.join(broadcast(stage(labelled)), "doc_id").toArrow().sort_by("doc_id")


def _select_pseudo_labels(
    views: DataFrame, labelled: DataFrame, model: QualityModel, config: CoTrainingConfig
) -> DataFrame:
    """Return ``doc_id`` and each view's most confident pseudo-labels, skipping labels a document already has."""
    propose = partial(
        _propose_labels, classifiers=model.classifiers, confidence=config.confidence
    )
    candidates = map_to_columns(
        views,
        propose,
        "doc_id bigint, label string, view string, answer int, sureness double",
    )
    existing_labels = labelled.unpivot(
        "doc_id", list(LABELS), "label", "answer"
    ).dropna()
    candidates = stage(
        candidates.filter("doc_id IS NOT NULL").join(
            existing_labels, ["doc_id", "label"], "left_anti"
        )
    )

    def select_top(label: str, view: str, target: int) -> DataFrame:
        class_prior = sigmoid(model.priors[label] if target else -model.priors[label])
        subset = candidates.filter(
            (col("label") == label) & (col("view") == view) & (col("answer") == target)
        )
        return subset.orderBy(desc("sureness"), "doc_id").limit(
            int(config.offers * class_prior)
        )

    selected = union_all(
        select_top(label, view, target)
        for label, view in model.classifiers
        for target in (0, 1)
    )
    label_columns = (
        F.max(when(col("label") == label, col("answer"))).alias(label)
        for label in LABELS
    )
    return selected.groupBy("doc_id").agg(*label_columns)


def _predict_log_odds(
    batches, classifiers: Classifiers
) -> Iterator[tuple[pa.Array, dict[tuple[str, str], np.ndarray]]]:
    for batch in split_batches(batches, "content", _CHUNK_BYTES):
        log_odds = {
            (label, view): model.log_odds(batch[view])
            for (label, view), model in classifiers.items()
        }
        yield batch["doc_id"], log_odds


def _propose_labels(
    batches, classifiers: Classifiers, confidence: float
) -> Iterator[list]:
    threshold = np.log(confidence / (1 - confidence))
    for doc_ids, log_odds in _predict_log_odds(batches, classifiers):
        for label in LABELS:
            for view, other_view in (VIEWS, VIEWS[::-1]):
                logits = log_odds[label, view]
                other_logits = log_odds[label, other_view]
                rows = np.flatnonzero(
                    (np.abs(logits) >= threshold)
                    & (other_logits * np.sign(logits) > -threshold)
                )
                predictions = (logits[rows] > 0).astype(np.int32)
                yield [
                    doc_ids.take(rows),
                    [label] * len(rows),
                    [view] * len(rows),
                    predictions,
                    np.abs(logits[rows]),
                ]


def _score_batches(
    batches, classifiers: Classifiers, priors: Mapping[str, float]
) -> Iterator[list]:
    """Yield combined and per-view probabilities. Each view's log odds include the prior, which is counted only once."""
    for doc_ids, log_odds in _predict_log_odds(batches, classifiers):
        combined = [
            priors[label] + sum(log_odds[label, view] - priors[label] for view in VIEWS)
            for label in LABELS
        ]
        per_view = [log_odds[label, view] for label in LABELS for view in VIEWS]
        yield [doc_ids, *map(sigmoid, combined + per_view)]
