"""Train, persist and apply the interest model in a warehouse.

Each training run is saved to its own folder and then recorded in the training log. The latest entry
with a model is active, so a run that fails or has no training users keeps the previous model.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.ml import replies
from cartloom.ml.evaluation import Evaluation
from cartloom.ml.model import LABEL_COLUMN, InterestModel, TrainingConfig, fit
from cartloom.operators import loads, reports
from cartloom.operators.changes import BEFORE
from cartloom.plans import direct
from cartloom.plans.data_tests import ValidationResult
from cartloom.plans.derivations import ChangeSets, Derivation
from cartloom.session import ScratchSpace, materialize, run_concurrently
from cartloom.sources.literals import create_literal_df
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import USER_FEATURES, USER_INTEREST_PREDICTIONS

log = logging.getLogger(__name__)

MODELS_PATH = "ml/user_interest_model"
TRAINING_LOG_PATH = f"{MODELS_PATH}/_log"
SCORING_RUNS_PATH = "ml/_scoring_runs"
PREVIEW_ROWS = 10


def train_and_save(
    warehouse: Warehouse,
    features: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    as_of: date | None = None,
) -> dict:
    """Train a model, evaluate it on the holdout set, activate it and return its log entry."""
    log.info("training on rows such as %s", features.take(PREVIEW_ROWS))
    model = fit(features, config)
    model_name = f"model-{uuid.uuid4().hex}"
    model_path = f"{warehouse.root}/{MODELS_PATH}/{model_name}"
    model_writes = [
        lambda: model.forest.save(f"{model_path}/forest"),
        lambda: model.cities.write.parquet(f"{model_path}/cities"),
    ]
    evaluation = Evaluation(model, features)
    overall_metrics, *_ = run_concurrently(
        warehouse.spark,
        evaluation.overall().first,
        lambda: evaluation.by_class().write.parquet(f"{model_path}/classes"),
        *(model_writes if model.forest else ()),
    )
    entry = {
        "trained_at": datetime.now(timezone.utc).isoformat(),
        "as_of": as_of,
        "folder": model_name if model.forest else None,
        "settings": asdict(config),
        "training_users": model.training_users,
        "label_counts": model.label_counts,
        "holdout": overall_metrics.asDict(),
        "holdout_by_class": f"{model_name}/classes",
        "importances": model.importances(),
    }
    warehouse.journal(TRAINING_LOG_PATH).append(entry)
    return entry


def build_classification_report(warehouse: Warehouse, entry: dict) -> DataFrame:
    """Return a training run's holdout metrics and ``training_users`` count for each class."""
    metrics_path = f"{warehouse.root}/{MODELS_PATH}/{entry['holdout_by_class']}"
    class_metrics = warehouse.spark.read.parquet(metrics_path)
    schema = "category string, training_users bigint"
    label_counts = create_literal_df(
        warehouse.spark, schema, entry["label_counts"].items()
    )
    return class_metrics.join(label_counts, "category", "left").fillna(
        {"training_users": 0}
    )


def read_training_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per training run, with its row counts and holdout metrics."""
    rows = [
        (
            entry["trained_at"],
            entry["as_of"],
            entry["training_users"],
            entry["holdout"]["holdout_users"],
            len(entry["label_counts"]),
            entry["holdout"]["majority_share"],
            entry["holdout"]["accuracy"],
        )
        for entry in warehouse.journal(TRAINING_LOG_PATH).notes()
    ]
    schema = (
        "trained_at timestamp, as_of date, training_users bigint, holdout_users bigint, "
        "label_count bigint, majority_share double, accuracy double"
    )
    return create_literal_df(warehouse.spark, schema, rows)


def retrain_weekly(
    warehouse: Warehouse, landed: loads.LandedTables, weeks: int = 3
) -> None:
    """Train on weekly point-in-time snapshots up to the last load day, oldest first."""
    last_day = loads.last_load_day(landed)
    if last_day is None:
        return
    days = [
        last_day - timedelta(weeks=weeks_ago) for weeks_ago in reversed(range(weeks))
    ]
    with ScratchSpace(warehouse.spark) as scratch:
        snapshots = [direct.features(loads.loaded_through(landed, day)) for day in days]
        materialized = run_concurrently(
            warehouse.spark, *(partial(scratch.materialize, df) for df in snapshots)
        )
        for day, features in zip(days, materialized, strict=True):
            train_and_save(warehouse, features, as_of=day)


def has_model(warehouse: Warehouse) -> bool:
    """Return whether any training run has saved a model."""
    return _get_active_model_entry(warehouse) is not None


def load_model(warehouse: Warehouse) -> InterestModel:
    """Load the active model, or an untrained one that makes no predictions if none is saved."""
    return _load_model_from_entry(warehouse, _get_active_model_entry(warehouse))


def scoring(warehouse: Warehouse) -> Derivation:
    """Return the derivation that builds predictions from user features with the active model."""
    entry = _get_active_model_entry(warehouse)
    model = _load_model_from_entry(warehouse, entry)

    def score_changes(
        _warehouse: Warehouse, changes: ChangeSets, _scratch: ScratchSpace
    ) -> DataFrame:
        return model.score(changes[USER_FEATURES].drop(BEFORE))

    model_version = entry["folder"] if entry else "untrained"
    return Derivation(
        USER_INTEREST_PREDICTIONS,
        (USER_FEATURES,),
        model.score,
        score_changes,
        model_version,
    )


def save_replies_as_predictions(warehouse: Warehouse, model_replies: DataFrame) -> None:
    """Overwrite predictions with an external service's latest reply per user, raw and parsed."""
    raw_replies = model_replies.withColumn("raw_prediction", F.col("predictions"))
    predictions = replies.join_latest_predictions(
        raw_replies, warehouse.read(USER_FEATURES)
    )
    warehouse.replace(
        USER_INTEREST_PREDICTIONS,
        predictions.withColumn(LABEL_COLUMN, F.col("actual_category")),
    )


def read_predictions(warehouse: Warehouse) -> DataFrame:
    """Read the predictions table, or return an empty DataFrame if users have not been scored."""
    if not warehouse.exists(USER_INTEREST_PREDICTIONS):
        return create_literal_df(warehouse.spark, reports.PREDICTION_REPORT_SCHEMA)
    return warehouse.read(USER_INTEREST_PREDICTIONS)


def validate_predictions(warehouse: Warehouse) -> ValidationResult:
    """Check that at least one prediction has a class and log the status with the table revision."""
    predictions = read_predictions(warehouse)
    all_null = predictions.dropna(subset="predicted_category").isEmpty()
    entry = {
        "revision": warehouse.revision(USER_INTEREST_PREDICTIONS),
        "status": "failed" if all_null else "succeeded",
    }
    warehouse.journal(SCORING_RUNS_PATH).append(entry)
    return ValidationResult(
        predictions, ["no prediction has a class"] if all_null else []
    )


def validate_replies(model_replies: DataFrame) -> ValidationResult:
    """Report coverage per external scoring run, failing unless the latest run predicted a class."""
    runs = materialize(replies.coverage_by_run(model_replies))
    latest_run = runs.orderBy(F.desc("ended_at"), F.desc("model_version")).first()
    if latest_run is None:
        failures = ["there is no scoring run"]
    elif not latest_run.passed:
        failures = [
            f"run {latest_run.model_version} of {latest_run.scored_day} gave no class"
        ]
    else:
        failures = []
    return ValidationResult(runs.drop("ended_at"), failures)


def _get_active_model_entry(warehouse: Warehouse) -> dict | None:
    entries = warehouse.journal(TRAINING_LOG_PATH).notes()
    return next((entry for entry in reversed(entries) if entry["folder"]), None)


def _load_model_from_entry(warehouse: Warehouse, entry: dict | None) -> InterestModel:
    if entry is None:
        return InterestModel()
    model_path = f"{warehouse.root}/{MODELS_PATH}/{entry['folder']}"
    cities = warehouse.spark.read.parquet(f"{model_path}/cities")
    forest = RandomForestClassificationModel.load(f"{model_path}/forest")
    return InterestModel(entry["label_counts"], cities, forest)
