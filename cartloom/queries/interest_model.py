"""Queries that train, evaluate and apply the model that predicts each user's favourite category."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.ml import drift
from cartloom.ml.evaluation import Evaluation
from cartloom.ml.model import fit
from cartloom.operators import loads, reports
from cartloom.plans import direct, modelling
from cartloom.queries.common import create_warehouse, report_validation
from cartloom.session import materialize, run_concurrently
from cartloom.sources.inputs import read_landed
from cartloom.tables import USER_FEATURES, USER_INTEREST_PREDICTIONS


def interest_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model; return training, holdout and correct prediction counts per label."""
    warehouse = create_warehouse(spark)
    entry = modelling.train_and_save(warehouse, _build_features(spark, folder))
    return modelling.build_classification_report(warehouse, entry).select(
        "category",
        "training_users",
        F.col("support").alias("holdout_users"),
        F.col("correct").alias("holdout_correct"),
    )


def interest_model_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score every user with a newly trained model and write the predictions table."""
    features = _build_features(spark, folder)
    warehouse = create_warehouse(spark)
    warehouse.replace(USER_INTEREST_PREDICTIONS, fit(features).score(features))
    return reports.compare_predictions_to_actuals(modelling.read_predictions(warehouse))


def interest_model_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision, recall and F1 per category on the holdout set."""
    return _train_and_evaluate(spark, folder).by_class()


def interest_model_global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall holdout metrics along with the majority-class baseline."""
    return _train_and_evaluate(spark, folder).overall()


def interest_model_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout users by actual and predicted category."""
    return _train_and_evaluate(spark, folder).confusion_matrix()


def interest_model_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the model's seven features by split gain."""
    return _train_and_evaluate(spark, folder).importances()


def interest_model_rescore(
    spark: SparkSession, folder: str, fail: bool = False
) -> DataFrame:
    """Score the current features with the previous week's saved model.

    If ``fail`` is set, raise when no users are scored.
    """
    warehouse = create_warehouse(spark)
    landed = read_landed(spark, folder)

    def train_on_previous_week() -> DataFrame:
        features = materialize(_build_previous_week_features(landed))
        modelling.train_and_save(warehouse, features)
        return features.select("user_id", F.lit(False).alias("is_new"))

    existing_users, _ = run_concurrently(
        spark,
        train_on_previous_week,
        lambda: warehouse.replace(USER_FEATURES, direct.features(landed)),
    )
    modelling.scoring(warehouse).rebuild(warehouse)
    predictions = report_validation(modelling.validate_predictions(warehouse), fail)
    joined = predictions.join(existing_users, "user_id", "left").fillna(
        {"is_new": True}
    )
    return joined.select(
        "user_id",
        "actual_category",
        "is_new",
        "predicted_category",
        "prediction_confidence",
    )


def interest_model_weekly_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on point-in-time data for each of the last three weeks and return the training log."""
    warehouse = create_warehouse(spark)
    modelling.retrain_weekly(warehouse, read_landed(spark, folder))
    return modelling.read_training_log(warehouse).drop("trained_at")


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure week-over-week drift in each feature to help decide when to retrain."""
    landed = read_landed(spark, folder)
    return drift.compute_feature_drift(
        _build_previous_week_features(landed), direct.features(landed)
    )


def _build_features(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(direct.features(read_landed(spark, folder)))


def _build_previous_week_features(landed: loads.LandedTables) -> DataFrame:
    latest_day = loads.last_load_day(landed)
    return direct.features(
        loads.loaded_through(landed, latest_day and latest_day - timedelta(weeks=1))
    )


def _train_and_evaluate(spark: SparkSession, folder: str) -> Evaluation:
    features = _build_features(spark, folder)
    return Evaluation(fit(features), features)
