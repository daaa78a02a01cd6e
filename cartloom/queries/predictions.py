"""Queries over the predictions returned by an external scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.ml import metrics, replies
from cartloom.operators import reports
from cartloom.plans import dashboard, direct, modelling, refresh
from cartloom.plans.derivations import ONE_OFF_DERIVATIONS
from cartloom.queries.common import create_warehouse, report_validation
from cartloom.sources.inputs import has_input, read_input, read_landed
from cartloom.sources.literals import create_literal_df


def parse_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw reply into a predicted category and confidence score."""
    parsed = replies.parse_replies(read_input(spark, folder, "model_replies"))
    return parsed.select(
        "reply_id", "user_id", "predicted_category", "prediction_confidence"
    )


def prediction_coverage_check(
    spark: SparkSession, folder: str, fail: bool = False
) -> DataFrame:
    """Check that each scoring run produced predictions.

    If ``fail`` is set, raise when the latest run produced none.
    """
    return report_validation(
        modelling.validate_replies(read_input(spark, folder, "model_replies")), fail
    )


def dashboard_prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest prediction and actual favourite, or no rows if none are scored."""
    if not has_input(spark, folder, "model_replies"):
        return create_literal_df(spark, reports.PREDICTION_REPORT_SCHEMA)
    features = direct.features(read_landed(spark, folder))
    predictions = replies.join_latest_predictions(
        read_input(spark, folder, "model_replies"), features
    )
    return reports.build_prediction_report(predictions)


def dashboard_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tables, save predictions, then publish the four panels for SQL and return them."""
    warehouse = create_warehouse(spark)
    refresh.full_refresh(warehouse, read_landed(spark, folder), ONE_OFF_DERIVATIONS)
    if has_input(spark, folder, "model_replies"):
        modelling.save_replies_as_predictions(
            warehouse, read_input(spark, folder, "model_replies")
        )
    dashboard.publish(warehouse)
    return dashboard.read_published_panels(warehouse)


def prediction_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by actual favourite category and latest predicted category."""
    return metrics.confusion_counts(_judged(spark, folder))


def prediction_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision, recall and F1 per category, using each user's latest prediction."""
    return metrics.class_metrics(_judged(spark, folder))


def prediction_global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return accuracy, macro F1 and log loss for each model version."""
    overall = metrics.global_metrics(
        _judged(spark, folder, "model_version"), "model_version"
    )
    return overall.select(
        "model_version", "user_count", "accuracy", "macro_f1", "log_loss"
    )


def prediction_auc_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-vs-rest AUC for each category."""
    return metrics.auc_by_class(_judged(spark, folder))


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare prediction confidence with observed accuracy for each model version."""
    return metrics.calibration(_judged(spark, folder, "model_version"), "model_version")


def _judged(spark: SparkSession, folder: str, *by: str) -> DataFrame:
    """Return users with both a ground-truth label and a predicted class in their latest reply."""
    labels = direct.labels(read_landed(spark, folder))
    predictions = replies.join_latest_predictions(
        read_input(spark, folder, "model_replies"), labels, *by
    )
    return metrics.filter_evaluable(predictions)
