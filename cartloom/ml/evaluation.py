"""Evaluation of a fitted model on the holdout set."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.ml import metrics
from cartloom.ml.model import InterestModel, get_holdout_users, with_probability_map
from cartloom.sources.literals import create_literal_df


@dataclass(frozen=True)
class Evaluation:
    """Evaluation reports for a model, computed on the holdout users of a feature table."""

    model: InterestModel
    features: DataFrame

    def overall(self) -> DataFrame:
        """Return one row with accuracy, macro scores, log loss and the majority-class baseline."""
        training_count = (
            F.lit(self.model.training_users).cast("bigint").alias("training_users")
        )
        metrics_df = metrics.global_metrics(self._scored)
        return metrics_df.withColumnRenamed("user_count", "holdout_users").select(
            training_count, "*"
        )

    def by_class(self) -> DataFrame:
        """Return precision, recall and F1 for each label in the training or holdout set."""
        return metrics.class_metrics(self._scored, self.model.labels)

    def confusion_matrix(self) -> DataFrame:
        """Count users by actual and predicted category, including zero counts."""
        return metrics.confusion_matrix(self._scored, self.model.labels)

    def importances(self) -> DataFrame:
        """Rank the model's seven features by impurity-based importance."""
        importances = self.model.importances()
        ranked = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        rows = [
            (feature, importances[feature], rank)
            for rank, feature in enumerate(ranked, 1)
        ]
        schema = "feature string, importance double, importance_rank int"
        return create_literal_df(self.features.sparkSession, schema, rows)

    @cached_property
    def _scored(self) -> DataFrame:
        return with_probability_map(self.model.score(get_holdout_users(self.features)))
