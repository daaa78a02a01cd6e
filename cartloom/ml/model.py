"""A random forest that predicts a user's favourite category from purchase metrics and city.

City is target-encoded as the label distribution of its training users, smoothed towards the global
distribution. Smaller cities are smoothed more, and unseen cities get the global distribution. Labels
are assigned round-robin to a fixed number of buckets in frequency order, so every label contributes
and common ones stay separate, while the feature count stays bounded as cities and labels are added.

The features summarise the same purchases that define the label, so the model describes a user's
current preference; it is evaluated on holdout users, not on future purchases.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import join_null_safe
from cartloom.session import cached, materialize
from cartloom.sources.literals import literal_array

LABEL_COLUMN = "favorite_category"
NUMERIC_FEATURES = (
    "total_orders",
    "total_items_purchased",
    "total_spend",
    "avg_item_spend",
    "avg_order_value",
    "unique_categories_bought",
)
HOLDOUT_MODULUS = 5
CITY_INPUTS = 16
PREDICTION_SCHEMA = "struct<class:string,probability:map<string,double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and partitioning.

    A city's encoding is smoothed as if it had ``prior_users`` extra users with the global label
    distribution. Training uses one partition per ``users_per_task`` users, and at least
    ``fewest_tasks``. Partitioning is set here rather than derived from the cluster because the
    forest's sampling depends on it.
    """

    trees: int = 12
    max_depth: int = 6
    min_leaf_users: int = 5
    prior_users: float = 20.0
    users_per_task: int = 20_000
    fewest_tasks: int = 8
    seed: int = 7


@dataclass(frozen=True)
class InterestModel:
    """A fitted model. If the training set was empty, it has no labels and predicts null."""

    label_counts: dict[str, int] = field(default_factory=dict)
    cities: DataFrame | None = None
    forest: RandomForestClassificationModel | None = None

    @property
    def labels(self) -> list[str]:
        """The categories that can be predicted, in class index order."""
        return sorted(self.label_counts)

    @property
    def city_inputs(self) -> dict[str, int]:
        """The bucket index of each label in the city encoding."""
        by_frequency = sorted(self.labels, key=self.label_counts.get, reverse=True)
        return {label: rank % CITY_INPUTS for rank, label in enumerate(by_frequency)}

    @property
    def overall_shares(self) -> list[float]:
        """The global share of each bucket, used as the encoding for unseen cities."""
        bucket_counts = Counter()
        for label, bucket in self.city_inputs.items():
            bucket_counts[bucket] += self.label_counts[label]
        return [count / self.training_users for count in bucket_counts.values()]

    @property
    def training_users(self) -> int:
        """The number of users in the training set."""
        return sum(self.label_counts.values())

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``predictions``: the class and label probabilities, null if a numeric feature is null.

        Also adds the actual category, predicted category and confidence as columns for SQL consumers.
        """
        category = F.col("predictions.class")
        confidence = F.round(F.try_element_at("predictions.probability", category), 3)
        return self._with_predictions(features).withColumns(
            {
                "actual_category": F.col(LABEL_COLUMN),
                "predicted_category": category,
                "prediction_confidence": confidence,
            }
        )

    def _with_predictions(self, features: DataFrame) -> DataFrame:
        if self.forest is None:
            return features.withColumn(
                "predictions", F.lit(None).cast(PREDICTION_SCHEMA)
            )
        labels = literal_array(self.labels, "string")
        probabilities = F.slice(vector_to_array("_probability"), 1, len(self.labels))
        argmax = F.array_position("_chances", F.array_max("_chances")).cast("int")
        prediction = F.struct(
            F.element_at(labels, argmax).alias("class"),
            F.map_from_arrays(labels, "_chances").alias("probability"),
        )
        scored = self.forest.transform(self.with_inputs(features)).withColumn(
            "_chances", probabilities
        )
        predictions = F.when(_has_numeric_features(), prediction).alias("predictions")
        return scored.select(*features.columns, predictions)

    def importances(self) -> dict[str, float]:
        """Return each feature's impurity-based importance; all 0 if the forest has no splits."""
        scores = (
            self.forest.featureImportances.toArray()
            if self.forest
            else [0.0] * len(NUMERIC_FEATURES)
        )
        numeric_scores = {
            name: float(score) for name, score in zip(NUMERIC_FEATURES, scores)
        }
        return {**numeric_scores, "city": float(sum(scores[len(NUMERIC_FEATURES) :]))}

    def with_inputs(self, features: DataFrame) -> DataFrame:
        """Add the ``_inputs`` vector: the six numeric features followed by the city encoding."""
        priors = literal_array(self.overall_shares, "double")
        numeric = F.array(
            *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in NUMERIC_FEATURES]
        )
        vector = array_to_vector(F.concat(numeric, F.coalesce("shares", priors)))
        return join_null_safe(features, self.cities, ["city"], "left").withColumn(
            "_inputs", vector
        )


def training_users(features: DataFrame) -> DataFrame:
    """Return the training split of labelled users with no null numeric features."""
    return features.filter(_is_usable() & (F.col("user_id") % HOLDOUT_MODULUS != 0))


def get_holdout_users(features: DataFrame) -> DataFrame:
    """Return the holdout split of labelled users with no null numeric features."""
    return features.filter(_is_usable() & (F.col("user_id") % HOLDOUT_MODULUS == 0))


def fit(
    features: DataFrame, config: TrainingConfig = TrainingConfig()
) -> InterestModel:
    """Fit on the training split. ``features`` is read several times, so it should be materialized.

    The forest samples by row position, so rows are first partitioned and sorted by user id. The
    model then depends only on the training users, not on the cluster or the table's file layout.
    """
    train_df = training_users(features)
    label_counts = dict(train_df.groupBy(LABEL_COLUMN).count().collect())
    if not label_counts:
        return InterestModel()
    unfitted = InterestModel(label_counts)
    labels = unfitted.labels

    label_index = (
        F.array_position(literal_array(labels, "string"), F.col(LABEL_COLUMN)) - 1
    ).cast("int")
    cities = _compute_city_shares(train_df, unfitted, label_index, config.prior_users)
    unfitted = replace(unfitted, cities=materialize(cities))

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}}
    num_partitions = max(
        config.fewest_tasks, math.ceil(unfitted.training_users / config.users_per_task)
    )
    examples = (
        unfitted.with_inputs(train_df)
        .repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .select(
            "_inputs",
            label_index.cast("double").alias("_label", metadata=label_metadata),
        )
    )
    classifier = RandomForestClassifier(
        featuresCol="_inputs",
        labelCol="_label",
        probabilityCol="_probability",
        predictionCol="_prediction",
        rawPredictionCol="_votes",
        numTrees=config.trees,
        maxDepth=config.max_depth,
        minInstancesPerNode=config.min_leaf_users,
        featureSubsetStrategy="0.5",
        seed=config.seed,
    )
    with cached(examples):
        # copy() drops the training summary. The summary references the session, which cannot be
        # serialized to tasks once any of its jobs has observed metrics, as every merge does.
        return replace(unfitted, forest=classifier.fit(examples).copy())


def with_probability_map(predictions: DataFrame) -> DataFrame:
    """Extract the ``probability`` map that the metrics expect from the output of ``score``."""
    unpacked = predictions.withColumn("probability", F.col("predictions.probability"))
    return unpacked.drop("predictions", LABEL_COLUMN)


def _compute_city_shares(
    train_df: DataFrame, model: InterestModel, label_index: Column, prior_users: float
) -> DataFrame:
    """Compute each city's smoothed ``shares``. ``label_index`` indexes into ``model.labels``."""
    buckets = literal_array(map(model.city_inputs.get, model.labels), "int")
    bucket_counts = train_df.groupBy(
        "city", F.get(buckets, label_index).alias("place")
    ).count()
    cities = bucket_counts.groupBy("city").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "count"))).alias("counts"),
        F.sum("count").alias("users"),
    )

    def smooth_share(prior: Column, bucket: Column) -> Column:
        user_count = F.zeroifnull(F.try_element_at("counts", bucket))
        return (user_count + prior_users * prior) / (F.col("users") + prior_users)

    shares = F.transform(literal_array(model.overall_shares, "double"), smooth_share)
    return cities.select("city", shares.alias("shares"))


def _has_numeric_features() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES))


def _is_usable() -> Column:
    return F.col(LABEL_COLUMN).isNotNull() & _has_numeric_features()
