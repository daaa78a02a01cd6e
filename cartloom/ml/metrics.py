"""Classification metrics for predictions from the built-in model or an external service.

The input is scored users: rows with ``actual_category``, ``predicted_category`` and a ``probability``
map. A missing prediction counts as incorrect; use ``filter_evaluable`` to exclude those users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import union_by_name
from cartloom.operators.ranking import with_exclusive_running_total
from cartloom.session import materialize
from cartloom.sources.literals import literal_array, create_literal_df

MIN_PROBABILITY = 1e-15
_CONFUSION_KEYS = ["actual_category", "predicted_category"]


def filter_evaluable(scored: DataFrame) -> DataFrame:
    """Keep the users that have both an actual and a predicted category."""
    return scored.dropna(subset=_CONFUSION_KEYS)


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Count users for each observed pair of actual and predicted category."""
    return scored.groupBy(*_CONFUSION_KEYS).agg(F.count("*").alias("user_count"))


def confusion_matrix(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per actual category and model label, including zero counts."""
    entry = F.when(
        F.col("predicted_category").isNotNull(),
        F.struct(*_CONFUSION_KEYS[1:], "user_count"),
    )
    by_actual = confusion_counts(scored).groupBy("actual_category")
    matrix_rows = by_actual.agg(
        F.map_from_entries(F.collect_list(entry)).alias("guesses"),
        F.sum("user_count").alias("actual_total"),
    )

    def build_cell(label: Column) -> Column:
        user_count = F.zeroifnull(F.try_element_at("guesses", label))
        return F.struct(
            label.alias("predicted_category"), user_count.alias("user_count")
        )

    cells = F.transform(literal_array(labels, "string"), build_cell)
    return matrix_rows.select("actual_category", F.inline(cells), "actual_total")


def class_metrics(scored: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each category in the data or in ``labels``."""
    labels_df = create_literal_df(
        scored.sparkSession, "category string", [[label] for label in labels]
    )
    return _aggregate_per_class(
        union_by_name([_unpivot_categories(scored), labels_df])
    ).drop("loss")


def global_metrics(scored: DataFrame, *group_by: str) -> DataFrame:
    """Compute metrics overall or per group. Macro scores average over the actual categories."""
    user_count = F.sum("support")
    classes = _aggregate_per_class(
        _unpivot_categories(scored, *group_by), *group_by
    ).filter(F.col("support") > 0)
    return classes.groupBy(*group_by).agg(
        F.coalesce(user_count, F.lit(0)).alias("user_count"),
        (F.max("support") / user_count).alias("majority_share"),
        (F.sum("correct") / user_count).alias("accuracy"),
        F.avg("precision_score").alias("macro_precision"),
        F.avg("recall_score").alias("macro_recall"),
        F.avg("f1_score").alias("macro_f1"),
        (F.sum("loss") / user_count).alias("log_loss"),
    )


def calibration(scored: DataFrame, *group_by: str) -> DataFrame:
    """Compare mean confidence with accuracy in ten equal-width ``prediction_confidence`` bins."""
    confidence = F.col("prediction_confidence")
    confidence_bin = (F.least(F.floor(confidence * 10), F.lit(9)) / 10).alias(
        "confidence_from"
    )
    correct_count = F.count_if(F.col("actual_category") == F.col("predicted_category"))
    return (
        scored.filter(confidence.between(0, 1))
        .groupBy(*group_by, confidence_bin)
        .agg(
            F.count("*").alias("user_count"),
            F.avg(confidence).alias("mean_confidence"),
            (correct_count / F.count("*")).alias("accuracy"),
        )
    )


def _unpivot_categories(scored: DataFrame, *group_by: str) -> DataFrame:
    """Unpivot each user into one row for the actual category and one for the predicted category."""
    actual, predicted = map(F.col, _CONFUSION_KEYS)
    actual_probability = F.greatest(
        F.try_element_at("probability", actual), F.lit(MIN_PROBABILITY)
    )
    unpivoted = scored.select(
        *group_by,
        F.posexplode(F.array(actual, predicted)).alias("as_prediction", "category"),
        (actual == predicted).alias("right"),
        (-F.log(actual_probability)).alias("loss"),
    )
    return unpivoted.dropna(subset="category")


def _aggregate_per_class(unpivoted: DataFrame, *group_by: str) -> DataFrame:
    is_actual = F.col("as_prediction") == 0
    support, predicted, correct = map(F.col, ("support", "predicted", "correct"))
    counts = unpivoted.groupBy(*group_by, "category").agg(
        F.count_if(is_actual).alias("support"),
        F.count_if(~is_actual).alias("predicted"),
        F.count_if(is_actual & F.col("right")).alias("correct"),
        F.sum(F.when(is_actual, F.col("loss"))).alias("loss"),
    )
    return counts.withColumns(
        {
            "precision_score": _safe_divide(correct, predicted),
            "recall_score": _safe_divide(correct, support),
            "f1_score": _safe_divide(2 * correct, predicted + support),
        }
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def auc_by_class(scored: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each actual category.

    Positive-negative pairs are counted without a cross join: each positive outranks the negatives
    with a lower score and ties with those with an equal score. Users with no probability for a
    category score 0; their count is derived by subtracting the users that have one from the total.
    """
    users = materialize(scored.select("actual_category", "probability"))
    total_users = users.agg(F.count("*")).scalar()
    classes = materialize(
        users.groupBy(F.col("actual_category").alias("category"))
        .agg(F.count("*").alias("positives"))
        .withColumn("negatives", total_users - F.col("positives"))
    )
    is_positive = (F.col("category") == F.col("actual_category")).cast("bigint")
    nonzero_scores = (
        users.select(
            "actual_category", F.explode("probability").alias("category", "score")
        )
        .filter(F.col("score") != 0)
        .select("category", "score", is_positive.alias("positive"))
    )
    # All users are first counted at score 0. Each nonzero score adds +1 at that score and -1 at 0.
    signed_scores = F.array(
        F.struct("score", F.lit(1)), F.struct(F.lit(0.0).alias("score"), F.lit(-1))
    )
    deltas = nonzero_scores.select(
        "category", "positive", F.inline(signed_scores).alias("score", "sign")
    ).select(
        "category",
        "score",
        (F.col("sign") * F.col("positive")).alias("positives"),
        (F.col("sign") * (1 - F.col("positive"))).alias("negatives"),
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    by_score = union_by_name([deltas, classes.withColumn("score", F.lit(0.0))]).groupBy(
        "category", "score"
    )
    ranked = with_exclusive_running_total(
        by_score.agg(*totals), "category", "score", "negatives", "beaten"
    )

    positives = F.col("positives")
    negatives = F.col("negatives")
    # Twice this score's contribution to the Mann-Whitney U statistic, so ties stay integers.
    doubled_u = positives.cast("decimal(19,0)") * (2 * F.col("beaten") + negatives)
    auc = F.try_divide(F.col("half_wins").cast("double"), 2.0 * positives * negatives)
    return (
        ranked.groupBy("category")
        .agg(*totals, F.sum(doubled_u).alias("half_wins"))
        .filter(positives > 0)
        .select("category", "positives", "negatives", auc.alias("auc"))
    )
