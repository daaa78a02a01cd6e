"""Parsing and coverage of JSON predictions from an external scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.json_values import (
    parse_json_value,
    extract_string,
    with_parsed_json,
)
from cartloom.operators.joins import join_dimension
from cartloom.operators.ranking import first_row_per_key


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``predictions`` with the parsed class, its confidence and the ``probability`` map.

    The confidence is rounded from its decimal representation, so 0.1235 gives 0.124. Values that
    are not JSON numbers, including quoted numbers, are treated as null.
    """
    reply = F.col("reply")
    category = extract_string(reply, "$.class")
    raw_probabilities = F.try_variant_get(reply, "$.probability", "map<string,variant>")
    confidence_json = F.to_json(F.try_element_at(raw_probabilities, category))
    confidence = F.coalesce(
        confidence_json.try_cast("decimal(38,3)").cast("double"),
        confidence_json.try_cast("double"),
    )
    parsed_columns = {
        "predicted_category": category,
        "prediction_confidence": confidence,
        "probability": F.transform_values(
            raw_probabilities, lambda _, p: F.to_json(p).try_cast("double")
        ),
    }
    parsed_df = with_parsed_json(
        replies, "reply", parse_json_value(F.col("predictions"))
    )
    return parsed_df.withColumns(parsed_columns).drop("reply", "predictions")


def join_latest_predictions(
    replies: DataFrame, features: DataFrame, *group_by: str
) -> DataFrame:
    """Join features to the latest reply per user, or per user and ``group_by`` columns.

    An invalid latest reply never falls back to an older one, so only the latest replies are parsed.
    """
    latest = first_row_per_key(replies, ["user_id", *group_by], [F.desc("reply_id")])
    actuals = features.withColumnRenamed("favorite_category", "actual_category")
    # Force a sort-merge join. Once the variant column is dropped, Spark greatly underestimates the
    # parsed replies and would broadcast them, though they scale with the user count like the features.
    return join_dimension(parse_replies(latest).hint("merge"), actuals, "user_id")


def coverage_by_run(replies: DataFrame) -> DataFrame:
    """Count replies with a predicted class per model version and day. A run with none fails."""
    has_class = F.col("predicted_category").isNotNull()
    runs = parse_replies(replies).groupBy(
        "model_version", F.col("scored_at").cast("date").alias("scored_day")
    )
    return runs.agg(
        F.count("*").alias("replies"),
        F.count_if(has_class).alias("with_class"),
        F.count_distinct(F.when(has_class, F.col("user_id"))).alias("users_covered"),
        F.max("scored_at").alias("ended_at"),
    ).withColumn("passed", F.col("with_class") > 0)
