"""Detection of cart ownership conflicts and of user accounts linked by shared carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.components import contract_to_stars
from cartloom.operators.joins import join_dimension
from cartloom.operators.ranking import top_n_per_key


def first_sightings(cart_records: DataFrame) -> DataFrame:
    """Return the earliest load time of each cart-user pair across all cart versions."""
    return (
        cart_records.dropna(subset=["id", "user_id"])
        .groupBy(F.col("id").alias("cart_id"), "user_id")
        .agg(F.min("loaded_at").alias("first_seen"))
    )


def owner_alerts(sightings: DataFrame) -> DataFrame:
    """Return carts with multiple users and the time at which the second user was first seen."""
    user_counts = sightings.groupBy("cart_id").agg(F.count("*").alias("user_count"))
    conflicts = join_dimension(
        sightings, user_counts.filter(F.col("user_count") > 1), "cart_id"
    )
    first_two_users = top_n_per_key(
        conflicts, ["cart_id"], [F.asc("first_seen")], 2, "arrival"
    )
    return first_two_users.filter(F.col("arrival") == 2).select(
        "cart_id", "user_count", F.col("first_seen").alias("conflict_at")
    )


def find_linked_user_groups(sightings: DataFrame) -> DataFrame:
    """Find connected components of users who share carts, labelled by their minimum user id.

    Each user of a cart gets one edge to the cart's minimum user id. This yields the same
    components as generating an edge for every pair of users.
    """
    cart_users = sightings.select("cart_id", F.col("user_id").alias("high"))
    shared_carts = (
        cart_users.groupBy("cart_id")
        .agg(F.min("high").alias("low"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = join_dimension(cart_users, shared_carts, "cart_id").filter(
        F.col("high") > F.col("low")
    )
    members = contract_to_stars(edges.select("high", "low")).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("user_id", F.col("group_id"))
    return join_dimension(members, group_sizes, "group_id").unionByName(roots)
