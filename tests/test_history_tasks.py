"""Tests that month-end history rebuilds scale by task count, not task size, as data grows."""

from cartloom.operators import history
from cartloom.session import tune_partitions_for_carts
from tests.helpers import generate_shop, get_shuffle_partition_sizes


def test_cart_line_intervals_use_one_shuffle(spark):
    intervals_df = history.build_monthly_intervals(
        "carts", generate_shop(spark)["carts"], ["user_id", "quantity"]
    )
    assert (
        len(
            get_shuffle_partition_sizes(
                intervals_df.selectExpr("quantity", "year(until)")
            )
        )
        == 1
    )


def test_skew_join_threshold_is_twice_advisory_partition_size(spark):
    session = spark.newSession()
    tune_partitions_for_carts(session, 0)
    advisory_size = session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    skew_threshold = session.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    assert (advisory_size, skew_threshold) == ("16m", "32m")
