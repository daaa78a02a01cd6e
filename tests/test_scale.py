"""Check the physical plan properties needed to handle large and skewed inputs."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartloom import tables
from cartloom.operators import customers, history, loads, staging
from cartloom.operators.joins import semi_join, join_dimension
from cartloom.operators.ranking import with_exclusive_running_total
from cartloom.plans import landing
from cartloom.plans.refresh import apply_batch, full_refresh, replace_staged
from cartloom.queries import predictions, quality, reports
from cartloom.session import materialize
from cartloom.sources.inputs import read_input, read_landed
from cartloom.sources.literals import create_literal_df
from tests.helpers import (
    LARGE_SCALE_CONF,
    cart,
    files,
    get_final_plan,
    make_input_df,
    count_spark_jobs,
    landed,
    product,
    settings,
    collect_tuples,
    user,
)

NUM_ROWS = 120_000


@pytest.mark.parametrize(
    "join",
    [
        lambda facts, dimension: join_dimension(facts, dimension, "key"),
        lambda facts, dimension: join_dimension(facts, dimension, "key", "left"),
        lambda facts, dimension: semi_join(facts, dimension.select("key")),
    ],
)
def test_skewed_join_key_is_split_across_partitions(spark, join):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    facts = spark.range(NUM_ROWS, numPartitions=16).select(
        skewed_key.alias("key"), F.rand(1).alias("noise")
    )
    dimension = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join(facts, dimension).withColumn("task", F.spark_partition_id())
        partitions = (
            joined_df.groupBy("task")
            .agg(F.count("*").alias("rows"), F.sum("noise"))
            .collect()
        )
    assert sum(partition.rows for partition in partitions) == NUM_ROWS
    assert max(partition.rows for partition in partitions) < NUM_ROWS / 10


def test_running_totals_are_correct_across_range_partitions(spark):
    skewed_key = F.when(F.col("id") % 4 > 0, "big")
    df = spark.range(20_000).select(
        skewed_key.alias("key"), "id", (F.col("id") % 7).alias("value")
    )
    with settings(spark, LARGE_SCALE_CONF):
        totals = with_exclusive_running_total(df, "key", "id", "value", "before")
    assert len(totals.inputFiles()) > 2
    expected_totals = {"big": 0, None: 0}
    for _, group, value, exclusive_total in collect_tuples(
        totals, "id", "key", "value", "before"
    ):
        assert exclusive_total == expected_totals[group]
        expected_totals[group] += value


def test_staging_partially_deduplicates_before_shuffle(spark, odd_folder):
    plan = get_final_plan(
        staging.stage_entity("carts", read_landed(spark, str(odd_folder))["carts"])
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_reports_prune_product_description_column(spark, odd_folder):
    assert "description" not in get_final_plan(
        reports.dashboard_overview(spark, str(odd_folder))
    )


def test_user_totals_scans_order_lines_once(spark, odd_folder):
    lines = materialize(reports.load_order_lines(spark, str(odd_folder)))
    plan = get_final_plan(customers.user_totals(lines))
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 0)


def test_save_responses_does_not_shuffle_response_bodies(
    spark, warehouse, odd_folder, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        landing,
        "write_files",
        lambda files_df, _: plans.append(get_final_plan(files_df)),
    )
    landing.save_responses(
        warehouse, read_input(spark, str(odd_folder), "api_responses"), "unused"
    )
    assert "BroadcastHashJoin" in plans[0] and "partitioning" not in plans[0]


def test_load_day_filter_is_pushed_down(spark, odd_folder):
    inputs = read_landed(spark, str(odd_folder))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            loads.loaded_on(inputs, loads.last_load_day(inputs))["carts"]
        )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(loaded_at", plan)


def test_batch_cart_id_range_is_pushed_down(spark, warehouse, odd_folder):
    replace_staged(warehouse, "carts", read_landed(spark, str(odd_folder))["carts"])
    keys = create_literal_df(spark, "cart_id bigint", [[5], [9]])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(warehouse.read(tables.STG_CARTS, only=keys))
    assert "GreaterThanOrEqual(cart_id,5), LessThanOrEqual(cart_id,9)" in plan


def generate_carts(spark, cart_id_expr: str, product_id_expr: str):
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        f"{cart_id_expr} AS id",
        "id % 50 AS user_id",
        "'2026-01-01' AS date_text",
        f"array(struct({product_id_expr} AS product_id, 1L AS quantity)) AS products",
        "md5(string(id)) AS source_file",
    )


def test_daily_batch_stays_within_spark_job_limit(spark, warehouse, data_dir):
    inputs = read_landed(spark, str(data_dir / "sf0.01"))
    day = loads.last_load_day(inputs)
    full_refresh(warehouse, loads.loaded_before(inputs, day))
    assert (
        count_spark_jobs(
            spark, lambda: apply_batch(warehouse, loads.loaded_on(inputs, day))
        )
        <= 52
    )


def test_latest_file_join_splits_skewed_cart_across_partitions(spark):
    carts = generate_carts(spark, "if(id % 3 = 0, 0, id)", "id")
    with settings(spark, LARGE_SCALE_CONF):
        lines = staging.stage_carts_with_removal_flag(carts)
        by_partition = lines.withColumn("task", F.spark_partition_id()).groupBy("task")
        partitions = by_partition.agg(F.count("is_removed").alias("rows")).collect()
    assert sum(partition.rows for partition in partitions) == NUM_ROWS
    assert max(partition.rows for partition in partitions) < NUM_ROWS / 10


def test_new_product_interval_starts_only_when_tracked_columns_change(spark):
    def make_product_version(product_id, month, price):
        loaded_at = datetime(2024 + month // 12, month % 12 + 1, 5)
        record = product(product_id, price, file=f"{month:02}", title=f"Mark {month}")
        return record | {"loaded_at": loaded_at}

    records = [make_product_version(1, month, 1.0) for month in range(24)]
    records += [
        make_product_version(2, month, 2.0 if month == 5 else None)
        for month in range(24)
    ]
    versions = make_input_df(spark, "raw_products", records)
    intervals = history.build_monthly_intervals(
        "products", versions, ["price", "category"]
    )
    assert collect_tuples(
        intervals.selectExpr("product_id", "month(since)", "year(until)", "price")
    ) == [
        (1, 1, 10_000, 1.0),
        (2, 1, 2024, None),
        (2, 6, 2024, 2.0),
        (2, 7, 10_000, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        reports.rebuild_as_of,
        reports.revenue_at_order_date,
        quality.dimension_anomalies,
        quality.freshness_anomalies,
        quality.revenue_reconciliation,
        predictions.prediction_auc_by_class,
    ],
)
def test_grids_and_as_of_lookups_avoid_cross_joins(spark, odd_folder, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_final_plan(query(spark, str(odd_folder)))
    )


def test_upsert_assigns_row_actions_with_single_join(spark, warehouse):
    replace_staged(
        warehouse,
        "carts",
        make_input_df(spark, "raw_carts", [cart(1, 7, [(1, 1), (2, 1)])]),
    )
    lines_json = '[{"productId": 2, "quantity": 5}, {"productId": 3, "quantity": 6}]'
    body = f'[{{"id": 1, "userId": 7, "products": {lines_json}}}]'
    batch = files(spark, {"carts_20260501_000000_000000.json": body})
    columns = ("product_id", "quantity", "action")

    merged_df = landing.upsert_files(warehouse, "carts", batch)
    assert collect_tuples(merged_df, *columns) == [
        (1, 1, "kept"),
        (2, 5, "updated"),
        (3, 6, "inserted"),
    ]
    assert get_final_plan(merged_df).count("Join ") == 1
    replayed_df = landing.upsert_files(warehouse, "carts", batch)
    assert collect_tuples(replayed_df, *columns) == [
        (1, 1, "kept"),
        (2, 5, "kept"),
        (3, 6, "kept"),
    ]
