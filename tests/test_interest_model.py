import math
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cartloom.errors import ChecksFailed
from cartloom.ml import drift, metrics, model
from cartloom.plans import modelling
from cartloom.queries.catalog import all_queries
from cartloom.queries.interest_model import interest_model_rescore
from cartloom.sources.literals import create_literal_df
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import USER_FEATURES
from tests.helpers import (
    cart,
    make_input_df,
    product,
    write_input_tables,
    submit_concurrently,
    collect_tuples,
    user,
)
from tests.odd_shop import DST_GAP_TIMESTAMP

FEATURES_SCHEMA = (
    "user_id bigint, total_orders bigint, total_items_purchased bigint, total_spend double, "
    "avg_item_spend double, avg_order_value double, favorite_category string, "
    "unique_categories_bought bigint, city string"
)


def make_features(spark, rows):
    """Build a feature DataFrame from (user_id, spend, favorite_category, city) tuples."""
    feature_rows = [
        (user_id, 1, 1, spend, spend, spend, label, 1, city)
        for user_id, spend, label, city in rows
    ]
    return create_literal_df(spark, FEATURES_SCHEMA, feature_rows)


def make_city_separable_features(spark):
    """Build features where spend is constant and city fully determines the label."""
    return make_features(
        spark, [(n, 5.0, "ab"[n % 2], ["Leeds", None][n % 2]) for n in range(200)]
    )


def predictions(fitted_model, features_df):
    scored_df = model.with_probability_map(fitted_model.score(features_df))
    return collect_tuples(
        scored_df, "user_id", "predicted_category", "prediction_confidence"
    )


def accuracy_gain_over_baseline(rows):
    valid_rows = [row for row in rows if row.actual_category and row.predicted_category]
    holdout = [row for row in valid_rows if row.user_id % 5 == 0]
    assert len(holdout) >= 200
    correct_count = sum(
        row.actual_category == row.predicted_category for row in holdout
    )
    majority_count = max(Counter(row.actual_category for row in holdout).values())
    return (correct_count - majority_count) / len(holdout)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    queries = all_queries()
    datasets = {name: "sf0.01" for name in queries if "interest" in name}
    datasets["daily_run_with_scoring"] = "sf0.1"

    def run_query(name):
        return queries[name](spark, str(data_dir / datasets[name])).collect()

    futures = submit_concurrently({name: partial(run_query, name) for name in datasets})
    return lambda name: futures[name].result()


@pytest.mark.parametrize(
    "name",
    ["interest_model_predict", "interest_model_rescore", "daily_run_with_scoring"],
)
def test_holdout_accuracy_exceeds_majority_baseline(results, name):
    assert accuracy_gain_over_baseline(results(name)) >= 0.1


def test_metrics_are_consistent_with_predictions(results):
    valid_rows = [r for r in results("interest_model_predict") if None not in r[1:3]]
    train_counts = Counter(r.actual_category for r in valid_rows if r.user_id % 5)
    confusion = Counter(r[1:3] for r in valid_rows if r.user_id % 5 == 0)
    support = Counter(actual for actual, _ in confusion.elements())
    pred_counts = Counter(predicted for _, predicted in confusion.elements())
    labels = sorted(train_counts | support)

    assert sorted(results("interest_model_train")) == [
        (c, train_counts[c], support[c], confusion[c, c]) for c in labels
    ]
    assert sorted(results("interest_model_confusion_matrix")) == [
        (a, p, confusion[a, p], support[a])
        for a in sorted(support)
        for p in sorted(train_counts)
    ]
    class_metrics = {
        c: (
            confusion[c, c] / (pred_counts[c] or 1),
            confusion[c, c] / (support[c] or 1),
            2 * confusion[c, c] / (pred_counts[c] + support[c] or 1),
        )
        for c in labels
    }
    assert sorted(results("interest_model_class_metrics")) == [
        (c, support[c], pred_counts[c], confusion[c, c], *class_metrics[c])
        for c in labels
    ]
    [global_metrics], holdout_size = (
        results("interest_model_global_metrics"),
        support.total(),
    )
    accuracies = [
        max(support.values()) / holdout_size,
        sum(confusion[c, c] for c in labels) / holdout_size,
    ]
    macro_averages = [
        sum(class_metrics[c][i] for c in support) / len(support) for i in range(3)
    ]
    assert global_metrics[:7] == pytest.approx(
        (train_counts.total(), holdout_size, *accuracies, *macro_averages)
    )
    assert 0 < global_metrics.log_loss < math.log(len(labels))


def test_avg_item_spend_ranks_in_top_three_features(results):
    ranked = sorted(
        results("interest_model_feature_importance"), key=lambda r: r.importance_rank
    )
    assert {row.feature for row in ranked} == {*model.NUMERIC_FEATURES, "city"}
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert "avg_item_spend" in [row.feature for row in ranked[:3]]


def test_weekly_retrain_uses_expanding_training_set(results):
    weeks = sorted(results("interest_model_weekly_retrain"))
    assert [(weeks[-1].as_of - week.as_of).days for week in weeks] == [14, 7, 0]
    assert weeks[0].training_users < weeks[1].training_users < weeks[2].training_users
    assert all(week.accuracy >= week.majority_share + 0.1 for week in weeks)
    assert weeks[-1].accuracy == results("interest_model_global_metrics")[0].accuracy


def test_scores_null_and_unseen_cities_but_not_null_numeric_features(spark):
    fitted_model = model.fit(make_city_separable_features(spark))
    assert fitted_model.importances()["city"] == pytest.approx(1)
    rows = [
        (1, 5.0, None, "Leeds"),
        (2, 5.0, "a", None),
        (3, 5.0, "a", "York"),
        (4, None, "a", ""),
    ]
    known_city, null_city, unseen_city, null_spend = (
        row.predictions
        for row in fitted_model.score(make_features(spark, rows))
        .orderBy("user_id")
        .collect()
    )
    assert (known_city["class"], null_city["class"], null_spend) == ("a", "b", None)
    assert sum(unseen_city.probability.values()) == pytest.approx(1)


def test_fit_is_independent_of_holdout_labels_and_partitioning(spark):
    rows = [
        (n, float(n * 7 % 23), "abc"[n * n % 7 % 3], f"city {n % 3}")
        for n in range(300)
    ]
    features_df = make_features(spark, rows)
    label = F.when(F.col("user_id") % 5 == 0, "z").otherwise(F.col(model.LABEL_COLUMN))
    relabelled_df = features_df.withColumn(model.LABEL_COLUMN, label).repartition(7)
    expected = predictions(model.fit(features_df), features_df)
    assert predictions(model.fit(relabelled_df), features_df) == expected


def test_single_class_predicts_constant_and_empty_training_set_predicts_null(spark):
    features_df = make_features(spark, [(1, 2.0, "a", "Leeds"), (5, 3.0, "b", "Leeds")])
    assert predictions(model.fit(features_df), features_df) == [
        (1, "a", 1.0),
        (5, "a", 1.0),
    ]
    empty_model = model.fit(features_df.filter("user_id = 5"))
    assert predictions(empty_model, features_df) == [(1, None, None), (5, None, None)]


def test_newly_fitted_model_scores_in_session_with_observed_metrics(spark):
    features_df = make_features(spark, [(1, 2.0, "a", "Leeds")])
    features_df.observe(Observation(), F.count("*")).collect()
    assert predictions(model.fit(features_df), features_df) == [(1, "a", 1.0)]


def test_labels_sharing_a_city_feature_are_all_predicted(spark):
    labels = range(model.CITY_INPUTS + 4)
    features_df = make_features(
        spark, [(n, n // 50, f"c{n // 50}", None) for n in range(50 * len(labels))]
    )
    fitted_model = model.fit(features_df, model.TrainingConfig(max_depth=20))
    assert {
        predicted for _, predicted, _ in predictions(fitted_model, features_df)
    } == {f"c{n}" for n in labels}


def test_drift_is_flagged_only_for_shifted_feature(spark):
    baseline_df = make_city_separable_features(spark)
    shifted_df = baseline_df.withColumn("city", F.when(F.col("user_id") < 150, "Leeds"))
    drift_df = drift.compute_feature_drift(baseline_df, shifted_df)
    assert collect_tuples(drift_df.filter("has_drifted"), "feature") == [("city",)]
    assert collect_tuples(drift_df.filter("stability_index != 0"), "feature") == [
        ("city",)
    ]


def test_trains_on_high_cardinality_labels_and_reports_each_class(
    spark, warehouse, caplog
):
    features_df = make_features(
        spark, [(n, 1.0, f"label {n}", f"city {n % 7}") for n in range(750)]
    )
    with caplog.at_level("INFO", "cartloom"):
        entry = modelling.train_and_save(warehouse, features_df)
    assert caplog.text.count("Row(user_id=") == 10
    report = collect_tuples(
        modelling.build_classification_report(warehouse, entry),
        "training_users",
        "support",
    )
    assert Counter(report) == {(1, 0): 600, (0, 1): 150}


def test_target_encoding_includes_rarest_city_and_label(spark):
    rows = [
        (5 * n + 1, 1.0, f"c{n // 2:02}", "Leeds") for n in range(2 * model.CITY_INPUTS)
    ]
    features_df = make_features(spark, [*rows, (2, 1.0, "rare", "Wells")])
    fitted_model = model.fit(features_df, model.TrainingConfig(prior_users=1))
    priors = [3 / 33] + [2 / 33] * 15
    assert fitted_model.overall_shares == pytest.approx(priors)
    expected = [(prior + (index == 0)) / 2 for index, prior in enumerate(priors)]
    assert dict(fitted_model.cities.collect())["Wells"] == pytest.approx(expected)


def test_rescore_flags_new_users_and_excludes_last_week_from_training(spark, tmp_path):
    carts = [cart(1, 1, [(1, 1)], day=3)] + [
        cart(n, n, [(2, 1)], day=n + 2) for n in (2, 3, 8)
    ]
    input_dir = write_input_tables(
        tmp_path,
        raw_products=[product(1, 1.0, "toys"), product(2, 9.0, "tools")],
        raw_users=[user(n) for n in range(9)],
        raw_carts=carts,
    )
    assert collect_tuples(interest_model_rescore(spark, input_dir, fail=True)) == [
        (1, "toys", False, "toys", 1.0),
        *((n, "tools", True, "toys", 1.0) for n in (2, 3, 8)),
    ]


def test_saved_model_is_replaced_only_by_successful_training(spark, warehouse):
    features_df = make_city_separable_features(spark)
    warehouse.replace(USER_FEATURES, features_df)

    def get_predicted_classes():
        reopened = Warehouse(spark.newSession(), warehouse.root, publish=False)
        modelling.scoring(reopened).catch_up(reopened)
        return set(
            collect_tuples(modelling.read_predictions(reopened), "predicted_category")
        )

    modelling.train_and_save(warehouse, features_df)
    with pytest.raises(Exception, match="maxDepth"):
        modelling.train_and_save(
            warehouse, features_df, model.TrainingConfig(max_depth=-1)
        )
    modelling.train_and_save(warehouse, features_df.limit(0))
    assert get_predicted_classes() == {("a",), ("b",)}
    modelling.train_and_save(
        warehouse, features_df.withColumn(model.LABEL_COLUMN, F.lit("c"))
    )
    assert get_predicted_classes() == {("c",)}
    assert modelling.read_training_log(warehouse).count() == 3


def test_auc_matches_brute_force_pairwise_calculation(spark):
    rows = [
        ("abc"[n % 3], {c: (n * 37 + ord(c)) % 11 - 3.0 for c in "abd"[: n % 4]})
        for n in range(90)
    ]
    scored_df = create_literal_df(
        spark, "actual_category string, probability map<string,double>", rows
    )
    expected = []
    for category in "abc":
        positives = [p.get(category, 0) for actual, p in rows if actual == category]
        negatives = [p.get(category, 0) for actual, p in rows if actual != category]
        u_statistic = sum((x > y) + (x == y) / 2 for x in positives for y in negatives)
        expected.append(
            (
                category,
                len(positives),
                len(negatives),
                u_statistic / (len(positives) * len(negatives)),
            )
        )
    assert collect_tuples(metrics.auc_by_class(scored_df)) == expected
    single_class_df = scored_df.filter("actual_category = 'a'")
    assert collect_tuples(metrics.auc_by_class(single_class_df)) == [("a", 30, 0, None)]


def test_coverage_check_uses_only_latest_scoring_run(spark):
    def validate_payloads(*payloads):
        rows = [
            {
                "model_version": f"m{-n}",
                "scored_at": DST_GAP_TIMESTAMP.replace(hour=n),
                "predictions": payload,
            }
            for n, payload in enumerate(payloads)
        ]
        return modelling.validate_replies(make_input_df(spark, "model_replies", rows))

    assert validate_payloads('{"class": null}', '{"class": ""}').passed
    with pytest.raises(ChecksFailed):
        validate_payloads('{"class": "a"}', '{"class": null}').raise_if_failed()
