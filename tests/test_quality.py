import random
from datetime import date, datetime, timedelta

import pytest

from cartloom.errors import ChecksFailed
from cartloom.operators import checks, monitors, ownership
from cartloom.plans import monitoring
from cartloom.queries.predictions import prediction_coverage_check
from cartloom.queries.quality import data_test_suite
from cartloom.sources.literals import create_literal_df
from cartloom.tables import INCIDENTS, STG_USERS
from tests.helpers import cart, landed, write_input_tables, collect_tuples


def test_unique_ignores_nulls_and_not_null_accepts_empty_strings(spark):
    df = create_literal_df(
        spark, "city string", [["a"], ["a"], ["a"], [""], [None], [None]]
    )
    suite = [checks.unique(STG_USERS, "city"), checks.not_null(STG_USERS, "city")]
    suite.append(
        checks.Check(
            STG_USERS, "city", "short", lambda users: users.filter("length(city) > 1")
        )
    )
    assert collect_tuples(
        checks.run_checks(lambda _: df, suite), "check_name", "failures", "status"
    ) == [
        ("not_null", 2, "fail"),
        ("short", 0, "pass"),
        ("unique", 1, "fail"),
    ]


def test_spelling_variants_map_to_most_frequent_and_are_accent_sensitive(spark):
    cities = ["Malm\u00f6"] * 2 + ["Malmo\u0308", " MALM\u00d6", "Malmo", None]
    df = create_literal_df(spark, "city string", [[city] for city in cities])
    assert collect_tuples(
        checks.find_spelling_variants(df, "city"), "spelling", "usual_spelling"
    ) == [
        (" MALM\u00d6", "Malm\u00f6"),
        ("Malmo\u0308", "Malm\u00f6"),
    ]


def test_compare_rows_uses_multiset_semantics_on_expected_columns(spark):
    expected = create_literal_df(spark, "a int", [[1], [1], [None], [2]])
    actual = create_literal_df(
        spark, "b int, a int", [(9, None), (8, 1), (7, 3), (6, 2)]
    )
    assert collect_tuples(checks.compare_rows(expected, actual)) == [
        (1, 2, 1),
        (3, 0, 1),
    ]


def test_compare_rows_matches_doubles_one_to_one_within_tolerance(spark):
    schema = "name string, value double"
    expected = [
        ("a", 0.3),
        ("a", 0.3),
        ("a", 5.0),
        ("b", 1.0),
        ("c", None),
        (None, 2.0),
    ]
    actual = (
        [("a", 0.1 + 0.2)] * 2
        + [("a", 5.001), ("b", 1.1), ("c", 0.0)]
        + [(None, 2.001)] * 2
    )
    dfs = (create_literal_df(spark, schema, rows) for rows in (expected, actual))
    assert collect_tuples(
        checks.compare_rows(*dfs, tolerance=0.01), "name", "value"
    ) == [
        (None, 2.001),
        ("b", 1.0),
        ("b", 1.1),
        ("c", None),
        ("c", 0.0),
    ]


def test_compare_columns_joins_on_key_and_swaps_added_and_removed_when_reversed(spark):
    schema = "id int, price double, name string"
    old_rows = [(None, 1.0, "a"), (1, 1.0, None), (2, None, "b"), (3, 0.0, "")]
    old_df = create_literal_df(spark, schema, old_rows)
    new_df = create_literal_df(
        spark, schema, [(None, 1.01, "A"), (1, 1.02, None), (2, 0.0, "b")]
    )
    forward_diff = checks.compare_columns(old_df, new_df, ["id"], 0.0101)
    reverse_diff = checks.compare_columns(new_df, old_df, ["id"], 0.0101)
    assert collect_tuples(forward_diff) == [("name", 3, 0, 1, 1), ("price", 3, 0, 1, 2)]
    assert collect_tuples(reverse_diff) == [("name", 3, 1, 0, 1), ("price", 3, 1, 0, 2)]


def test_record_incidents_is_idempotent(spark, warehouse):
    carts = [cart(1, 1, [], file=f"carts_2026010{day}", day=day) for day in (1, 4)]
    empty_lines = create_literal_df(spark, "cart_date date, category string")
    for _ in range(2):
        monitoring.record_incidents(warehouse, landed(spark, carts=carts), empty_lines)
    gap = ("carts", date(2026, 1, 2), date(2026, 1, 3), 2)
    assert collect_tuples(warehouse.read(INCIDENTS)) == [
        ("freshness", *gap),
        ("volume", *gap),
    ]


@pytest.mark.parametrize("query", [data_test_suite, prediction_coverage_check])
def test_validation_raises_when_fail_is_enabled(spark, tmp_path, query):
    with pytest.raises(ChecksFailed):
        query(
            spark,
            write_input_tables(tmp_path, raw_carts=[cart(1, None, [(1, 1)])]),
            fail=True,
        )


def test_volume_anomalies_classifies_daily_counts(spark):
    daily_counts = [2] * 7 + [3, 4, 0, 20]
    carts = [
        cart(1, 1, [], file=f"carts_202601{day:02d}")
        for day, record_count in enumerate(daily_counts, 1)
        for _ in range(record_count)
    ]
    actual = collect_tuples(
        monitors.volume_anomalies(landed(spark, carts=carts)), "pull_day", "verdict"
    )
    expected = ["no_baseline"] * 7 + ["normal", "doubled", "empty", "tenfold"]
    assert [verdict for _, verdict in actual] == expected


def test_freshness_assigns_midnight_load_to_new_day(spark):
    load_times = [datetime(2026, 3, 7, 23, 59, 58, 500_000), datetime(2026, 3, 9)]
    carts = [cart(1, 1, []) | {"loaded_at": loaded_at} for loaded_at in load_times]
    freshness_df = monitors.freshness_anomalies(landed(spark, carts=carts)).orderBy(
        "check_day"
    )
    expected = [(1, False), (86_401, True), (86_400, False)]
    assert (
        collect_tuples(freshness_df, "age_seconds", "is_stale", ordered=True)
        == expected
    )


@pytest.mark.parametrize(
    ("counts", "flagged"),
    [
        ([1, 2, 3, 5], False),
        ([1, 2, 3, 6], True),
        ([2, 2, 2, 2], False),
        ([2, 2, 2, 1], True),
    ],
)
def test_count_is_anomalous_only_beyond_three_standard_deviations(
    spark, counts, flagged
):
    days = [
        date(2026, 1, 1) + timedelta(days=n)
        for n, c in enumerate(counts)
        for _ in range(c)
    ]
    lines = create_literal_df(
        spark, "cart_date date, category string", [(day, None) for day in days]
    )
    anomalies_df = monitors.dimension_anomalies(lines, history_days=3).orderBy(
        "cart_date"
    )
    assert [row.is_anomaly for row in anomalies_df.collect()] == [
        False,
        False,
        False,
        flagged,
    ]


def test_linked_user_groups_match_reference_connected_components(spark):
    rng = random.Random(4)
    shuffled_ids = rng.sample(range(1000, 1300), 300)
    carts = [{n, n + 1} for n in range(-150, 150)] + [
        set(p) for p in zip(shuffled_ids, shuffled_ids[1:])
    ]
    carts += [set(rng.sample(range(2000, 2400), rng.randint(1, 3))) for _ in range(200)]
    carts += [set(range(5000, 5500))] + [{7000, n} for n in range(6000, 6300)]

    groups = []
    for owners in carts:
        overlapping = [group for group in groups if group & owners]
        groups = [group for group in groups if not group & owners] + [
            owners.union(*overlapping)
        ]
    expected = sorted(
        (user_id, min(g), len(g)) for g in groups if len(g) > 1 for user_id in g
    )

    rows = [
        (cart_id, user_id) for cart_id, owners in enumerate(carts) for user_id in owners
    ]
    cart_owners_df = create_literal_df(spark, "cart_id bigint, user_id bigint", rows)
    assert collect_tuples(ownership.find_linked_user_groups(cart_owners_df)) == expected
