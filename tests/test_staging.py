from cartloom.operators import staging
from tests.helpers import cart, make_input_df, product, collect_tuples


def collect_staged_lines(
    spark, *carts, stage=lambda df: staging.stage_entity("carts", df)
):
    lines = stage(make_input_df(spark, "raw_carts", carts))
    return collect_tuples(lines, "cart_id", "product_id", "user_id", "quantity")


def test_deduplication_keeps_whole_record_from_max_source_file_regardless_of_load_time(
    spark,
):
    records = [
        product(1, None, "new", file="b", day=1),
        product(1, 9.0, "old", file="a", day=5),
    ]
    staged_df = staging.stage_entity(
        "products", make_input_df(spark, "raw_products", records)
    )
    assert collect_tuples(staged_df, "price", "category") == [(None, "new")]


def test_deduplication_groups_null_ids_and_prefers_finite_price_on_tie(spark):
    records = [
        product(None, float("nan")),
        product(None, float("inf")),
        product(None, -1.0),
    ]
    staged_df = staging.stage_entity(
        "products", make_input_df(spark, "raw_products", records)
    )
    assert collect_tuples(staged_df, "product_id", "price") == [(None, -1.0)]


def test_removed_line_is_retained_from_older_file(spark):
    versions = cart(1, 7, [(1, 1), (2, 2)], file="a"), cart(1, 8, [(1, 5)], file="b")
    assert collect_staged_lines(spark, *versions) == [(1, 1, 8, 5), (1, 2, 7, 2)]


def test_stage_whole_carts_drops_removed_lines_and_emptied_carts(spark):
    versions = [cart(1, 7, [(1, 1), (2, 2)], file="a"), cart(1, 8, [(1, 5)], file="b")]
    versions += [cart(2, 7, [(1, 1)], file="a"), cart(2, 7, [], file="b")]
    assert collect_staged_lines(spark, *versions, stage=staging.stage_whole_carts) == [
        (1, 1, 8, 5)
    ]


def test_duplicate_product_quantities_are_not_summed(spark):
    assert collect_staged_lines(spark, cart(1, 7, [(1, 2), (1, 5)])) == [(1, 1, 7, 5)]


def test_null_element_yields_line_but_null_or_empty_array_does_not(spark):
    carts = cart(1, 7, [None]), cart(2, 7, []), cart(3, 7, None)
    assert collect_staged_lines(spark, *carts) == [(1, None, 7, None)]
