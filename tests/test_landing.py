"""Landing tests. All JSON payloads, including the malformed ones, are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from cartloom import tables
from cartloom.errors import BadInput
from cartloom.operators import intake, loads, staging
from cartloom.plans import landing
from cartloom.queries.landing import landing_archive_superseded
from cartloom.sources.files import list_files, read_files
from cartloom.sources.inputs import read_landed
from tests.helpers import (
    assert_results_equal,
    cart,
    files,
    make_input_df,
    write_input_tables,
    collect_tuples,
)


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def response(response_id, page, status, body):
    request = {"endpoint": "carts", "run_started_at": datetime(2026, 3, 8, 2, 30, 5, 9)}
    return {
        "response_id": response_id,
        "page": page,
        "http_status": status,
        "body": body,
        **request,
    }


def test_latest_successful_response_is_saved_verbatim_and_idempotently(
    spark, warehouse, tmp_path
):
    attempts = [
        response(1, 0, 200, "[1]"),
        response(2, 0, 200, '[ null, {"é": 1.50} ]'),
        response(3, 0, 503, "[]"),
        response(4, 1, None, None),
        response(5, 1, 200, '[{"id":'),
    ]
    output_dir = tmp_path / "my files"
    for _ in range(2):
        landing.save_responses(
            warehouse, make_input_df(spark, "api_responses", attempts), str(output_dir)
        )
    assert read_folder_contents(output_dir) == {
        "carts_20260308_023005_000000.json": attempts[1]["body"].encode()
    }
    failed_df = warehouse.read(tables.FAILED_RESPONSES)
    failures = collect_tuples(failed_df, "response_id", "http_status", "failure")
    assert failures == [
        (3, 503, "error_status"),
        (4, None, "timeout"),
        (5, 200, "bad_body"),
    ]


def test_rerouting_overwrites_files_without_duplicates(spark, tmp_path):
    root = tmp_path / "new" / "landing"
    landing.route_files(
        files(spark, {"carts_1.json": "old", "Users_1.json": ""}), str(root)
    )
    landing.route_files(
        files(spark, {"carts_1.json": "[", "carts_2.json.tmp": "[]"}), str(root)
    )
    assert read_folder_contents(root) == {
        "raw/carts/carts_1.json": b"[",
        "raw/Users/Users_1.json": b"",
    }


def test_routing_prevents_path_traversal(spark, tmp_path):
    cart_files = {"carts_/../../../x.json": "1", "carts_a:b%2F+ é.json": "2"}
    unsafe_prefix_files = {".._x.json": "3", "../../y_1.json": "4", "/z_1.json": "5"}
    root = tmp_path / "a" / "b"
    landing.route_files(files(spark, cart_files | unsafe_prefix_files), str(root))
    assert (
        len(read_folder_contents(tmp_path))
        == len(read_folder_contents(root / "raw"))
        == 5
    )
    assert dict(collect_tuples(read_files(spark, f"{root}/raw/carts"))) == cart_files


def test_quarantine_records_bodies_and_reasons(spark, warehouse):
    valid_files = {"carts_1.json": '[{"id": 1}]\n', "carts_2.json": "[]"}
    invalid_files = {"carts_3.json": "[1", "carts_4.json": "{}", "notes.txt": "[]"}
    landing.quarantine_files(warehouse, files(spark, valid_files | invalid_files))
    assert (
        dict(collect_tuples(warehouse.read(tables.ACCEPTED_FILES), "file_name", "body"))
        == valid_files
    )
    assert collect_tuples(
        warehouse.read(tables.QUARANTINED_FILES), "file_name", "reason", "body"
    ) == [
        ("carts_3.json", "malformed", "[1"),
        ("carts_4.json", "not_array", "{}"),
        ("notes.txt", "bad_name", "[]"),
    ]


VALID_CART_FILE = {
    "carts_1.json": '[{"id": "1", "products": [{"productId": 2.5, "quantity": 1}]}]'
}
TRUNCATED_CART_FILE = {
    "carts_2.json": '[{"id": 2, "products": [{"productId": 1}]}, {"id"'
}
NON_NUMERIC_QUANTITY_FILE = {
    "carts_3.json": '[null, {"id": 3, "products": [{"productId": 1, "quantity": "few"}]}]'
}


def test_staging_reports_invalid_files_and_values_and_loads_valid_data(
    spark, warehouse
):
    landing.stage_files(
        warehouse,
        "carts",
        files(spark, VALID_CART_FILE | TRUNCATED_CART_FILE | NON_NUMERIC_QUANTITY_FILE),
    )
    staged_df = warehouse.read(tables.STG_CARTS)
    assert collect_tuples(staged_df, "cart_id", "product_id", "quantity") == [
        (1, 3, 1),
        (3, 1, None),
    ]
    unreadable_df = warehouse.read(tables.unreadable_files("carts"))
    assert (
        dict(collect_tuples(unreadable_df, "file_name", "body")) == TRUNCATED_CART_FILE
    )
    failures_df = warehouse.read(tables.conversion_failures("carts"))
    assert collect_tuples(failures_df) == [
        ("carts_3.json", 1, "products[].quantity", "few")
    ]


@pytest.mark.parametrize("problem", [TRUNCATED_CART_FILE, NON_NUMERIC_QUANTITY_FILE])
def test_strict_staging_raises_and_leaves_table_unchanged(spark, warehouse, problem):
    landing.stage_files(warehouse, "carts", files(spark, VALID_CART_FILE), strict=True)
    with pytest.raises(BadInput):
        landing.stage_files(warehouse, "carts", files(spark, problem), strict=True)
    assert collect_tuples(warehouse.read(tables.STG_CARTS), "cart_id") == [(1,)]


def test_merge_retains_error_records_until_file_is_fixed(spark, warehouse):
    def merge_and_get_failed_files(bodies):
        landing.merge_files(warehouse, "carts", files(spark, bodies))
        error_tables = (
            tables.unreadable_files("carts"),
            tables.conversion_failures("carts"),
        )
        return [
            row.file_name
            for table in error_tables
            for row in warehouse.read(table).collect()
        ]

    assert merge_and_get_failed_files(TRUNCATED_CART_FILE) == [*TRUNCATED_CART_FILE]
    assert merge_and_get_failed_files(NON_NUMERIC_QUANTITY_FILE) == [
        *TRUNCATED_CART_FILE,
        *NON_NUMERIC_QUANTITY_FILE,
    ]
    assert merge_and_get_failed_files(
        dict.fromkeys(TRUNCATED_CART_FILE, '[{"id": 2}]')
    ) == [*NON_NUMERIC_QUANTITY_FILE]


def test_upsert_files_is_idempotent(spark, warehouse):
    def upsert(bodies):
        merged_df = landing.upsert_files(warehouse, "products", files(spark, bodies))
        return collect_tuples(merged_df, "product_id", "price", "action")

    first_batch = {"products_5.json": '[{"id": 1, "price": 1}, {"id": 2, "price": 2}]'}
    second_batch = {
        "products_4.json": '[{"id": 1}, {"id": 3}]',
        "products_6.json": '[{"id": 2}]',
    }
    assert upsert(first_batch) == [(1, 1.0, "inserted"), (2, 2.0, "inserted")]
    assert upsert(second_batch) == [
        (1, 1.0, "kept"),
        (2, None, "updated"),
        (3, None, "inserted"),
    ]
    assert upsert(second_batch) == [
        (1, 1.0, "kept"),
        (2, None, "kept"),
        (3, None, "kept"),
    ]


def test_profile_fields_recurses_into_nested_fields(spark):
    bodies = {
        "a_2.json": '[{"x": [[{"y": "1"}], {"y": null}, 3], "k": 1, "k": {"é": true}}, [{"z": 1}]]',
        "a_1.json": '[{"x": []}, {"x": []}, null]',
        "b_1.json": '[{"X": 1.5}]',
        **{"a_3.json": '[{"q": 1}] x', "a_4.json": '{"q": 1}', "a.json": '[{"q": 1}]'},
    }
    assert collect_tuples(intake.profile_fields(files(spark, bodies))) == [
        ("a", "k", "object", 1, 1, "a_2.json"),
        ("a", "k.é", "boolean", 1, 1, "a_2.json"),
        ("a", "x", "array", 3, 2, "a_1.json"),
        ("a", "x[].y", "null", 1, 1, "a_2.json"),
        ("a", "x[][].y", "string", 1, 1, "a_2.json"),
        ("b", "X", "number", 1, 1, "b_1.json"),
    ]


def test_land_by_day_rerun_appends_only_new_records(spark, tmp_path):
    duplicate_carts = [cart(2, 1, [(1, 1), None], file="carts_20260102_a")] * 2
    other_carts = [
        cart(1, 1, [], file="carts_20260101_a"),
        cart(3, 1, None, file="undated"),
    ]
    late_carts = [cart(4, 1, [(1, 1)], file="carts_20260102_b", day=9)]
    first_partition = tmp_path / "raw/carts/dt=2026-01-01"

    def land_carts(rows):
        landing.land_by_day(
            make_input_df(spark, "raw_carts", rows), str(tmp_path), "carts"
        )

    land_carts(duplicate_carts + other_carts)
    original_contents = read_folder_contents(first_partition)
    land_carts(duplicate_carts + other_carts[1:])
    land_carts(late_carts)
    assert read_folder_contents(first_partition) == original_contents
    all_days_df = landing.read_day_partitions(spark, str(tmp_path), "carts")
    assert collect_tuples(all_days_df, "id") == [(1,), (2,), (2,), (3,), (4,)]
    single_day_df = landing.read_day_partitions(
        spark, str(tmp_path), "carts", date(2026, 1, 2)
    )
    assert collect_tuples(single_day_df, "id") == [(2,), (2,), (4,)]
    assert all("/dt=2026-01-02/" in path for path in single_day_df.inputFiles())


def test_excluding_archivable_files_does_not_change_staged_tables(spark, data_dir):
    landed = read_landed(spark, str(data_dir / "sf0.001"))
    archivable_df = (
        loads.superseded_files(landed).filter("can_archive").select("source_file")
    )
    assert not archivable_df.isEmpty()
    for entity, records_df in landed.items():
        retained_df = records_df.join(archivable_df, "source_file", "left_anti")
        assert_results_equal(
            staging.stage_entity(entity, retained_df),
            staging.stage_entity(entity, records_df),
        )


def test_archivable_files_are_listed_in_archive_table(spark, tmp_path):
    carts = [cart(1, 7, [(1, 1)], file="a"), cart(1, 7, [(1, 2)], file="b")]
    landing_archive_superseded(spark, write_input_tables(tmp_path, raw_carts=carts))
    assert collect_tuples(spark.table("intake.files_to_archive")) == [("carts", "a")]


def test_routing_writes_to_target_paths_and_round_trips_file_names(spark, tmp_path):
    bodies = {"carts_50%.json": "1", "carts_10:00.json": "2", "carts_%25 +[*].json": ""}
    routed_df = landing.route_files(files(spark, bodies), str(tmp_path))
    paths = {row.file_name: tmp_path / row.target_path for row in routed_df.collect()}
    assert {name: path.read_text() for name, path in paths.items()} == bodies
    assert dict(collect_tuples(read_files(spark, f"{tmp_path}/raw/carts"))) == bodies


def test_empty_and_hidden_files_are_routed_quarantined_and_fail_strict_staging(
    spark, warehouse, tmp_path
):
    bodies = {
        "carts_1.json": b"",
        "carts_2.json": b"[]",
        "_x.json": b"[]",
        ".y_1.json": b"\xff",
    }
    (tmp_path / "in").mkdir()
    for name, body in bodies.items():
        (tmp_path / "in" / name).write_bytes(body)
    landing.route_files(list_files(spark, f"{tmp_path}/in"), f"{tmp_path}/area")
    assert {
        Path(path).name: body
        for path, body in read_folder_contents(tmp_path / "area").items()
    } == bodies

    with pytest.raises(BadInput):
        landing.stage_landing_area(warehouse, f"{tmp_path}/area", strict=True)
    unreadable_df = warehouse.read(tables.unreadable_files("carts"))
    assert collect_tuples(unreadable_df) == [("carts_1.json", "malformed", "")]


def test_numbers_in_string_columns_preserve_source_formatting(spark, warehouse):
    body = r"""[{"id": 1.0, "phone": 1e2, "email": "\"lat\": 1.50,", "username": -0,
        "address": {"number": 2.50, "zipcode": 100,
                    "geolocation": {"lat": -37.3150, "long": 8.25}}}]"""
    landing.stage_files(
        warehouse, "users", files(spark, {"users_1.json": body}), strict=True
    )
    columns = (
        "phone",
        "email",
        "username",
        "street_number",
        "zipcode",
        "geo_lat",
        "geo_long",
    )
    assert collect_tuples(warehouse.read(tables.STG_USERS), *columns) == [
        ("1e2", '"lat": 1.50,', "-0", 3, "100", "-37.3150", "8.25")
    ]


def test_objects_in_string_columns_preserve_key_order(spark, warehouse):
    body = """[null, {"id": 1, "title": {"b":1,"a":2}, "category": [{"d":"x","c":[]}]},
        {"id": 2, "title": {"z":1}, "title": {"y":1}, "category": "{ }"}]"""
    landing.stage_files(
        warehouse, "products", files(spark, {"products_1.json": body}), strict=True
    )
    assert collect_tuples(
        warehouse.read(tables.STG_PRODUCTS), "product_id", "title", "category"
    ) == [
        (None, None, None),
        (1, '{"b":1,"a":2}', '[{"d":"x","c":[]}]'),
        (2, '{"y":1}', "{ }"),
    ]


def test_reports_conversion_failures_when_object_expected(spark):
    body = '[{"id": 1, "rating": "good"}, 7, null, {"rating": null}, {"rating": {}}]'
    converted_df = intake.convert_files(
        files(spark, {"products_1.json": body}), "products"
    )
    failures_df = intake.get_conversion_failures(converted_df).drop("file_name")
    assert collect_tuples(failures_df) == [(0, "rating", "good"), (1, "$", "7")]
