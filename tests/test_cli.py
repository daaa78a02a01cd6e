import json
import os
from datetime import datetime, timezone

from cartloom import tables
from cartloom.cli import main
from cartloom.sources.warehouse import Warehouse
from cartloom.streaming import ingest
from tests.helpers import (
    assert_results_equal,
    assert_tables_match_reference,
    cart,
    write_input_tables,
    run_reference_sql,
    collect_tuples,
)
from tests.odd_shop import DST_GAP_TIMESTAMP

# Synthetic payloads for a single API pull, keyed by entity.
PULL = {
    "products": [{"id": 1, "price": 2.5, "category": "toys"}],
    "users": [{"id": 7, "name": {"firstname": "Ann", "lastname": "Lee"}}],
    "carts": [{"id": 3, "userId": 7, "products": [{"productId": 1, "quantity": 3}]}],
}


def save(folder, entity, modified_at=DST_GAP_TIMESTAMP):
    folder.mkdir(exist_ok=True)
    path = folder / f"{entity}_20260312_120000.json"
    path.write_text(json.dumps(PULL[entity], indent=2))
    epoch_seconds = modified_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


def test_query_writes_to_output_path(spark, odd_folder, tmp_path):
    output = str(tmp_path / "history")
    command = [
        "query",
        "product_price_history",
        f"--input={odd_folder}",
        f"--output={output}",
    ]
    assert main(command) == 0
    assert_results_equal(
        spark.read.parquet(output),
        run_reference_sql(odd_folder, "product_price_history"),
    )
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_jobs_run_in_dependency_order_and_report_failures(
    spark, odd_folder, tmp_path, capsys
):
    input_arg = f"--input={odd_folder}"
    warehouse_arg = f"--warehouse={tmp_path}"
    assert main(["dashboard", warehouse_arg]) == 1
    assert main(["refresh", input_arg, warehouse_arg, "--through=2026-06-29"]) == 0
    assert main(["load", input_arg, warehouse_arg, "--day=2026-06-30"]) == 0
    assert_tables_match_reference(Warehouse(spark, str(tmp_path)), odd_folder)
    assert main(["test", warehouse_arg]) == 1
    assert main(["score", warehouse_arg]) == 1
    for command in (["train"], ["score"], ["monitor", input_arg], ["dashboard"]):
        assert main([*command, warehouse_arg]) == 0
    assert "predicted_category" in capsys.readouterr().out
    columns = "actual_category, predicted_category, prediction_confidence, predictions"
    assert (
        main(
            [
                "sql",
                warehouse_arg,
                f"select {columns} from ml.user_interest_predictions",
            ]
        )
        == 0
    )
    assert main(["evaluate", warehouse_arg]) == 0
    assert "avg_item_spend" in capsys.readouterr().out
    assert main(["compact", warehouse_arg]) == 0
    assert "order_items/snapshot-" in capsys.readouterr().out
    assert_tables_match_reference(Warehouse(spark, str(tmp_path)), odd_folder)


def test_land_and_build_create_queryable_tables_from_json(spark, tmp_path, capsys):
    for entity in PULL:
        save(tmp_path / "files", entity)
    landing_arg = f"--landing={tmp_path}/landing"
    warehouse_arg = f"--warehouse={tmp_path}/tables"
    assert main(["build", landing_arg, warehouse_arg]) == 1
    assert main(["land", f"--files={tmp_path}/files", landing_arg]) == 0
    assert main(["build", landing_arg, warehouse_arg, "--strict"]) == 0
    query = (
        "select full_name || ': ' || total_spend from business.user_purchase_summary"
    )
    assert main(["sql", warehouse_arg, query]) == 0
    assert "Ann Lee: 7.5" in capsys.readouterr().out

    assert main(["dashboard", warehouse_arg, "--publish"]) == 0
    output_arg = f"--output={tmp_path}/out"
    assert (
        main(["sql", warehouse_arg, "select * from dashboard.overview", output_arg])
        == 0
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out"), "revenue_label") == [
        ("$7.50",)
    ]
    assert spark.table("dashboard.predictions").isEmpty()


def test_ingest_loads_files_regardless_of_modification_time(spark, warehouse, tmp_path):
    modified_times = {"carts": DST_GAP_TIMESTAMP, "users": datetime(2020, 1, 1)}
    for entity, modified_at in modified_times.items():
        save(tmp_path / "files", entity, modified_at)
        assert (
            main(
                ["ingest", f"--files={tmp_path}/files", f"--warehouse={warehouse.root}"]
            )
            == 0
        )
    assert (
        dict(collect_tuples(ingest.read_raw_records(warehouse), "entity", "loaded_at"))
        == modified_times
    )


def test_ingest_quarantines_empty_and_hidden_files_once(spark, warehouse, tmp_path):
    save(tmp_path / "files", "users")
    for name in ("carts_1.json", "_x.json"):
        (tmp_path / "files" / name).touch()
    for _ in range(2):
        assert (
            main(
                ["ingest", f"--files={tmp_path}/files", f"--warehouse={warehouse.root}"]
            )
            == 0
        )
    expected = [("_x.json", "bad_name", ""), ("carts_1.json", "malformed", "")]
    assert collect_tuples(ingest.read_quarantined_files(warehouse)) == expected


def test_follow_updates_tables_from_incoming_files(spark, warehouse, tmp_path):
    for entity in PULL:
        save(tmp_path / "files", entity)
    assert (
        main(["follow", f"--files={tmp_path}/files", f"--warehouse={warehouse.root}"])
        == 0
    )
    assert collect_tuples(
        warehouse.read(tables.USER_FEATURES), "user_id", "total_spend"
    ) == [(7, 7.5)]


def test_release_exits_nonzero_when_checks_fail(spark, tmp_path, capsys):
    input_dir = write_input_tables(
        tmp_path / "input", raw_carts=[cart(1, None, [(1, 1)])]
    )
    assert (
        main(["release", f"--input={input_dir}", f"--releases={tmp_path}/builds"]) == 1
    )
    assert "skipped" in capsys.readouterr().out


def test_watch_arrivals_matches_reference_sql(spark, warehouse, odd_folder):
    path_args = f"--input={odd_folder}", f"--warehouse={warehouse.root}"
    assert main(["watch", "arrivals", *path_args]) == 0
    assert_results_equal(
        warehouse.read(tables.DAILY_ARRIVALS),
        run_reference_sql(odd_folder, "stream_volume_monitor"),
    )
