from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartloom.errors import NotStored
from cartloom.operators.changes import compute_changes
from cartloom.sources.literals import create_literal_df
from cartloom.sources.warehouse import MAX_CHANGE_SETS, Warehouse
from cartloom.tables import Table
from tests.helpers import collect_tuples

STOCK = Table("business", "stock", ("id",), bookkeeping=("note",), sorted_by="id")


def make_stock_df(spark, levels):
    rows = [(key, level, "n") for key, level in levels.items()]
    return create_literal_df(spark, "id bigint, level int, note string", rows)


def merge_stock_levels(warehouse, levels):
    current_df = warehouse.read(STOCK, bookkeeping=True)
    warehouse.merge(
        STOCK,
        compute_changes(current_df, make_stock_df(warehouse.spark, levels), STOCK.keys),
    )


def test_reading_missing_table_raises_artifact_not_found(warehouse):
    with pytest.raises(NotStored):
        warehouse.read(STOCK)


def test_replace_overwrites_all_existing_rows(spark, warehouse):
    warehouse.replace(STOCK, make_stock_df(spark, {1: 1}))
    merge_stock_levels(warehouse, {1: 1, 2: 2})
    warehouse.replace(STOCK, make_stock_df(spark, {3: 3}))
    assert collect_tuples(Warehouse(spark, warehouse.root).read(STOCK)) == [(3, 3)]


def test_python_and_sql_reads_match_after_merge(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "shop's data"))
    warehouse.replace(STOCK, make_stock_df(spark, {None: 0, 1: 1, 2: 2}))
    for levels in ({None: 5, 1: 1, 3: 3}, {1: None, 2: 7, 3: 3}, {None: None, 2: 7}):
        merge_stock_levels(warehouse, levels)
        assert dict(collect_tuples(warehouse.read(STOCK))) == levels
        assert collect_tuples(spark.table("business.stock")) == collect_tuples(
            warehouse.read(STOCK)
        )


def test_partial_writes_are_not_visible_to_readers(spark, warehouse):
    warehouse.replace(STOCK, make_stock_df(spark, {1: 1}))
    level = F.when(F.col("id") == 99, F.raise_error("made-up failure")).otherwise(1)
    failing_df = spark.range(100, numPartitions=4).select("id", level.alias("level"))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(STOCK, failing_df)
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.merge(STOCK, failing_df.withColumn("_change", F.lit("inserted")))
    assert collect_tuples(Warehouse(spark, warehouse.root).read(STOCK)) == [(1, 1)]


def test_changes_since_covers_only_latest_merge(spark, warehouse):
    warehouse.replace(STOCK, make_stock_df(spark, {1: 1, 2: 2}))
    assert warehouse.changes_since(STOCK, 0) is None
    merge_stock_levels(warehouse, {1: 5, 3: 3})
    merge_stock_levels(warehouse, {1: 5, 3: 3})
    changes = warehouse.changes_since(STOCK, 1).select("id", "_change", "_before.level")
    assert collect_tuples(changes) == [
        (1, "updated", 1),
        (2, "deleted", 2),
        (3, "inserted", None),
    ]
    assert warehouse.changes_since(STOCK, 2).isEmpty()
    merge_stock_levels(warehouse, {1: 6})
    assert warehouse.changes_since(STOCK, 1) is None


@pytest.mark.parametrize("wanted", [[None], [None, 2], [1, 3], []])
def test_read_returns_only_requested_keys(spark, warehouse, wanted):
    levels = {None: 9, 1: 1, 2: 8, 3: 3}
    warehouse.replace(STOCK, make_stock_df(spark, {None: 0, 1: 1, 2: 2}))
    merge_stock_levels(warehouse, levels)
    keys = create_literal_df(spark, "id bigint", [[key] for key in wanted])
    assert collect_tuples(warehouse.read(STOCK, only=keys)) == [
        (key, levels[key]) for key in wanted
    ]


def test_small_change_sets_are_compacted_without_rewriting_snapshot(spark, warehouse):
    padding = F.sha2(F.col("id").cast("string"), 256).alias("note")
    warehouse.replace(
        STOCK, spark.range(20_000).select("id", F.lit(0).alias("level"), padding)
    )
    for step in range(MAX_CHANGE_SETS):
        rows = [(0, step, "n", "updated"), (step + 1, None, None, "deleted")]
        schema = "id bigint, level int, note string, _change string"
        warehouse.merge(STOCK, create_literal_df(spark, schema, rows))
    expected = [(0, MAX_CHANGE_SETS - 1)] + [
        (i, 0) for i in range(MAX_CHANGE_SETS + 1, 20_000)
    ]

    def get_unused_folder_types():
        return [
            Path(folder).name.split("-")[0]
            for folder in warehouse.unused_folders(STOCK)
        ]

    assert get_unused_folder_types() == ["changes"] * (MAX_CHANGE_SETS - 1)
    assert collect_tuples(warehouse.read(STOCK)) == expected
    warehouse.compact(STOCK)
    assert get_unused_folder_types().count("snapshot") == 1
    assert collect_tuples(warehouse.read(STOCK)) == expected
