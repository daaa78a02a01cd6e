"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from cartloom.queries import sql
from cartloom.sources import inputs
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import CORE_TABLES, Table
from tests.odd_shop import SCHEMAS, write

# Simulate large inputs: disable auto-broadcast joins and lower AQE size thresholds to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def product(
    id, price=1.0, category="tools", file="products_20260101", title="Thing", day=1
):
    return {
        "id": id,
        "title": title,
        "price": price,
        "category": category,
        **_make_load_metadata(file, day),
    }


def user(id, first="Ann", last="Lee", city="Leeds", file="users_20260101", day=1):
    name = {"firstname": first, "lastname": last}
    return {
        "id": id,
        "name": name,
        "address": {"city": city},
        **_make_load_metadata(file, day),
    }


def cart(id, user_id, lines, file="carts_20260101", date="2026-01-01", day=1):
    products = lines and [
        line and {"product_id": line[0], "quantity": line[1]} for line in lines
    ]
    record = {"id": id, "user_id": user_id, "date_text": date, "products": products}
    return {**record, **_make_load_metadata(file, day)}


def _make_load_metadata(file, day):
    return {"source_file": file, "loaded_at": datetime(2026, 1, day, 0, 5)}


def make_input_df(spark, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema; missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[table]), inputs.SCHEMAS[table]
    )


def landed(spark, **records: list[dict]) -> dict[str, DataFrame]:
    return {
        entity: make_input_df(spark, f"raw_{entity}", rows)
        for entity, rows in records.items()
    }


def files(spark, bodies: Mapping[str, str]) -> DataFrame:
    saved_at = datetime(2026, 5, 1)
    rows = [
        {"file_name": name, "saved_at": saved_at, "body": body}
        for name, body in bodies.items()
    ]
    return make_input_df(spark, "fetched_files", rows)


def collect_tuples(result, *columns: str, ordered: bool = False) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, sorting them unless ``ordered`` is set."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (cell is not None, round(cell, 6) if type(cell) is float else cell)
        for cell in row
    ]


def assert_results_equal(actual, expected, ordered: bool = False) -> None:
    """Assert that columns, types and rows match, comparing doubles with a sub-cent tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_tuples(actual, ordered=ordered)
    expected_rows = collect_tuples(expected, ordered=ordered)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows)


def _is_close(a, b) -> bool:
    both_floats = type(a) is float and type(b) is float
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) if both_floats else a == b


def run_duckdb(input_dir: Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(input_dir: Path, query_name: str) -> pa.Table:
    """Run the library's reference SQL for a query and return the result."""
    return run_duckdb(input_dir, sql.statement(query_name))


def assert_tables_match_reference(warehouse: Warehouse, input_dir: Path) -> None:
    """Assert that all seven core tables match a full rebuild from the input tables."""
    for table in CORE_TABLES:
        assert_results_equal(
            warehouse.read(table),
            run_reference_sql(input_dir, table.name.replace("stg_", "stage_")),
        )


def crash_before_commit(table: Table):
    """A made-up crash after the table's new files are written and before they are made visible."""
    original_commit = Warehouse._commit

    def commit_or_fail(warehouse, target, version):
        if target == table:
            raise OSError("made-up crash")
        original_commit(warehouse, target, version)

    return mock.patch.object(Warehouse, "_commit", commit_or_fail)


def submit_concurrently(jobs: Mapping[object, Callable]) -> dict[object, Future]:
    """Run small Spark jobs concurrently to save time, returning a completed future for each."""
    with ThreadPoolExecutor(8) as pool:
        return {key: pool.submit(job) for key, job in jobs.items()}


@contextmanager
def settings(spark, changed: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_plans(action: Callable[[], object]) -> str:
    """Return the physical plans of every DataFrame that ``action`` writes to Parquet or returns."""
    write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as spy:
        result = action()
    dfs = [call.args[0]._df for call in spy.call_args_list]
    dfs += [result] if isinstance(result, DataFrame) else []
    return "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)


def generate_shop(spark, cart_id="id DIV 6", product_id="pmod(hash(id DIV 2), 900)"):
    """Generate 800 products and 120,000 one-line cart records, by default two versions per line."""
    loaded_at = (
        "TIMESTAMP_NTZ '2026-01-05' + make_ym_interval(0, int(id % 3)) AS loaded_at"
    )
    carts_df = spark.range(120_000, numPartitions=8).selectExpr(
        f"bigint({cart_id}) AS id",
        "id % 50 AS user_id",
        "'2026-01-01' AS date_text",
        f"array(struct(bigint({product_id}) AS product_id, id % 7 AS quantity)) AS products",
        "concat('carts_', id % 5) AS source_file",
        loaded_at,
    )
    products = [product(i, i / 4, f"category {i % 4}") for i in range(800)]
    return landed(spark, products=products) | {"carts": carts_df}


def write_input_tables(input_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    write(input_dir, {name: rows_by_table.get(name, []) for name in SCHEMAS})
    return str(input_dir)


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    """Count the Spark jobs that ``action`` triggers across all threads."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_count = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - initial_count


def get_shuffle_partition_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the DataFrame and return the partition sizes, in bytes, of each shuffle stage."""
    df.collect()
    sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return sizes
