"""At scale, IDs have high cardinality per file, so they are stored without dictionary encoding."""

from cartloom import tables
from cartloom.sources.filesystem import size_in_bytes
from tests.helpers import assert_results_equal


def test_staged_lines_are_smaller_without_dictionary_encoding(
    spark, warehouse, tmp_path
):
    lines = spark.range(150_000, numPartitions=1).selectExpr(
        "id DIV 3 * 80 + pmod(hash(id DIV 3), 80) AS cart_id",
        "bigint(pmod(hash(cart_id), 1500000)) AS user_id",
        "bigint(pmod(hash(id), 500000)) AS product_id",
    )
    lines.write.parquet(str(tmp_path / "default"), compression="zstd")
    warehouse.replace(tables.STG_CARTS, lines)
    stored_df = warehouse.read(tables.STG_CARTS)
    (file,) = stored_df.inputFiles()
    assert size_in_bytes(spark, file) < 0.9 * size_in_bytes(
        spark, str(tmp_path / "default")
    )
    assert_results_equal(stored_df, lines)
