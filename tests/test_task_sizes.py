"""Partition count must scale with cart volume so that partition size stays bounded."""

import pytest

from cartloom.session import INITIAL_PARTITION_NUM_KEY, PARTITION_SIZE_CONF
from cartloom.sources.inputs import read_input, stream_input
from tests.helpers import settings


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write about 30 MB of carts and return the input directory."""
    input_dir = tmp_path_factory.mktemp("carts")
    cart_ids = spark.range(240_000, numPartitions=8)
    carts = cart_ids.selectExpr("id", "sha2(string(id), 512) AS source_file")
    carts.write.parquet(str(input_dir / "raw_carts.parquet"), compression="none")
    return str(input_dir)


@pytest.fixture
def one_core(spark):
    """Yield the session with Spark's default partition sizes and minimal parallelism settings."""
    parallelism_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "2",
    }
    partition_conf = PARTITION_SIZE_CONF | {INITIAL_PARTITION_NUM_KEY: "2"}
    with settings(spark, parallelism_conf | partition_conf):
        for key in partition_conf:
            spark.conf.unset(key)
        yield spark


def test_carts_are_read_and_shuffled_in_small_partitions(one_core, folder):
    carts = read_input(one_core, folder, "raw_carts")
    assert carts.rdd.getNumPartitions() >= 4
    shuffled_df = carts.union(carts).repartition("id")
    assert shuffled_df.rdd.getNumPartitions() >= 4


def test_explicit_partition_settings_are_preserved(one_core, folder):
    overrides = dict.fromkeys(PARTITION_SIZE_CONF, "100m") | {
        INITIAL_PARTITION_NUM_KEY: "500"
    }
    for key, value in overrides.items():
        one_core.conf.set(key, value)
    assert read_input(one_core, folder, "raw_carts").rdd.getNumPartitions() == 1
    assert {key: one_core.conf.get(key) for key in overrides} == overrides


def test_streamed_carts_are_read_and_shuffled_in_small_partitions(
    one_core, folder, tmp_path
):
    partition_counts = []

    def record_partition_counts(batch_df, _):
        shuffled_df = batch_df.union(batch_df).repartition("id")
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (batch_df, shuffled_df)
        )

    writer = stream_input(one_core, folder, "raw_carts").writeStream.foreachBatch(
        record_partition_counts
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert min(partition_counts) >= 4
