"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartloom.sources.filesystem import get_file_system, to_hadoop_path

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.app.name": "cartloom",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # If every build-side partition fits this limit, a hash join avoids sorting the order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Landed JSON files are small, so each task should read hundreds of them.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes partitions by compressed bytes. A cart line takes about 5 bytes in Parquet and 20 in a
# shuffle, but over 100 in a sort, so default-sized partitions would need gigabytes and spill.
PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # By default, a join partition skewed by a best-selling product is not split below 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
CART_BYTES_PER_PARTITION = 4 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get the active session or create one with recommended defaults that do not affect results."""
    default_conf = {} if SparkSession.getActiveSession() else DEFAULT_SPARK_CONF
    builder = SparkSession.builder.config(map={**default_conf, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    allow_repeated_json_keys(spark)
    return spark


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.

    This is the only setting that affects results, so the JSON input readers always apply it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def tune_partitions_for_carts(spark: SparkSession, input_bytes: int) -> None:
    """Scale partition count, rather than size, with cart volume. Does not affect results.

    Partition sizes already set on the session are preserved. The shuffle partition count is only
    ever increased, and adaptive query execution coalesces the partitions of small shuffles.
    """
    for key, size in PARTITION_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    num_partitions = spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    required_partitions = input_bytes // CART_BYTES_PER_PARTITION
    if required_partitions > int(num_partitions):
        spark.conf.set(INITIAL_PARTITION_NUM_KEY, required_partitions)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that goes with it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = tempfile.mkdtemp(prefix="cartloom-")
        get_file_system(spark, temp_folder).deleteOnExit(
            to_hadoop_path(spark, temp_folder)
        )
        sc.setCheckpointDir(temp_folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/cartloom-{uuid.uuid4().hex}"


class ScratchSpace:
    """A temporary folder for intermediate results that survive executor loss.

    As a context manager, it deletes the folder on exit so that streaming jobs do not accumulate
    files across micro-batches. Otherwise, the folder is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = new_work_folder(spark)
        self._files = get_file_system(spark, self.folder)
        self._path = to_hadoop_path(spark, self.folder)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Compute the DataFrame once by writing it to Parquet and reading it back.

        Unlike a checkpoint, this gives the planner accurate size statistics, so a small result is
        broadcast before the other side of a join has been shuffled.
        """
        location = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(location)
        return self._spark.read.schema(rows.schema).parquet(location)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in a ``ScratchSpace`` that lasts until the application ends."""
    return ScratchSpace(rows.sparkSession).materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
