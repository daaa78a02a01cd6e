import os
from pathlib import Path

import pytest

from cartloom.session import build_session
from cartloom.sources.warehouse import Warehouse
from tests import odd_shop

# The tests run thousands of tiny jobs, so per-job overhead dominates the runtime.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)
LOW_OVERHEAD_CONF = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a zone west of UTC with DST to expose results that depend on the session time zone.
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf | LOW_OVERHEAD_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("odd_shop")
    odd_shop.write(input_dir, odd_shop.tables(seed=1))
    return input_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), publish=False)
