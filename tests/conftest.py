import os
import uuid
from pathlib import Path

import pytest

from rxlake.session import start_session
from rxlake.sources.warehouse import Warehouse
from tests import samples
from tests.helpers import LARGE_DATA_CONF, configured, write_data_folder

JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so favour fast JIT compilation and small buffers.
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("rxlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["small", "like_large"])
def either_size(request, spark):
    """Run a test twice: with the default config, and with the large-data code paths forced."""
    with configured(spark, LARGE_DATA_CONF if request.param == "like_large" else {}):
        yield


@pytest.fixture
def like_large_data(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def new_warehouse(spark, tmp_path):
    """Return a factory that opens a warehouse folder under a unique catalog schema name."""

    def open_warehouse(name="warehouse", shards=1):
        return Warehouse(
            spark, f"test_{uuid.uuid4().hex}", str(tmp_path / name), shards
        )

    return open_warehouse


@pytest.fixture
def warehouse(new_warehouse):
    return new_warehouse()


@pytest.fixture(scope="session")
def given_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the given tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def population_folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("population"), **samples.make_population_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
