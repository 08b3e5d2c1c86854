import os

import pytest

from tests.awkward import write_edge_case_datasets
from wakeline.operators.hot_groups import MIN_SLICE_ROWS_SETTING
from wakeline.session import get_session, settings_applied

# Simulate large-scale execution on a few hundred rows: slice groups, disable automatic broadcast
# joins, and split files across partitions. Also use a non-UTC session time zone.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS_SETTING: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "wakeline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Use only the C1 JIT compiler, which is faster for the thousands of tiny plans the tests run.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def spark_at_scale(spark):
    with settings_applied(spark, LARGE_SCALE_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_datasets(output_dir, empty=True)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
