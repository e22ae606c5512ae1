import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from larder.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.sql.ui.retainedExecutions": "20",
        # The tests run thousands of tiny stages, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@contextmanager
def _override_conf(spark, overrides):
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span shuffle partitions even on small inputs."""
    with _override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def eager_skew_handling(spark):
    """Disable automatic broadcast joins and lower the AQE skewed partition threshold to a few kilobytes."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with _override_conf(spark, overrides):
        yield
