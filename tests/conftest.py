import contextlib
import os

import pytest

from citydesk import settings
from citydesk.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared_dir = tmp_path_factory.mktemp("shared")
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(shared_dir),
        # Use a zone with DST and a large UTC offset to expose session time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start outside the source tree so that workers cannot import the package, as on a cluster.
    with contextlib.chdir(shared_dir):
        session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def smallest_tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark):
    """Override session options for one test and restore them on teardown."""
    previous_values = []

    def set_options(options):
        for key, value in options.items():
            previous_values.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield set_options
    for key, previous_value in reversed(previous_values):
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@pytest.fixture
def nothing_is_small(configure):
    """Lower the size thresholds to force the query plans for large data."""
    configure(
        {
            settings.MAX_BROADCAST_BYTES.key: "0",
            settings.MAX_INLINE_VALUES.key: "0",
            settings.HOT_KEY_ROWS.key: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Parametrize a test over the query plans for small and large lookups."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
