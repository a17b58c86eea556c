import os

import pytest

from podium.session import build_session
from tests.support import awkward_pages, awkward_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to expose jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Thousands of tiny jobs run faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    site_tables = {
        "site_pages": awkward_pages.build_fetch_log(),
        "site_medal_table": awkward_tables.site_medal_table(),
    }
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **awkward_tables.build_tables(),
        **site_tables
    )


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
