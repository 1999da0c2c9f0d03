import pytest

from tests.messy_tables import write_messy_tables
from tests.support import LARGE_DATA_CONF
from trendlens.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "trendlens-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths for hot keys and large tables."""
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"))
