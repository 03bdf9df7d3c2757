import pytest

from courtledger.operators.hot_groups import MIN_ROWS_SETTING
from courtledger.session import build_session
from tests.support.hostile import write_empty_copy, write_fuzzed_copy
from tests.support.tables import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with a half-hour offset and DST, which must not affect results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """A session with a skew threshold low enough to split the largest groups of small tables."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "5")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Input data directories: three scale factors, a fuzzed copy and an empty copy."""
    tiny, small, medium = map(data_folder, ("sf0.001", "sf0.01", "sf0.1"))
    return {
        "tiny": tiny,
        "small": small,
        "medium": medium,
        "hostile": write_fuzzed_copy(small, tmp_path_factory.mktemp("hostile")),
        "empty": write_empty_copy(tiny, tmp_path_factory.mktemp("empty")),
    }
