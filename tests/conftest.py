import os
from pathlib import Path

import pytest

from railhouse.session import build_session
from railhouse.sources.warehouse import Warehouse
from tests.feeds import boundary_value_rows, write_feed, write_edge_case_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use an unusual UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_feed() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_feed(tmp_path_factory) -> str:
    return write_edge_case_feed(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def extreme_feed(tmp_path_factory) -> str:
    return write_edge_case_feed(
        tmp_path_factory.mktemp("extreme"), seed=2, more_rows=boundary_value_rows()
    )


@pytest.fixture(scope="session")
def empty_feed(tmp_path_factory) -> str:
    return write_feed(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded", "odd", "empty"])
def any_feed(request) -> str:
    return request.getfixturevalue(f"{request.param}_feed")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
