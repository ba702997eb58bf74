import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from ratebook.operators import joins
from ratebook.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Planning and compilation dominate the suite's hundreds of small queries; these two settings reduce that cost.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and malformed text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame the test writes, so its pre-write query plan can be inspected."""
    captured_dfs = []
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )
    return captured_dfs


@pytest.fixture
def shuffled(monkeypatch) -> list[DataFrame]:
    """Capture the left side of every shuffle join that a lookup performs during the test."""
    captured_dfs = []
    original_join = joins.balanced_join
    monkeypatch.setattr(
        joins,
        "balanced_join",
        lambda left_df, *args: captured_dfs.append(left_df)
        or original_join(left_df, *args),
    )
    return captured_dfs
