"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.shops import LARGE_DATA_CONF, edge_case_tables, write_tables
from tillmart.session import build_session
from tillmart.sources import store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with two task attempts and a non-UTC time zone; neither should affect results."""
    work_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-Dderby.stream.error.file={work_dir}/derby.log",
        # Tests run many short queries, where the optimizing JIT compiler only adds overhead.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
    )
    session = build_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the dataset path for scale factor 0.001."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the dataset path for scale factor 0.01, enough to evaluate estimates and models."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small, skewed edge-case dataset in which hot keys each hold a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings: Callable[[dict[str, object]], None]) -> None:
    """Force the large-table code paths: probing, salting, many ranges and no broadcasts."""
    settings(LARGE_DATA_CONF)


@pytest.fixture
def shuffled_for_writing(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], int]:
    """Return a function that counts rows with a given column shuffled for partitioned writes."""
    repartition, counts = store._dealt, []

    def count_and_repartition(df, by):
        counts.append((df.columns, df.count()))
        return repartition(df, by)

    monkeypatch.setattr(store, "_dealt", count_and_repartition)
    return lambda column: sum(count for columns, count in counts if column in columns)
