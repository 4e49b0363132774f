"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from emberline.operators.blocks import MIN_BLOCK_ROWS_SETTING
from emberline.session import build_session, default_settings
from emberline.streaming.replay import MIN_DELIVERIES_SETTING
from tests.fleet import write_fleet
from tests.site import JobHarness


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--block-rows",
        help="cut keys into blocks of about this many rows in every test",
    )
    parser.addoption("--deliveries", help="replay every stream in this many deliveries")


@pytest.fixture(scope="session")
def spark(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "512k",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC time zone to catch results that depend on it.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        MIN_BLOCK_ROWS_SETTING: request.config.getoption("--block-rows", None),
        MIN_DELIVERIES_SETTING: request.config.getoption("--deliveries", None),
    }
    session = build_session(
        "tests", "local[*]", {name: value for name, value in settings.items() if value}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> str:
    """The directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def fleet(test_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory containing the smallest sample tables, extended with synthetic edge-case rows."""
    data_dir = tmp_path_factory.mktemp("fleet")
    write_fleet(data_dir, f"{test_data}/sf0.001")
    return str(data_dir)


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> JobHarness:
    return JobHarness(spark, tmp_path)


@pytest.fixture
def tiny_blocks(spark: SparkSession) -> Iterator[None]:
    """Treat any key with more than a few rows as a hot key."""
    with default_settings(spark, {MIN_BLOCK_ROWS_SETTING: "3"}):
        yield


@pytest.fixture(params=["whole keys", "cut keys"])
def any_blocks(request: pytest.FixtureRequest) -> None:
    if request.param == "cut keys":
        request.getfixturevalue("tiny_blocks")


@pytest.fixture
def lookups(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[tuple[str, int]]:
    """Record each ``DataFrame.first`` call: its columns and the number of other calls still in flight."""
    df_class = type(spark.range(0))
    calls = []
    in_flight = []
    original_first = df_class.first

    def spy_first(df: DataFrame) -> Row | None:
        calls.append((", ".join(df.columns), len(in_flight)))
        in_flight.append(df)
        try:
            return original_first(df)
        finally:
            in_flight.pop()

    monkeypatch.setattr(df_class, "first", spy_first)
    return calls


@pytest.fixture
def many_deliveries(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, {MIN_DELIVERIES_SETTING: "4"}):
        yield
