"""Shared pytest fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def sample(test_data: str) -> str:
    """The directory containing the smallest sample corpus."""
    return f"{test_data}/sf0.001"


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle partitions: the operators have many stages, and task overhead dominates on small corpora."""
    setting = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    yield
    spark.conf.set(setting, original_value)
