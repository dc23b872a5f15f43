"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strata.lake import Lake
from strata.session import session_builder
from tests.odd_tables import write_fuzzed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        f"-Dderby.system.home={base_dir}",
    ]
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Results must be in UTC for any session time zone; a non-UTC zone exposes conversion bugs.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = (
        session_builder("strata tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest raw tables with fuzzed edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_fuzzed_tables(data_dir / "sf0.001", output_dir, seed=1)
    return str(output_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), buckets=4)
