"""Shared fixtures. TEST_DATA_DIR contains the dataset folders, and TEST_TABLES overrides the default dataset."""

import os
from pathlib import Path

import duckdb
import pytest

from rainloom.session import build_session
from tests.learning_data import FeatureTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        # The tests run many short queries, which do not benefit from the optimising JIT compiler (C2).
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_folder) -> str:
    return str(data_folder / os.environ.get("TEST_TABLES", "sf0.01"))


@pytest.fixture(scope="session")
def small_tables(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def large_tables(data_folder) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def duck(tables):
    """Yield a DuckDB connection with the test tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@pytest.fixture(scope="session")
def feature_table(tables) -> FeatureTable:
    return FeatureTable.read(tables)


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df, *args)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan)
    return plans
