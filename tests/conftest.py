from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from lastro.session import CHECKPOINT_DIR_KEY, build_session, session_settings
from lastro.sources.inputs import Inputs
from lastro.sources.warehouse import Warehouse
from tests import odd_rows
from tests.books import InputTablesBuilder
from tests.builders import LOAD_TIME, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Use a non-UTC zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.generate_tables(seed=1)
    )


@pytest.fixture
def sample(spark: SparkSession, sample_dir: str) -> Inputs:
    return Inputs(spark, sample_dir)


@pytest.fixture
def odd(spark: SparkSession, odd_dir: str) -> Inputs:
    return Inputs(spark, odd_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), LOAD_TIME)


@pytest.fixture
def shared(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Provide an empty shared directory isolated to the current test."""
    folder = tmp_path / "shared [1]"
    folder.mkdir()
    monkeypatch.setattr("lastro.session.shared_folder", lambda _: str(folder))
    return folder


@pytest.fixture
def books(spark: SparkSession, tmp_path: Path) -> InputTablesBuilder:
    return InputTablesBuilder(spark, tmp_path / "books")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override a session setting for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            session_settings(spark, {key: str(value)})
        )


@pytest.fixture
def plans_run(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plans of subsequent Parquet writes, checkpoints, counts and collects."""
    configure("spark.sql.maxMetadataStringLength", 2000)
    plans, dataframe_cls = [], type(spark.range(0))

    def patch_action(target_cls, action):
        original = getattr(target_cls, action)

        def wrapper(self, *args, **kwargs):
            df = getattr(self, "_df", self)
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_cls, action, wrapper)

    patch_action(DataFrameWriter, "parquet")
    for action in ("checkpoint", "collect", "count", "toArrow"):
        patch_action(dataframe_cls, action)
    return plans
