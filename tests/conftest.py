import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from partsdock.groups import HOT_ROWS_SETTING
from partsdock.jobs.asset_stream import STRETCH_FILES_SETTING
from partsdock.jobs.part_links import BLOCK_LINKS_SETTING
from partsdock.session import SETTINGS
from partsdock.sources.lake import Lake
from partsdock.sources.store import Store
from tests.messy_data import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS | settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sets sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=7)


@pytest.fixture(scope="session")
def messy(spark, messy_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict[str, object]):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="session")
def as_if_huge() -> dict[str, object]:
    """Return settings that force small inputs onto the code paths for skewed keys and tables too large to broadcast."""
    limits = {HOT_ROWS_SETTING: 3, BLOCK_LINKS_SETTING: 16, STRETCH_FILES_SETTING: 16}
    return limits | {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(params=["small", "huge"])
def either_scale(request, configured, as_if_huge):
    with configured(as_if_huge if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def published(spark):
    """Return a function that reads a table from an output folder's last completed run, as an external reader would."""
    return lambda output, table: spark.read.parquet(
        str(output / (output / "_CURRENT").read_text() / table)
    )


@pytest.fixture
def written_plans(monkeypatch, configured):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with configured(
        {
            "spark.sql.maxMetadataStringLength": 10**6,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    ):
        yield plans


@pytest.fixture
def hashed_paths(monkeypatch):
    """Capture the path of a lake file each time it is hashed during the test."""
    paths, original_fingerprint = [], Lake.fingerprint

    def fingerprint_spy(lake, objects_df):
        paths.extend(row.object_path for row in objects_df.collect())
        return original_fingerprint(lake, objects_df)

    monkeypatch.setattr(Lake, "fingerprint", fingerprint_spy)
    return paths


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that fails a job once a commit with the given table is staged but not yet published."""
    original_commit = Store.commit

    @contextmanager
    def inject_failure(table: str):
        @contextmanager
        def failing_commit(store, **notes):
            with original_commit(store, **notes) as pending:
                yield pending
                if table in pending.tables:
                    raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Store, "commit", failing_commit)
            yield

    return inject_failure


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Return a context manager that fails a job immediately after its first commit."""
    original_commit = Store.commit

    @contextmanager
    def failing_commit(store, **notes):
        with original_commit(store, **notes) as pending:
            yield pending
        raise InterruptedError("stopped by the test")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch:
            patch.setattr(Store, "commit", failing_commit)
            yield

    return inject_failure
