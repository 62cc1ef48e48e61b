"""Shared test fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallywatch.defaults import HISTORY_START_VARIABLE, RUN_TIME_VARIABLE
from tallywatch.folders import HadoopFileSystem
from tallywatch.scratch import CHECKPOINT_DIR_KEY
from tallywatch.session import build_session
from tallywatch.sources.store import Store
from tests.builders import HISTORY_START, RUN_TIME, write_source_files
from tests.odd_data import make_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session", autouse=True)
def dates_of_the_samples():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_TIME_VARIABLE, RUN_TIME.isoformat())
        patch.setenv(HISTORY_START_VARIABLE, HISTORY_START.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Path to a sample dataset with four months of activity for about 200 businesses and 200 clients."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def stopped_while_writing(monkeypatch):
    """Return a context manager that interrupts a job after it writes a table's new rows but before it commits them."""
    write_text = HadoopFileSystem.write_text

    @contextmanager
    def interrupt_before_commit(table):
        def write_or_raise(fs, path, text):
            if f"/{table.name}/_versions/" in path:
                raise InterruptedError
            write_text(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFileSystem, "write_text", write_or_raise)
            yield

    return interrupt_before_commit


@pytest.fixture
def inbox(tmp_path):
    """Path to a source folder for the test to populate with ``write_source_files``."""
    return tmp_path / "raw"


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_source_files(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source_files(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def any_data(request):
    return request.getfixturevalue(request.param)
