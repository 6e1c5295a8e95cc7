"""The Spark session, and the folders of source tables that the jobs are tested on."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from segmentlab.operators.groups import create_local_table
from segmentlab.session import build_session
from segmentlab.sources.saved import load_table
from segmentlab.sources.storage import Folder
from tests.support.town import build_source_tables, write_tables
from tests.support.truth import DuckDBOracle

TOWN = "town"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"test every job on this folder under TEST_DATA_DIR, or on '{TOWN}'; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        usual = [TOWN, *getattr(metafunc.module, "ALSO_ON", [])]
        names = metafunc.config.getoption("tables") or usual
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp(TOWN), build_source_tables())


@pytest.fixture(scope="session")
def data_dir(request, town_dir):
    if request.param == TOWN:
        return town_dir
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def truth(data_dir):
    return DuckDBOracle(data_dir)


@pytest.fixture
def table(spark):
    """Make a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_table(spark, rows, schema)


@pytest.fixture
def saved(spark, tmp_path):
    """Read a table that a job has saved in the test's folder."""
    return lambda name: load_table(Folder(spark, str(tmp_path / name)))


@pytest.fixture
def configure(spark):
    """Change session settings until the end of the test."""
    before = {}

    def change(settings):
        for name, value in settings.items():
            before.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_at_next_commit():
    """Expect a block to fail just before, or just after, it writes its first manifest."""
    write_text = Folder.write_text

    @contextmanager
    def stop(after: bool):
        def interrupted(*arguments):
            if after:
                write_text(*arguments)
            raise OSError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by"
        ):
            patch.setattr(Folder, "write_text", interrupted)
            yield

    return stop
