import os

import pytest

from hedgerow.operators import borders, ground, locate, mask, skew
from hedgerow.operators.grid import CellSizing
from hedgerow.session import build_session
from tests.support import ReferenceDataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR that the jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    # Tests are too short to benefit from the JVM's optimising JIT compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    session = build_session("local[*,2]", settings, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(request):
    """The reference dataset used to check job output."""
    return ReferenceDataset(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables"))
    )


@pytest.fixture(scope="session")
def tiny():
    """The smallest dataset, for exact arithmetic and for tests that run a job several times."""
    return ReferenceDataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def salting(monkeypatch):
    """Force salting by treating every key with more than a few rows as a hot key."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)


@pytest.fixture(params=["large tiles", "small, divided and salted tiles"])
def any_tiling(request, monkeypatch):
    """Run a test with both the default tiling and the tiling used for large, skewed data."""
    if request.param != "large tiles":
        request.getfixturevalue("salting")
        for module in (borders, ground, locate, mask):
            monkeypatch.setattr(module, "TILES", CellSizing(cell_to_box=0.9, crowded=2))
