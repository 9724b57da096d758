import os
from pathlib import Path

import pytest

from hearthmark.session import build_session
from tests import made_up

SYNTHETIC_DATASET = "made_up"

# Test queries are too short to benefit from the optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help=f"Comma-separated tables to test on: '{SYNTHETIC_DATASET}' or folders in TEST_DATA_DIR.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables") or getattr(
            metafunc.module, "TABLES", SYNTHETIC_DATASET
        )
        metafunc.parametrize("data_dir", dataset_names.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def uncoalesced(spark):
    """Return a session without AQE coalescing, so small shuffles stay partitioned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory) -> str:
    """Return a directory with a small synthetic version of every table, including edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp(SYNTHETIC_DATASET), **made_up.make_all_tables()
    )


@pytest.fixture
def data_dir(request, made_up_dir) -> str:
    if request.param == SYNTHETIC_DATASET:
        return made_up_dir
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
