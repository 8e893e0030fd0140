from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from courtline.session import build_session

    scratch = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        app_name="courtline-tests",
        master="local[4]",
        shuffle_partitions=8,
        # Full metadata strings in plan text, so plan tests can read whole filters.
        extra_conf={"spark.checkpoint.dir": str(scratch), "spark.sql.maxMetadataStringLength": "10000"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
