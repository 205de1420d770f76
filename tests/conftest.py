"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing sf0.001, sf0.01 and sf0.1."""

import os
from contextlib import contextmanager

import pytest

from barloom.operators.blocks import BLOCK_ROWS_SETTING
from barloom.runtime import CHECKPOINT_SETTING, get_session

# Use small blocks so that even the shortest test series crosses many block boundaries.
TEST_BLOCK_ROWS = 100


def pytest_addoption(parser):
    parser.addoption(
        "--markets",
        default="awkward,sf0.001",
        help="the data to run the jobs on: 'awkward' and folders of TEST_DATA_DIR, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "market" in metafunc.fixturenames:
        metafunc.parametrize(
            "market",
            metafunc.config.getoption("markets").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Smaller than a block, so that groups span multiple Arrow batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "90",
        # Far from UTC, to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        BLOCK_ROWS_SETTING: str(TEST_BLOCK_ROWS),
    }
    session = get_session("barloom tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def with_block_rows(spark):
    @contextmanager
    def override_block_rows(block_rows):
        spark.conf.set(BLOCK_ROWS_SETTING, str(block_rows))
        try:
            yield
        finally:
            spark.conf.set(BLOCK_ROWS_SETTING, str(TEST_BLOCK_ROWS))

    return override_block_rows
