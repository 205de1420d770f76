"""Tests that streaming results match batch results regardless of micro-batching, replays or restarts."""

import os
from datetime import UTC, datetime

import pandas as pd
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from barloom.features.columns import MODEL_INPUTS
from barloom.features.sets import TAIL_BARS
from barloom.runtime import create_small_df
from barloom.schema import FEED_SCHEMA, TRADE_SCHEMA
from barloom.sources.files import Folder
from barloom.streaming.corrections import BarBuilder
from barloom.streaming.running import RunningMean
from tests.support.series import collect_column


def _with_random_arrival_order(df):
    """Add a random arrival number to each row, so duplicates can also arrive separately."""
    return df.withColumn("arrival", (F.rand(1) * 1_000).cast("int")).checkpoint()


def _make_feed(spark, *rows):
    return create_small_df(
        spark,
        [(ts, batch_no, 1, ts, 1, *[close] * 6) for batch_no, ts, close in rows],
        FEED_SCHEMA,
    )


def test_files_listed_and_read_per_batch_stay_constant(spark, tmp_path, monkeypatch):
    job = BarBuilder(spark, tmp_path)
    file_counts = []
    original_find = Folder.find
    original_parquet = DataFrameReader.parquet

    def track_file_access(paths):
        file_counts[-1] += len(paths)
        return paths

    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: track_file_access(original_find(folder, pattern)),
    )
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: original_parquet(reader, *track_file_access(paths)),
    )
    for minute in range(12):
        timestamp = datetime.fromtimestamp(60 * minute + 60, UTC)
        file_counts.append(0)
        job.handle(
            create_small_df(
                spark, [(minute, 1, timestamp, timestamp, 1.0, 1.0)], TRADE_SCHEMA
            ),
            minute,
        )
    assert file_counts[11] == file_counts[3]
    assert job.result().count() == 12


def test_running_mean_persists_state_until_reset(spark, tmp_path):
    job = RunningMean(spark, tmp_path, rows=3)
    for batch_id, close in enumerate([None, 2.0, None, 6.0]):
        job.handle(_make_feed(spark, (batch_id, 60 * batch_id, close)), batch_id)
    assert job.state.read().count() == 3
    assert len(list(tmp_path.glob("state/data-*"))) == 2

    restarted = RunningMean(spark, tmp_path, rows=3)
    restarted.handle(_make_feed(spark, (4, 240, 8.0)), 4)
    restarted.reset()
    restarted.handle(_make_feed(spark, (5, 300, None), (6, 360, 5.0)), 5)
    assert collect_column(restarted.result(), "close_mean") == pytest.approx(
        [0, 1, 4 / 3, 10 / 3, 16 / 3, 0, 2.5]
    )
    assert collect_column(restarted.result(), "n_rows") == [1, 2, 3, 3, 3, 1, 2]
