"""Tests for table storage, CSV staging and scratch space."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from barloom.runtime import (
    CHECKPOINT_SETTING,
    collect_at_most,
    materialize,
    release_scratch,
    get_shared_folder,
    create_small_df,
)
from barloom.schema import DAY
from barloom.sources.csv_bars import read_lines
from barloom.sources.table import Table
from tests.support.plans import get_physical_plan

CSV_HEADER = "timestamp,Asset_ID,Count,Open,High,Low,Close,Volume,VWAP,Target"


def _make_bars(spark, closes):
    return create_small_df(
        spark,
        [(1, ts, close) for ts, close in closes.items()],
        "asset_id bigint, ts bigint, close double",
    )


def _read_closes(table):
    rows = table.read().collect()
    assert len({row.ts for row in rows}) == len(rows)
    return {row.ts: row.close for row in rows}


@pytest.mark.parametrize(
    ("buckets", "period_days"), [(None, None), (2, None), (None, 4), (2, 1)]
)
def test_upsert_replaces_entire_rows_and_is_idempotent(
    spark, tmp_path, buckets, period_days
):
    table = Table(spark, tmp_path / "it's a table")
    expected = {60: 1.0, DAY: 2.0, DAY + 60: 3.0, 5 * DAY: 4.0}
    table.write(_make_bars(spark, expected), buckets=buckets, period_days=period_days)
    for updates in [
        {DAY: None, 9 * DAY: 5.0},
        {DAY: None, 9 * DAY: 5.0},
        {9 * DAY + 60: 6.0, 120: 7.0},
        {},
    ]:
        table.upsert(_make_bars(spark, updates))
        expected |= updates
        assert _read_closes(table) == expected
    assert (
        len({os.path.dirname(path) for path in table.read().inputFiles()})
        == {None: 1, 4: 3, 1: 4}[period_days]
    )


@pytest.mark.parametrize("buckets", [None, 2])
def test_time_filtered_read_prunes_partitions(spark, tmp_path, buckets):
    table = Table(spark, tmp_path)
    table.write(
        _make_bars(spark, {day * DAY: 1.0 for day in range(20)}),
        buckets=buckets,
        period_days=4,
    )
    for df, expected_days, expected_periods in [
        (table.read([9]), [9], {2}),
        (table.read(since=7 * DAY, until=12 * DAY), range(7, 12), {1, 2}),
    ]:
        assert sorted(row.ts // DAY for row in df.collect()) == list(expected_days)
        assert {
            int(os.path.dirname(path).rpartition("=")[2]) for path in df.inputFiles()
        } == expected_periods
        assert "GreaterThanOrEqual(ts," in get_physical_plan(df)
    assert table.read([99]).count() == 0


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.write(_make_bars(spark, {day * DAY: 1.0 for day in range(50)}), period_days=1)
    existing_dirs = set(tmp_path.glob("data-*"))
    table.upsert(_make_bars(spark, {60: 2.0, 49 * DAY: 3.0}))
    (new_dir,) = set(tmp_path.glob("data-*")) - existing_dirs
    assert spark.read.parquet(str(new_dir)).count() == 3


def test_bucketed_table_writes_to_relative_path(spark, tmp_path):
    Table(spark, os.path.relpath(tmp_path)).write(
        _make_bars(spark, {60: 1.0}), buckets=2
    )
    assert list(tmp_path.glob("data-*/*.parquet"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    failing_df = _make_bars(spark, {60: 9.0}).withColumn(
        "close", F.raise_error("stop").cast("double")
    )
    with pytest.raises(Exception, match="stop"):
        table.write(failing_df)
    assert not table.exists()
    table.write(_make_bars(spark, {60: 1.0}))
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df)
    assert _read_closes(table) == {60: 1.0}


def test_table_discards_only_versions_it_wrote_itself(spark, tmp_path):
    Table(spark, tmp_path).write(_make_bars(spark, {60: 0.0}))
    existing_paths = set(tmp_path.rglob("*"))
    table = Table(spark, tmp_path)
    table.upsert(_make_bars(spark, {120: 0.0}))
    for close in (1.0, 2.0, 3.0):
        table.write(_make_bars(spark, {60: close}))
        table.discard_own_versions(keep=2)
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert _read_closes(table) == {60: 3.0}


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 3_001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((row.line_id, row.line_no, int(row.line_text)) for row in lines) == [
        (n, n, n) for n in range(1, 3_001)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_released_per_session(spark):
    other_session = spark.newSession()
    retained_path, released_path = (
        materialize(session.range(3)).inputFiles()[0].removeprefix("file://")
        for session in (spark, other_session)
    )
    release_scratch(other_session)
    assert retained_path.startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert os.path.exists(retained_path) and not os.path.exists(released_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
