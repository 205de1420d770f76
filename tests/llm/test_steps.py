"""Test intermediate table materialization and aggregation over skewed keys."""

import os

import pytest
from pyspark.sql import functions as F

from barloom.llm import corpus
from barloom.llm.groups import with_group_aggregates
from barloom.llm.steps import steps, store
from tests.llm.corpora import make_documents_df
from tests.support.plans import get_physical_plan


def test_steps_write_to_checkpoint_dir_and_clean_up_on_exit(spark):
    with steps(spark) as step:
        temp_path, persistent_path = (
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
            for materialize in (step, store)
        )
    assert temp_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert os.path.exists(persistent_path) and not os.path.exists(temp_path)


def test_failed_step_leaves_session_config_unchanged(spark):
    config_keys = [
        f"spark.sql.{prefix}autoBroadcastJoinThreshold" for prefix in ("", "adaptive.")
    ]
    original_values = [spark.conf.get(key) for key in config_keys]
    with pytest.raises(Exception, match="stop"):
        store(spark.range(1).select(F.raise_error("stop").cast("int").alias("never")))
    assert [spark.conf.get(key) for key in config_keys] == original_values


def test_skewed_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(20_000).selectExpr(
        "id", "if(id < 18000, -1, id) AS label"
    )
    result = with_group_aggregates(
        skewed_df, ["label"], ["id"], min_size=2, last=F.max("id")
    )
    partition_counts = (
        result.groupBy(F.spark_partition_id(), "group_size", "last").count().collect()
    )
    assert {(row.group_size, row["last"]) for row in partition_counts} == {
        (18_000, 17_999)
    }
    assert max(row["count"] for row in partition_counts) < 18_000 / 3


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_dropped_keys_are_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", limit)
    docs = corpus.Corpus(make_documents_df(spark, [(1, "a"), (2, "b"), (3, "c")]))
    filtered_df = docs.without(docs.texts.filter("doc_id != 2"))
    assert ("Broadcast" in get_physical_plan(filtered_df)) == is_broadcast
    assert [row.doc_id for row in filtered_df.collect()] == [2]
