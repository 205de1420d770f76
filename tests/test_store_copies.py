"""Tests for deduplicating bars as part of the single shuffle used for bucketing."""

import re

from barloom.operators.cleaning import deduplicate_within_batches


def test_heavily_duplicated_bar_is_emitted_once_per_arrow_batch(spark):
    batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    duplicates = spark.range(3 * batch_size, numPartitions=1).selectExpr(
        "7L AS asset_id", "60L AS ts", "1D AS close"
    )
    assert deduplicate_within_batches(duplicates).collect() == [(7, 60, 1.0)] * 3
