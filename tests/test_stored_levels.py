"""Tests that feature sets store smoothing state sparsely and can still resume from any minute."""

import pytest
from pyspark.sql import functions as F

from barloom.features import sets
from barloom.features.resume import compute_incremental, tail_of
from barloom.runtime import materialize
from tests.support.frames import assert_frames_equal


@pytest.mark.parametrize("compute", [sets.window_features, sets.trend_features])
def test_smoothing_state_is_sparse_and_resumable_from_any_bar(spark, compute):
    # Stagger asset start times so the cutoff falls at every offset from a stored state, including during warm-up.
    cutoff_ts = 3600 * 170
    bars = (
        spark.range(24 * 200)
        .selectExpr(
            "id % 24 AS asset_id",
            "3600 * (id div 24) AS ts",
            "if(id % 37 = 0, NULL, 12 + cos(id)) AS high",
            "8 + cos(3 * id) AS low",
            "if(id % 53 = 0, NULL, 10 + sin(id * id)) AS close",
            "double(id % 7) AS volume",
        )
        .filter("ts >= 3600 * 7 * asset_id")
    )
    full_df = materialize(compute(bars))
    n_rows, *state_counts = full_df.agg(
        F.count("*"), *(F.count(name) for name in full_df.columns if name[0] == "_")
    ).first()
    assert 0 < min(state_counts) and max(state_counts) < n_rows / 3

    tail_df = materialize(
        tail_of(
            bars.join(full_df, ["asset_id", "ts"]).filter(F.col("ts") < cutoff_ts),
            sets.TAIL_BARS,
        )
    )
    incremental_df = compute_incremental(
        compute, tail_df, bars.filter(F.col("ts") >= cutoff_ts), cutoff_ts, 30
    )
    assert_frames_equal(
        sets.drop_internal_columns(incremental_df),
        sets.drop_internal_columns(full_df).filter(F.col("ts") >= cutoff_ts),
        atol=1e-10,
    )
