"""Correlation matrices between columns and between assets.

Observations are never self-joined. Each task multiplies a bounded matrix of observations and emits
only the resulting moments.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_period
from barloom.functions.numeric import log_ratio
from barloom.operators.cleaning import column_name_at
from barloom.operators.grid import MinuteLag, fill_gaps
from barloom.operators.moments import (
    MOMENT_SCHEMA,
    column_moments,
    correlation,
    matrix_moments,
    moment_arrays,
    pool_moments,
)
from barloom.runtime import collect_at_most, create_small_df, hash_repartition
from barloom.schema import ASSET, KEY, MINUTE, TS

# A task multiplies the returns of at most two asset tiles over one time slice.
TILE_ASSETS = 512
SLICE_MINUTES = 1_000

# Caps the broadcast asset list. At this limit the matrix would already have a trillion cells.
MAX_ASSETS = 1_000_000


def column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of columns over the ``n_bars`` rows where all ``columns`` have a value."""
    moments = column_moments(df.dropna(subset=list(columns)), columns)
    return _to_symmetric_matrix(moments, len(columns)).select(
        column_name_at(columns, "a").alias("column_a"),
        column_name_at(columns, "b").alias("column_b"),
        F.col("n").alias("n_bars"),
        "correlation",
    )


def minute_returns(bars: DataFrame) -> DataFrame:
    """Compute the close's one-minute ``log_return`` on the gap-filled grid, dropping minutes without one."""
    grid = fill_gaps(bars.select(*KEY, "close"), {"_before": MinuteLag("close", 1)})
    return grid.select(*KEY, log_ratio("close", "_before").alias("log_return")).dropna()


def asset_correlations(bars: DataFrame) -> DataFrame:
    """Correlate minute returns for every ordered pair of assets over their shared minutes."""
    assets = _AssetIndex(bars)
    moments = pool_moments(_slice_moments(bars, assets, SLICE_MINUTES), ["i", "j"])
    matrix = assets.name(_to_symmetric_matrix(moments, assets.count), "a", "b")
    return matrix.select(
        "asset_a", "asset_b", F.col("n").alias("n_minutes"), "correlation"
    )


def bucketed_correlations(bars: DataFrame, bucket_minutes: int = 10_000) -> DataFrame:
    """Correlate minute returns per epoch-aligned bucket, for each asset pair with shared minutes in it."""
    assets = _AssetIndex(bars)
    partial_moments = _slice_moments(bars, assets, bucket_minutes).filter(
        F.col("i") < F.col("j")
    )
    return assets.name(
        pool_moments(partial_moments, ["bucket", "i", "j"]), "i", "j"
    ).select(
        "bucket",
        "asset_a",
        "asset_b",
        F.col("n").alias("n_minutes"),
        correlation().alias("correlation"),
    )


class _AssetIndex:
    """Zero-based index of the distinct assets in the bars, ordered by id."""

    def __init__(self, bars: DataFrame):
        asset_rows = collect_at_most(
            bars.select(ASSET).distinct(), MAX_ASSETS, "assets to correlate"
        )
        indexed_ids = enumerate(sorted(row[ASSET] for row in asset_rows))
        self.count = len(asset_rows)
        self.table = F.broadcast(
            create_small_df(
                bars.sparkSession, indexed_ids, f"place bigint, {ASSET} bigint"
            )
        )

    def name(self, pairs: DataFrame, index_a_col: str, index_b_col: str) -> DataFrame:
        """Look up the asset ids for two index columns and add them as ``asset_a`` and ``asset_b``."""
        joined_df = pairs.join(self.table.toDF(index_a_col, "asset_a"), index_a_col)
        return joined_df.join(self.table.toDF(index_b_col, "asset_b"), index_b_col)


def _slice_moments(
    bars: DataFrame, assets: _AssetIndex, bucket_minutes: int
) -> DataFrame:
    """Compute partial moments for asset indices ``i <= j``, per time slice of each bucket."""
    tile_assets = TILE_ASSETS

    def compute_tile_moments(key: tuple, table: pa.Table) -> pa.Table:
        bucket, _, first_tile, second_tile = (part.as_py() for part in key)
        minutes, row_indices = np.unique(table[TS].to_numpy(), return_inverse=True)
        asset_indices, column_indices = np.unique(
            table["place"].to_numpy(), return_inverse=True
        )
        returns = np.full((len(minutes), len(asset_indices)), np.nan)
        returns[row_indices, column_indices] = table["log_return"].to_numpy()
        left_mask = asset_indices // tile_assets == first_tile
        right_mask = asset_indices // tile_assets == second_tile
        moments = matrix_moments(returns[:, left_mask], returns[:, right_mask])
        i, j = np.meshgrid(
            asset_indices[left_mask], asset_indices[right_mask], indexing="ij"
        )
        pair_mask = (i <= j) & (moments[0] > 0)
        pairs = {
            "bucket": np.full(pair_mask.sum(), bucket),
            "i": i[pair_mask],
            "j": j[pair_mask],
        }
        return pa.table(pairs | moment_arrays(moments[:, pair_mask]))

    bucket_seconds = bucket_minutes * MINUTE
    asset_tile = F.floor(F.col("place") / tile_assets)
    last_tile = max(math.ceil(assets.count / tile_assets) - 1, 0)
    group_keys = {
        "bucket": epoch_period(bucket_seconds),
        "_slice": epoch_period(SLICE_MINUTES * MINUTE, F.col(TS) % bucket_seconds),
        "_first_tile": F.least(asset_tile, "_other_tile"),
        "_second_tile": F.greatest(asset_tile, "_other_tile"),
    }
    returns = (
        minute_returns(bars)
        .join(assets.table, ASSET)
        .withColumn("_other_tile", F.explode(F.sequence(F.lit(0), F.lit(last_tile))))
        .select(
            TS,
            "place",
            "log_return",
            *(expr.alias(name) for name, expr in group_keys.items()),
        )
    )
    schema = f"bucket bigint, i bigint, j bigint, {MOMENT_SCHEMA}"
    return (
        hash_repartition(returns, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(compute_tile_moments, schema)
    )


def _to_symmetric_matrix(moments: DataFrame, size: int) -> DataFrame:
    """Expand moments for ``i <= j`` into every cell ``(a, b)`` of a correlation matrix, including empty cells."""
    cells = moments.sparkSession.range(size * size).selectExpr(
        f"id div {size} AS a", f"id % {size} AS b"
    )
    cells = cells.withColumns({"i": F.least("a", "b"), "j": F.greatest("a", "b")})
    return cells.join(moments, ["i", "j"], "left").select(
        "a",
        "b",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(F.col("a") == F.col("b"), F.signum(correlation()))
        .otherwise(correlation())
        .alias("correlation"),
    )
