"""Lookup joins that handle heavily skewed join keys on the large side."""

from collections.abc import Sequence
from weakref import WeakSet

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.blocks import block_rows
from barloom.schema import ASSET, KEY, WEIGHT

# Lookup rows have only a few numeric columns, so this limits a broadcast to a few tens of megabytes.
BROADCAST_ROWS = 200_000
SALT_BUCKETS = 64

_counted_lookups: WeakSet[DataFrame] = WeakSet()


def materialize_if_small(
    lookup: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Materialize the lookup in memory if it has at most ``broadcast_rows`` rows; otherwise return it unchanged.

    :func:`join_lookup` does not recount a materialized lookup.
    """
    if lookup in _counted_lookups:
        return lookup
    arrow_table = lookup.limit(broadcast_rows + 1).toArrow()
    if arrow_table.num_rows > broadcast_rows:
        return lookup
    materialized_df = lookup.sparkSession.createDataFrame(arrow_table, lookup.schema)
    _counted_lookups.add(materialized_df)
    return materialized_df


def is_held(lookup: DataFrame) -> bool:
    """Return whether :func:`materialize_if_small` materialized the lookup, so joining it needs no shuffle."""
    return lookup in _counted_lookups


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str] = KEY,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup with one row per key, without sending a hot key to a single task.

    The lookup is evaluated eagerly and broadcast if it has at most ``broadcast_rows`` rows.
    Larger lookups use a sort-merge join, salted with a hash of the ``salt_by`` columns.
    """
    lookup = materialize_if_small(lookup, broadcast_rows)
    if lookup in _counted_lookups:
        return df.join(F.broadcast(lookup), list(on), "left")
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*salt_by), F.lit(SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_salt"], "left").drop(
        "_salt"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key ``on`` appears in ``keys_df``, preserving duplicates in ``df``.

    Hot keys (those with more rows than a block) are looked up once, and their rows bypass the shuffle.
    """
    hot_keys = (
        df.groupBy(on).count().filter(F.col("count") > block_rows(df.sparkSession))
    )
    hot_key_matches = hot_keys.join(
        keys_df.select(on, F.lit(True).alias("_found")), on, "left"
    )
    flagged_df = join_lookup(
        df,
        hot_key_matches.select(on, F.isnotnull("_found").alias("_wanted")).distinct(),
        [on],
    )
    unskewed_df = flagged_df.filter(F.isnull("_wanted")).join(keys_df, on, "left_semi")
    return flagged_df.filter("_wanted").unionByName(unskewed_df).select(*df.columns)


def join_weights(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Add each asset's ``weight``. Bars of unlisted assets are kept with a null weight."""
    return join_lookup(bars, prepare_weight_lookup(assets), [ASSET])


def prepare_weight_lookup(assets: DataFrame) -> DataFrame:
    """Build an asset-to-weight lookup for reuse across joins, materializing it if small."""
    return materialize_if_small(
        assets if assets.columns == [ASSET, WEIGHT] else assets.select(ASSET, WEIGHT)
    )


def filter_listed_assets(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Keep the bars whose asset is listed in ``assets``, with or without a weight."""
    return (
        join_lookup(bars, assets.select(ASSET, F.lit(True).alias("_listed")), [ASSET])
        .filter("_listed")
        .drop("_listed")
    )
