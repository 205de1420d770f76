"""Window functions along series that are too long, or too uneven, for one task each.

``Window.partitionBy("asset_id")`` gives a whole history to a single task. Here every series is cut
into *blocks* of about equal row count instead, and each block borrows the rows around it that its
frames reach. Windows then run per block and give exactly what they would give on the whole series.

Blocks are made of whole *cells*, normally days. A table with one row per asset and cell decides
which block owns the cell and which others borrow it. It is the only thing ever ordered per asset,
and the calendar bounds its length. Because the overlap is counted in rows, gaps of any length are
safe::

    blocks = split_into_blocks(bars, before=59)
    blocks = blocks.withColumn("mean_60", partial_mean("close", 60, series_window()))
    result = merge_blocks(blocks)
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_day
from barloom.runtime import hash_repartition
from barloom.schema import ASSET, TS

BLOCK = "_block"
CELL = "_cell"
BLOCK_ROWS_SETTING = "spark.barloom.blockRows"
DEFAULT_BLOCK_ROWS = 16_384

_OWNER_BLOCK = "_owner"
_FIRST_CONSUMER = "_first_user"
_LAST_CONSUMER = "_last_user"
_ROUTING_COLUMNS = (_OWNER_BLOCK, _FIRST_CONSUMER, _LAST_CONSUMER)
_CONSUMERS = "_users"


def block_rows(spark: SparkSession) -> int:
    """The number of rows that a block aims for, from the session's ``spark.barloom.blockRows``."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def series_window(order: Sequence[str] = (TS,)) -> WindowSpec:
    """The window that runs along one block of one asset."""
    return Window.partitionBy(ASSET, BLOCK).orderBy(*order)


def split_into_blocks(
    bars: DataFrame,
    before: int = 0,
    after: int = 0,
    counting: Sequence[Column] | None = None,
    cell: Column | None = None,
) -> DataFrame:
    """Assign bars to blocks and copy them into the neighbouring blocks that need them.

    Args:
        bars: Clean bars.
        before: How many earlier rows every row must be able to see.
        after: How many later rows every row must be able to see.
        counting: Conditions on rows. The reach holds among the rows that meet each of them, for
            computations that skip the others. By default every row counts.
        cell: An expression that never falls along a series and is shared by a bounded number of
            an asset's rows. By default the day.
    """
    if is_single_block(bars):
        return borrow_rows(bars)
    bars = _with_day_cell(bars) if cell is None else bars.withColumn(CELL, cell)
    routes = _route_cells(bars, before, after, counting or [F.lit(True)])
    return borrow_rows(bars.join(routes, [ASSET, CELL], "left").drop(CELL))


def assign_block_numbers(bars: DataFrame, rows: int) -> DataFrame:
    """Put each bar in one block of whole days and about so many rows, counting each asset's blocks from 0."""
    bars = _with_day_cell(bars)
    in_order = Window.partitionBy(ASSET).orderBy(CELL)
    share = F.floor((F.sum("count").over(in_order) - F.col("count")) / rows)
    cells = bars.groupBy(ASSET, CELL).count().withColumn(BLOCK, share)
    numbers = cells.select(
        ASSET, CELL, (F.dense_rank().over(in_order.orderBy(BLOCK)) - 1).alias(BLOCK)
    )
    return bars.join(numbers, [ASSET, CELL], "left").drop(CELL)


def mark_single_block(bars: DataFrame, all_assets: bool = False) -> DataFrame:
    """Mark bars that have been counted and fit one block per asset, so that no work goes into cutting them.

    If those of ``all_assets`` together fit one block, they stay in one task and are never shuffled.
    """
    routed = (bars.coalesce(1) if all_assets else bars).withColumns(
        dict.fromkeys(_ROUTING_COLUMNS, F.lit(0))
    )
    return routed.withMetadata(_OWNER_BLOCK, {"single": all_assets})


def mark_sliced(
    bars: DataFrame, owner: Column, users: Column, partitions: int
) -> DataFrame:
    """Mark bars whose blocks are :mod:`~barloom.operators.slices`; ``users`` lists those that borrow a bar."""
    return bars.withColumns({_OWNER_BLOCK: owner, _CONSUMERS: users}).withMetadata(
        _OWNER_BLOCK, {"partitions": partitions}
    )


def is_sliced(rows: DataFrame) -> bool:
    """Whether the rows stem from :func:`as_slices`."""
    return (
        _OWNER_BLOCK in rows.columns
        and "partitions" in rows.schema[_OWNER_BLOCK].metadata
    )


def repartition_slices(rows: DataFrame) -> DataFrame:
    """Put each slice in its partition. Spark skips the shuffle where it knows that they are there already."""
    return rows.repartition(rows.schema[_OWNER_BLOCK].metadata["partitions"], BLOCK)


def colocate_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key together, unless :func:`as_single_block` has put them all in one task.

    In slices, the rows of a key must belong to one slice. They are then together already, unless the session
    makes every window shuffle by all of its keys.
    """
    if is_sliced(rows):
        scattered = rows.sparkSession.conf.get(
            "spark.sql.requireAllClusterKeysForDistribution", "false"
        )
        return repartition_slices(rows) if scattered.lower() == "true" else rows
    return (
        rows
        if is_single_block(rows) and rows.schema[_OWNER_BLOCK].metadata["single"]
        else hash_repartition(rows, *keys)
    )


def is_single_block(rows: DataFrame) -> bool:
    """Whether the rows stem from :func:`as_single_block`."""
    return (
        _OWNER_BLOCK in rows.columns and "single" in rows.schema[_OWNER_BLOCK].metadata
    )


def borrow_rows(owned: DataFrame) -> DataFrame:
    """Copy the result of :func:`owned_rows` into the blocks again, for a further pass of windows."""
    if is_sliced(owned):
        # Both sides of the union are dealt alike, so only the copies move.
        return repartition_slices(
            owned.union(
                repartition_slices(owned.withColumn(BLOCK, F.explode(_CONSUMERS)))
            )
        )
    return colocate_by_keys(
        owned.withColumn(BLOCK, F.explode(F.sequence(_FIRST_CONSUMER, _LAST_CONSUMER))),
        ASSET,
        BLOCK,
    )


def is_owned() -> Column:
    """True for a block's own rows and false for those it has borrowed."""
    return F.col(BLOCK) == F.col(_OWNER_BLOCK)


def owned_rows(blocks: DataFrame) -> DataFrame:
    """Drop the borrowed copies, leaving one row per bar that still knows its blocks."""
    return blocks.filter(is_owned())


def select_block_columns(blocks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep some columns, the key and what :func:`gather` needs to know."""
    return blocks.select(ASSET, TS, BLOCK, _OWNER_BLOCK, *names)


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """Drop the borrowed copies and all trace of the blocks."""
    return owned_rows(blocks).drop(BLOCK, _CONSUMERS, *_ROUTING_COLUMNS)


def with_series_columns(
    bars: DataFrame, columns: Mapping[str, Column], before: int = 0, after: int = 0
) -> DataFrame:
    """Add expressions over :func:`series_window` that reach ``before`` and ``after`` rows at most."""
    return merge_blocks(
        split_into_blocks(bars, before, after).withColumns(dict(columns))
    )


def _with_day_cell(bars: DataFrame) -> DataFrame:
    return bars if CELL in bars.columns else bars.withColumn(CELL, epoch_day())


def _route_cells(
    bars: DataFrame, before: int, after: int, counting: Sequence[Column]
) -> DataFrame:
    """One row per asset and cell: the block that owns it and the range of blocks that use it."""
    counts = {
        f"_counted_{i}": F.count_if(condition) for i, condition in enumerate(counting)
    }
    cells = bars.groupBy(ASSET, CELL).agg(
        F.count("*").alias("_rows"),
        *(count.alias(name) for name, count in counts.items()),
    )
    asset = Window.partitionBy(ASSET)
    in_order = asset.orderBy(CELL)
    cells = cells.withColumns(
        {f"{name}_end": F.sum(name).over(in_order) for name in ["_rows", *counts]}
    )

    size = block_rows(bars.sparkSession)
    owner = F.floor((F.col("_rows_end") - F.col("_rows")) / size)
    cells = cells.withColumns(
        {
            _OWNER_BLOCK: owner,
            "_previous_owner": F.lag(owner).over(in_order),
            "_next_owner": F.floor(F.col("_rows_end") / size),
        }
    )

    # Another cell needs this one if fewer counted rows than the reach lie between the two.
    users = [F.col(_OWNER_BLOCK)]
    for name in counts:
        counted, end = F.col(name), F.col(f"{name}_end")
        if before:
            ahead = asset.orderBy(end).rangeBetween(
                Window.unboundedPreceding, before - 1
            )
            users.append(F.when(counted > 0, F.max("_next_owner").over(ahead)))
        if after:
            behind = asset.orderBy(counted - end).rangeBetween(
                Window.unboundedPreceding, after - 1
            )
            users.append(F.when(counted > 0, F.min("_previous_owner").over(behind)))
    return cells.select(
        ASSET, CELL, _OWNER_BLOCK, F.array(*users).alias("_users")
    ).select(
        ASSET,
        CELL,
        _OWNER_BLOCK,
        F.array_min("_users").alias(_FIRST_CONSUMER),
        F.array_max("_users").alias(_LAST_CONSUMER),
    )
