"""Select, filter and combine bar tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_day
from barloom.schema import ASSET, KEY, TS, WEIGHT


def select_features(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    keep_like: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    drop_like: Sequence[str] = (),
) -> DataFrame:
    """Keep or drop columns by exact name or by substring (``..._like``). Key columns are always kept."""
    unknown_cols = sorted({*(keep or ()), *drop} - set(df.columns))
    if unknown_cols:
        raise ValueError(f"unknown columns: {', '.join(unknown_cols)}")

    def matches(
        name: str, names: Sequence[str] | None, substrings: Sequence[str] | None
    ) -> bool:
        return name in (names or ()) or any(
            substring in name for substring in substrings or ()
        )

    keep_all = keep is None and keep_like is None
    selected_cols = [
        name
        for name in df.columns
        if name not in KEY and (keep_all or matches(name, keep, keep_like))
    ]
    return df.select(
        *KEY, *(name for name in selected_cols if not matches(name, drop, drop_like))
    )


def add_affixes(df: DataFrame, prefix: str = "", suffix: str = "") -> DataFrame:
    """Rename all non-key columns to ``prefix_name_suffix``."""
    return df.toDF(
        *(
            name if name in KEY else "_".join(filter(None, [prefix, name, suffix]))
            for name in df.columns
        )
    )


def filter_assets(bars: DataFrame, asset_ids: Sequence[int]) -> DataFrame:
    """Filter bars to the given assets. The predicate is pushed down to the scan."""
    return bars.filter(F.col(ASSET).isin(list(asset_ids)))


def slice_time(bars: DataFrame, start_ts: int, end_ts: int) -> DataFrame:
    """Filter bars to an inclusive range of epoch seconds. The predicate is pushed down to the scan."""
    return bars.filter(F.col(TS).between(start_ts, end_ts))


def top_assets_by_weight(assets: DataFrame, n: int) -> list[int]:
    """Return the ids of the top ``n`` assets by weight, breaking ties by lowest id."""
    top_df = assets.filter(F.isnotnull(WEIGHT)).orderBy(F.desc(WEIGHT), ASSET).limit(n)
    return [row[ASSET] for row in top_df.collect()]


def head_tail(bars: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` bars in time order, with their ``side`` and zero-based ``row_no``."""

    def take_ordered(*sort_cols) -> DataFrame:
        return (
            bars.orderBy(*sort_cols)
            .limit(n)
            .withColumn("_place", F.row_number().over(Window.orderBy(*sort_cols)))
        )

    rank = F.col("_place").cast("bigint")
    total_rows = bars.agg(F.count("*")).scalar()
    head_df = take_ordered(TS, ASSET).select(
        F.lit("head").alias("side"), (rank - 1).alias("row_no"), *bars.columns
    )
    return head_df.union(
        take_ordered(F.desc(TS), F.desc(ASSET)).select(
            F.lit("tail"), total_rows - rank, *bars.columns
        )
    )


def tail_by_asset(bars: DataFrame, n: int) -> DataFrame:
    """Return each asset's last ``n`` bars, numbered in ``rows_from_end`` with 1 as the latest.

    Daily counts prune the days that can't contain these bars, and each remaining day is sorted separately.
    """
    bars = bars.withColumn("_day", epoch_day())
    latest_first_window = Window.partitionBy(ASSET).orderBy(F.desc("_day"))
    candidate_days_df = (
        bars.groupBy(ASSET, "_day")
        .count()
        .select(
            ASSET,
            "_day",
            (F.sum("count").over(latest_first_window) - F.col("count")).alias("_newer"),
        )
        .filter(F.col("_newer") < n)
    )
    rank_in_day = F.row_number().over(
        Window.partitionBy(ASSET, "_day").orderBy(F.desc(TS))
    )
    numbered_df = bars.join(candidate_days_df, [ASSET, "_day"]).withColumn(
        "rows_from_end", F.col("_newer") + rank_in_day
    )
    return numbered_df.filter(F.col("rows_from_end") <= n).drop("_day", "_newer")


def union_with_origin(**named_dfs: DataFrame) -> DataFrame:
    """Union the named DataFrames, keeping duplicates and recording each source name in ``origin``.

    Columns are matched by name, and missing columns are filled with null.
    """
    result_df, *other_dfs = (
        df.select(F.lit(name).alias("origin"), "*") for name, df in named_dfs.items()
    )
    for df in other_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def overlay(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert clean bars into a clean table. On a key match, the update replaces the whole row, nulls included."""
    value_cols = [name for name in existing_df.columns if name not in KEY]
    joined_df = existing_df.alias("stored").join(
        updates_df.withColumn("_delivered", F.lit(True)).alias("new"), list(KEY), "full"
    )
    return joined_df.selectExpr(
        *KEY,
        *(
            f"if(_delivered, new.`{name}`, stored.`{name}`) AS `{name}`"
            for name in value_cols
        ),
    )


def classify_upsert_outcomes(
    existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Classify each incoming bar by its :func:`overlay` outcome: ``inserted``, ``updated`` or ``unchanged``."""
    value_struct = F.struct(*(name for name in existing_df.columns if name not in KEY))
    before, after = F.col("before"), F.col("after")
    joined_df = updates_df.select(*KEY, value_struct.alias("after")).join(
        existing_df.select(*KEY, value_struct.alias("before")), list(KEY), "left"
    )
    outcome = (
        F.when(before.isNull(), "inserted")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(*KEY, outcome.alias("outcome"))
