"""Data profiling for bars: coverage, missing values and value distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_day, train_test_label, utc_date
from barloom.functions.numeric import finite, clamped_mean, is_non_constant
from barloom.functions.rolling import log_return
from barloom.operators.blocks import series_window, with_series_columns
from barloom.operators.cleaning import melt, column_name_at
from barloom.operators.order_statistics import exact_quantiles
from barloom.operators.slices import bars_per_day
from barloom.runtime import create_small_df
from barloom.schema import ASSET, KEY, TARGET, TEST_START, TS, WEIGHT

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *aggs: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column with its index (``place``), ``column_name`` and aggregates of its ``value``.

    Aggregates named ``n_...`` are treated as counts and default to 0 for empty input.
    """
    return _with_column_names(
        melt(df, columns, keep).groupBy("place").agg(*aggs), columns
    )


def _with_column_names(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = create_small_df(
        stats.sparkSession, enumerate(columns), "place int, column_name string"
    )
    return names.join(stats, "place", "left").fillna(
        0, [name for name in stats.columns if name.startswith("n_")]
    )


def min_max_aggregates() -> list[Column]:
    """Return min and max aggregates for the melted ``value`` column."""
    return [F.min("value").alias("min_value"), F.max("value").alias("max_value")]


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column, ignoring nulls.

    The input is scanned several times, so it should come from a persisted table.
    """
    count = F.count("value")
    stddev = F.when(is_non_constant("value"), F.stddev_samp("value")).when(
        count > 1, 0.0
    )
    aggs = (
        count.alias("n_values"),
        clamped_mean("value").alias("mean_value"),
        stddev.alias("std_value"),
    )
    summary = aggregate_per_column(df, columns, *aggs, *min_max_aggregates())
    summary_rows = summary.collect()
    max_count = max(row.n_values for row in summary_rows)
    quartiles = exact_quantiles(
        melt(df, columns).dropna(), "value", "place", max_count, QUARTILES
    )
    return (
        create_small_df(df.sparkSession, summary_rows, summary.schema.toDDL())
        .join(quartiles, "place", "left")
        .select(
            "column_name",
            "n_values",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def describe_assets(
    bars: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Profile each asset and column in one pass. Only the quartiles are approximate, within ``rank_error``."""
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    stats = (
        melt(bars, columns, [ASSET])
        .groupBy(ASSET, "place")
        .agg(
            F.count("value").alias("n_values"),
            clamped_mean("value").alias("mean_value"),
            *min_max_aggregates(),
            *(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )
    name = column_name_at(columns).alias("column_name")
    return stats.select(
        ASSET, name, "n_values", "mean_value", "min_value", *QUARTILES, "max_value"
    )


def null_profile(raw_bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's nulls, NaNs and infinities, and the bars in which all columns are finite."""
    missing_count = sum(finite(name).isNull().cast("int") for name in columns)
    value = F.col("value")
    return aggregate_per_column(
        raw_bars.withColumn("_complete", missing_count == 0),
        columns,
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(F.isnan(value)).alias("n_nan"),
        F.count_if(F.abs(value) == float("inf")).alias("n_infinite"),
        F.count_if(finite(value).isNull()).alias("n_missing"),
        F.count("*").alias("n_bars"),
        F.count_if("_complete").alias("n_complete"),
        keep=["_complete"],
    ).drop("place")


def compare_columns(columns: Sequence[str], **versions: DataFrame) -> DataFrame:
    """Compare ``columns`` between two named DataFrames on matching bar keys, with one row per ``feature``.

    Reports counts of nulls in one or both versions, and absolute differences where both are non-null.
    The second DataFrame is filtered to the first one's days before the shuffle, so pass the shorter one first.
    """
    left_name, right_name = versions
    left, right = (
        df.select(*KEY, F.array(*columns).alias(name)) for name, df in versions.items()
    )
    right = right.filter(epoch_day().isin(list(bars_per_day(left))))
    pairs = left.join(right, list(KEY)).select(
        F.posexplode(F.arrays_zip(left_name, right_name)).alias("place", "value")
    )
    left_value = F.col("value")[left_name]
    right_value = F.col("value")[right_name]
    stats = pairs.groupBy("place").agg(
        F.count("*").alias("n_bars"),
        F.count_if(left_value.isNull() & right_value.isNotNull()).alias(
            f"n_null_{left_name}"
        ),
        F.count_if(left_value.isNotNull() & right_value.isNull()).alias(
            f"n_null_{right_name}"
        ),
        F.count_if(left_value.isNull() & right_value.isNull()).alias("n_null_both"),
        F.avg(F.abs(left_value - right_value)).alias("mean_abs_diff"),
        F.max(F.abs(left_value - right_value)).alias("max_abs_diff"),
    )
    return (
        _with_column_names(stats, columns)
        .drop("place")
        .withColumnRenamed("column_name", "feature")
    )


def rank_by_nulls(
    bars: DataFrame, columns: Sequence[str], test_start: int = TEST_START
) -> DataFrame:
    """Rank columns by descending null count and flag those that are entirely null."""
    is_null = F.isnull("value")
    counts = aggregate_per_column(
        bars,
        columns,
        F.count_if(is_null).alias("n_null"),
        F.count_if(is_null & (F.col(TS) >= test_start)).alias("n_null_test"),
        F.count("value").alias("n_values"),
        keep=[TS],
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n_null"), "column_name"))
    all_null = F.col("n_values") == 0
    return counts.select(
        "column_name",
        "n_null",
        "n_null_test",
        all_null.alias("all_null"),
        rank.alias("place"),
    )


def asset_coverage(raw_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the row count, distinct bar count and time range of every listed or traded asset."""
    coverage = raw_bars.groupBy(ASSET).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(TS).alias("n_bars"),
        F.timestamp_seconds(F.min(TS)).alias("first_time"),
        F.timestamp_seconds(F.max(TS)).alias("last_time"),
    )
    return (
        assets.select(ASSET, "asset_name", WEIGHT)
        .join(coverage, ASSET, "full")
        .fillna(0, ["n_rows", "n_bars"])
    )


def missing_label_timeline(bars: DataFrame, test_start: int = TEST_START) -> DataFrame:
    """Count bars and missing labels per asset and day."""
    n_missing = F.count_if(F.isnull(TARGET))
    return bars.groupBy(
        ASSET, utc_date().alias("day"), train_test_label(test_start).alias("period")
    ).agg(
        F.count("*").alias("n_bars"),
        n_missing.alias("n_missing"),
        (n_missing / F.count("*")).alias("missing_share"),
    )


def time_steps(bars: DataFrame) -> DataFrame:
    """Return each bar's key and the ``seconds`` since the asset's previous bar (null for its first bar)."""
    step = F.col(TS) - F.lag(TS).over(series_window())
    return with_series_columns(bars.select(*KEY), {"seconds": step}, before=1)


def gap_histogram(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each asset's ``top_n`` most frequent time steps, breaking ties by the smaller step."""
    counts = (
        time_steps(bars)
        .dropna()
        .groupBy(ASSET, F.col("seconds").alias("step_seconds"))
        .agg(F.count("*").alias("n_steps"))
    )
    rank = F.row_number().over(
        Window.partitionBy(ASSET).orderBy(F.desc("n_steps"), "step_seconds")
    )
    return counts.select(ASSET, rank.alias("place"), "step_seconds", "n_steps").filter(
        F.col("place") <= top_n
    )


def value_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Compute a histogram with ``bins`` equal-width bins from the column's min to max, including empty bins.

    Bins include their lower edge, and only the last also includes its upper edge. If all values are
    equal, the range is padded by 0.5 on each side. Returns no bins if there are no non-null values.
    """
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).cast("double").alias("value"))
        .count()
    )
    margin = F.when(is_non_constant("value"), 0.0).otherwise(0.5)
    # Summing the counts here lets both uses of `counts` share one shuffle.
    extent = counts.agg(
        F.struct(
            (F.min("value") - margin).alias("low"),
            (F.max("value") - F.min("value") + 2 * margin).alias("width"),
            F.sum("count").alias("total"),
        )
    ).scalar()
    low = F.col("extent.low")
    width = F.col("extent.width")
    bin_index = F.col("bin")
    bin_expr = F.least(F.floor((F.col("value") - low) * bins / width), F.lit(bins - 1))
    bin_counts = (
        counts.withColumn("extent", extent)
        .groupBy(bin_expr.alias("bin"))
        .agg(F.sum("count").alias("n_values"))
    )
    all_bins = df.sparkSession.range(bins).select(
        F.col("id").alias("bin"), extent.alias("extent")
    )
    return (
        all_bins.filter(F.col("extent.total") > 0)
        .join(bin_counts, "bin", "left")
        .select(
            bin_index.cast("int"),
            (low + width * bin_index / bins).alias("lower_edge"),
            (low + width * (bin_index + 1) / bins).alias("upper_edge"),
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
        )
    )


def series_volatility(bars: DataFrame, horizon_bars: int = 240) -> DataFrame:
    """Compute per-asset volatility: the sample standard deviation of log returns, scaled to ``horizon_bars``."""
    returns = with_series_columns(
        bars, {"_return": log_return("close", 1, series_window())}, before=1
    )
    return returns.groupBy(ASSET).agg(
        F.count("_return").alias("n_returns"),
        F.sqrt(horizon_bars * F.var_samp("_return")).alias("volatility"),
    )
