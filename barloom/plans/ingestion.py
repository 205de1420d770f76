"""Jobs that ingest source data into bar tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import cleaning, narrowing, ticks
from barloom.operators.selection import classify_upsert_outcomes
from barloom.plans.workspace import Workspace
from barloom.runtime import create_small_df
from barloom.schema import KEY, MEASURES, TS
from barloom.sources.csv_bars import StagingArea
from barloom.sources.market import MarketData
from barloom.sources.table import choose_table_layout


def ingest_bar_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    csv_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Load CSV bars into a staging table and quarantine invalid lines.

    Lines are read from the files in ``csv_dir`` if given, otherwise from ``bar_csv_lines``. Valid lines
    are deduplicated per bar, keeping the last one received. A complete staging table is reused,
    regardless of its source, unless ``force`` is set.
    """
    return _staging_area(spark, workspace).stage(
        csv_dir or MarketData(spark, data_dir).raw("bar_csv_lines"), force
    )


def quarantine_bar_lines(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Quarantine every rejected or superseded CSV line with its reason, so source files can be repaired."""
    return _staging_area(spark, workspace).write_quarantine(
        MarketData(spark, data_dir).raw("bar_csv_lines")
    )


def merge_supplemental_bars(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert the supplemental bars into the history table.

    Each merged bar's ``outcome`` is ``kept``, ``inserted``, ``updated`` or ``unchanged``. It is derived
    from the two source tables, so rerunning the merge with the same batch gives the same result.
    """
    data = MarketData(spark, data_dir)
    history = Workspace(spark, workspace).table("history")
    supplemental_df = data.supplemental_bars()
    if not history.exists():
        history.write(data.bars(), **choose_table_layout(data.raw("minute_bars")))
    history.upsert(supplemental_df)
    return (
        history.read()
        .join(classify_upsert_outcomes(data.bars(), supplemental_df), list(KEY), "left")
        .fillna({"outcome": "kept"})
    )


def prepare_base_data(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Impute missing measures with global means, z-score the measures per asset and write the result.

    The label is neither imputed nor scaled. The statistics span the full history and would leak future
    data, so features and models use the raw bars instead.
    """
    imputed_df = cleaning.impute_mean(MarketData(spark, data_dir).bars(), MEASURES)
    prepared_df = cleaning.zscore_by_asset(imputed_df, MEASURES).withColumn(
        "datetime", F.timestamp_seconds(TS)
    )
    return Workspace(spark, workspace).table("prepared_bars").write(prepared_df)


def narrow_types(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write a downcast copy of the bars, and report each column's range and narrowest type."""
    raw_df = MarketData(spark, data_dir).raw("minute_bars")
    column_ranges = narrowing.infer_narrowest_types(raw_df)
    Workspace(spark, workspace).table("narrow_bars").write(
        narrowing.cast_to_narrowed_types(raw_df, column_ranges)
    )
    return create_small_df(
        spark,
        column_ranges,
        "column_name string, min_value double, max_value double, narrow_type string",
    )


def build_bars(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Aggregate trade ticks into one-minute bars and write them to the workspace."""
    bars = ticks.build_bars(MarketData(spark, data_dir).raw("trade_ticks"))
    return Workspace(spark, workspace).table("trade_bars").write(bars)


def _staging_area(spark: SparkSession, workspace: str | None) -> StagingArea:
    return StagingArea(spark, f"{Workspace(spark, workspace).path}/staging")
