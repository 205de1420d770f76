"""Readers for the Parquet tables in a market data folder, using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom import schema
from barloom.operators.cleaning import clean_rows, clean_by_day, nullify_nonfinite

TABLE_SCHEMAS = {
    "asset_details": schema.ASSET_SCHEMA,
    "minute_bars": schema.BAR_SCHEMA,
    "supplemental_bars": schema.BAR_SCHEMA,
    "live_feed": schema.FEED_SCHEMA,
    "prediction_template": schema.TEMPLATE_SCHEMA,
    "forecasts": schema.FORECAST_SCHEMA,
    "bar_csv_lines": schema.LINE_SCHEMA,
    "trade_ticks": schema.TRADE_SCHEMA,
}


@dataclass(frozen=True)
class MarketData:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def raw(self, table_name: str) -> DataFrame:
        """Read a table as stored, including duplicates, NaN and infinities."""
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def finite(self, table_name: str) -> DataFrame:
        """Read a table with NaN and infinities replaced by null, without deduplicating."""
        return nullify_nonfinite(self.raw(table_name))

    def assets(self) -> DataFrame:
        """Return the listed assets with their weights for the market index and the score."""
        return self.finite("asset_details")

    def bars(self) -> DataFrame:
        """Return the cleaned history of minute bars."""
        return clean_rows(self.raw("minute_bars"))

    def timed_bars(self) -> DataFrame:
        """Return cleaned bars with non-null keys, for operators that make several passes over a few columns each."""
        return self.bars().dropna(subset=list(schema.KEY))

    def series(self, *columns: str) -> DataFrame:
        """Return the rows of :meth:`timed_bars` with some or all columns, for operators that first split into blocks."""
        return clean_by_day(
            self.raw("minute_bars").select(*schema.KEY, *(columns or schema.VALUES))
        )

    def supplemental_bars(self) -> DataFrame:
        """Return cleaned bars from a later delivery, which may restate part of the history."""
        return clean_rows(self.raw("supplemental_bars"))

    def feed(self) -> DataFrame:
        """Return the recorded live feed, including replayed rows."""
        return self.finite("live_feed")

    def template(self) -> DataFrame:
        """Return the feed rows that require a prediction, with their default predictions."""
        return self.finite("prediction_template")

    def forecasts(self) -> DataFrame:
        """Return cleaned predictions from training runs, one per run, fold and bar."""
        return clean_rows(self.raw("forecasts"), schema.FORECAST_KEY)
