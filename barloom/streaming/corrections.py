"""Streaming aggregations that stay exact with late or duplicate rows.

A watermark would drop very late rows, and without one Spark's state store would retain every id
indefinitely. These jobs record processed rows in a Parquet log instead, and each micro-batch reads
back only the affected minutes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_day, utc_month
from barloom.operators.cleaning import clean_rows
from barloom.operators.joins import join_weights, prepare_weight_lookup
from barloom.operators.metrics import weighted_moments, with_labels
from barloom.operators.moments import MOMENTS, correlation, pool_moments
from barloom.operators.ticks import build_bars, filter_valid_trades
from barloom.schema import FORECAST_KEY, KEY, TS
from barloom.sources.table import Table, is_on_days
from barloom.streaming.job import StreamingJob
from barloom.streaming.log import BatchLog, Minutes


def _stage_micro_batch(
    job: StreamingJob, batch_df: DataFrame
) -> tuple[DataFrame, Minutes, list[int]]:
    """Stage a micro-batch and return it with its minute range and distinct epoch days."""
    staged_df, stats = job.stage_and_measure(
        batch_df, first=F.min(TS), last=F.max(TS), days=F.collect_set(epoch_day())
    )
    return staged_df, (stats["first"] or 0, stats["last"] or 0), list(stats["days"])


class BarBuilder(StreamingJob):
    """Maintains the ``bars`` table from a stream of trades by recomputing each affected minute."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.bars = Table(spark, self.folder / "bars")
        self.trades = BatchLog(spark, self.folder / "trades")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the trades to the log and upsert the bars for the affected minutes."""
        trades_df, minute_range, days = _stage_micro_batch(
            self, filter_valid_trades(batch_df).dropDuplicates(["trade_id"])
        )
        self.trades.append(trades_df.sortWithinPartitions(TS), batch_id)
        logged_df = self.trades.read(minute_range).join(
            trades_df.select(*KEY).distinct(), list(KEY), "left_semi"
        )
        self.bars.upsert(
            build_bars(logged_df, F.max("received_at").alias("last_received_at")),
            days=days,
        )
        self.bars.discard_own_versions()
        self.commit(batch_id)

    def result(self) -> DataFrame:
        """Return the current bars."""
        return self.bars.read()


class ScoreTracker(StreamingJob):
    """Maintains each model's monthly weighted correlation from a stream of forecasts.

    The state is the score table: one row per run, fold and month, with the moments used to compute its score.
    """

    GROUP = ("run_name", "fold", "month")

    def __init__(
        self, spark: SparkSession, path: str, bars: DataFrame, assets: DataFrame
    ):
        super().__init__(spark, path)
        self.bars = bars
        self.assets = prepare_weight_lookup(assets)
        self.seen = BatchLog(spark, self.folder / "seen")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate forecasts against earlier batches and merge their moments into the state."""
        forecasts_df, minute_range, days = _stage_micro_batch(
            self, clean_rows(batch_df, FORECAST_KEY)
        )
        self.seen.append(
            forecasts_df.select(
                *FORECAST_KEY, F.lit(batch_id).cast("bigint").alias("batch_id")
            ),
            batch_id,
        )
        processed_keys_df = self.seen.read(minute_range).filter(
            F.col("batch_id") < batch_id
        )
        new_df = forecasts_df.join(processed_keys_df, list(FORECAST_KEY), "left_anti")

        labelled_df = join_weights(
            with_labels(new_df, self.bars.filter(is_on_days(days))), self.assets
        )
        moments_df = weighted_moments(
            labelled_df.withColumn("month", utc_month()), self.GROUP
        ).select(*self.GROUP, *MOMENTS)
        if self.state.exists():
            moments_df = moments_df.unionByName(self.state.read().drop("score"))
        self.commit(
            batch_id,
            pool_moments(moments_df.filter(F.col("n") > 0), self.GROUP).withColumn(
                "score", correlation()
            ),
        )

    def result(self) -> DataFrame:
        """Return the current scores."""
        return self.state.read().select(
            *self.GROUP, F.col("n").alias("n_scored"), "score"
        )
