"""Running values per asset in *arrival* order. Late rows are kept and are not reordered by event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_day
from barloom.functions.rolling import last_value
from barloom.operators.blocks import (
    mark_single_block,
    block_rows,
    merge_blocks,
    series_window,
    split_into_blocks,
)
from barloom.operators.order_statistics import bucket_of, holds_one_value, with_buckets
from barloom.schema import ASSET, KEY, MEASURES, TS
from barloom.streaming.feed import BATCH_NO, Arrivals, FeedJob


class ForwardFill(FeedJob):
    """Forward-fills nulls per asset in arrival order, using 0 when there is no previous value.

    The state is each asset's last filled row.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = MEASURES
    ):
        super().__init__(spark, path)
        self.columns = columns
        self.kept_rows = 1

    def outputs(self, arrival_window: WindowSpec) -> dict[str, Column]:
        """Return the output expressions for forward-filled rows, given a window in arrival order."""
        return {name: F.col(name) for name in (*self.columns, "n_filled")}

    def take(self, arrivals: Arrivals) -> DataFrame:
        """Resume from the saved state, write the new rows, and return each asset's latest rows as the next state."""
        state_cols = [*KEY, BATCH_NO, *self.columns]
        rows = arrivals.rows.select(*state_cols, F.lit(True).alias("_new"))
        if self.state.exists():
            rows = rows.unionByName(self.state.read().withColumn("_new", F.lit(False)))

        arrival_window = series_window([BATCH_NO, TS])
        fill_exprs = {name: last_value(name, arrival_window) for name in self.columns}
        n_filled = sum(F.isnull(name).cast("int") for name in self.columns)
        output_exprs = self.outputs(arrival_window)
        blocks_df = (
            self._blocks(rows, arrivals)
            .withColumn("n_filled", n_filled)
            .withColumns(fill_exprs)
        )
        result_df = self.stage(merge_blocks(blocks_df.withColumns(output_exprs)))
        self.output.append(
            result_df.filter("_new").select(*KEY, *output_exprs), arrivals.batch_id
        )

        recency_rank = F.row_number().over(
            Window.partitionBy(ASSET).orderBy(F.desc(BATCH_NO), F.desc(TS))
        )
        return (
            result_df.withColumn("_age", recency_rank)
            .filter(F.col("_age") <= self.kept_rows)
            .select(*state_cols)
        )

    def reset(self) -> None:
        """Clear the state of all assets but keep the feed offset. Call only while the job is stopped."""
        if self.state.exists():
            self.state.write(self.state.read().limit(0), self.state.notes())

    def _blocks(self, rows: DataFrame, arrivals: Arrivals) -> DataFrame:
        """Split rows into arrival-ordered blocks by batch range, subdividing very large batches by day."""
        if arrivals.most_per_asset <= block_rows(self.spark):
            return split_into_blocks(mark_single_block(rows))
        cell_key = F.struct(
            bucket_of(BATCH_NO),
            F.when(holds_one_value(BATCH_NO), epoch_day()).otherwise(0),
        )
        count_conditions = [F.lit(True), *map(F.isnotnull, self.columns)]
        bucketed_df = with_buckets(rows, [BATCH_NO], [], arrivals.n_rows)
        return split_into_blocks(
            bucketed_df, self.kept_rows, counting=count_conditions, cell=cell_key
        )


class RunningMean(ForwardFill):
    """Computes the rolling mean of each asset's last ``rows`` forward-filled values, allowing partial windows.

    The state is each asset's last ``rows`` filled rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = ("close", "volume"),
        rows: int = 5,
    ):
        super().__init__(spark, path, columns)
        self.kept_rows = rows

    def outputs(self, arrival_window: WindowSpec) -> dict[str, Column]:
        """Return expressions for each column's rolling mean and the window's row count."""
        frame = arrival_window.rowsBetween(1 - self.kept_rows, 0)
        mean_exprs = {f"{name}_mean": F.avg(name).over(frame) for name in self.columns}
        return mean_exprs | {"n_rows": F.count("*").over(frame).cast("int")}
