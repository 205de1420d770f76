"""Apply a stateful, recursive function to each asset's full time series.

The function is opaque and may depend on all earlier bars, so each series must be processed in order. A series
is split into bounded chunks, and state is passed from each chunk to the next. Each iteration processes one
chunk per asset in parallel and is checkpointed, so losing an executor doesn't recompute earlier iterations. By
default a chunk holds about a million bars (two years of minute data), which keeps the iteration count low.
Spark sorts each chunk, and tasks process it in small batches so that Python never holds a full chunk in memory.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.numeric import ColumnOrName, as_column, finite
from barloom.operators.blocks import (
    BLOCK,
    block_rows,
    colocate_by_keys,
    assign_block_numbers,
)
from barloom.operators.cleaning import double_columns
from barloom.runtime import materialize, new_scratch_path
from barloom.schema import ASSET, TS

CHUNK_BLOCKS = 64

# A chunk's output (a single array, or a DataFrame with one column per output) and the updated state.
ScanResult = tuple[ArrayLike | pd.DataFrame, Any]

_INPUT = "_input"
_STATE = "_state"
_ROWS_PER_CALL = 50_000


def series_scan(
    bars: DataFrame,
    column: ColumnOrName,
    func: Callable[[pd.Series, Any], ScanResult],
    output_ddl: str,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Add the columns computed by a stateful function; ``output_ddl`` is their schema.

    ``func(chunk, state)`` receives the next values of one asset's ``column``, sorted and indexed by ``ts``,
    and the state it returned for the previous chunk (None for the first). It must return one row per input
    row and the new state, which must be picklable. Bars with a missing input are skipped and get null.
    Non-finite results also become null. For example, a running sum::

        def running_sum(chunk, total):
            sums = chunk.cumsum() + (total or 0)
            return sums, sums.iloc[-1]
    """
    return batched_series_scan(
        bars,
        column,
        lambda chunks, states: list(map(func, chunks, states)),
        output_ddl,
        chunk_rows,
    )


def batched_series_scan(
    bars: DataFrame,
    column: ColumnOrName,
    func: Callable[[Sequence[pd.Series], Sequence[Any]], Sequence[ScanResult]],
    output_ddl: str,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Like :func:`series_scan`, but ``func`` processes chunks from multiple assets in one call."""
    spark = bars.sparkSession
    output_schema = StructType.fromDDL(output_ddl)
    input_df = bars.withColumn(_INPUT, as_column(column).cast("double"))
    chunked_df = materialize(
        assign_block_numbers(input_df, chunk_rows or CHUNK_BLOCKS * block_rows(spark)),
        [BLOCK],
    )
    passthrough_schema = chunked_df.drop(_INPUT, BLOCK).schema
    schema = StructType([*passthrough_schema, *output_schema]).add(_STATE, "binary")
    arrow_schema = to_arrow_schema(output_schema)

    def process_batch(table: pa.Table, resume_state: bytes | None) -> pa.Table:
        """Apply ``func`` to one batch and attach each asset's new state to its last row.

        Each asset starts with a state row, except in its first chunk. The first asset may instead continue
        from ``resume_state``, its state at the end of the previous batch.
        """
        asset_ids = table[ASSET].to_numpy()
        starts = np.flatnonzero(
            np.concatenate([[True], asset_ids[1:] != asset_ids[:-1]])
        )
        values = table[_INPUT].to_numpy()
        timestamps = table[TS].to_numpy()
        is_bar = table[_STATE].is_null().to_numpy()
        states = [
            state and pickle.loads(state)
            for state in table[_STATE].take(starts).to_pylist()
        ]
        if resume_state is not None:
            states[0] = pickle.loads(resume_state)
        valid_indices = [
            indices[~np.isnan(values[indices])]
            for indices in np.split(np.arange(len(table)), starts[1:])
        ]
        nonempty_groups = [
            group for group, indices in enumerate(valid_indices) if len(indices)
        ]
        series = [
            pd.Series(values[valid_indices[group]], timestamps[valid_indices[group]])
            for group in nonempty_groups
        ]
        scan_results = (
            func(series, [states[group] for group in nonempty_groups])
            if nonempty_groups
            else []
        )
        output_tables = [arrow_schema.empty_table()]
        for group, (result, state) in zip(nonempty_groups, scan_results, strict=True):
            output_tables.append(
                _to_arrow_table(result, arrow_schema, len(valid_indices[group]))
            )
            states[group] = state
        output_indices = pa.array(
            np.cumsum(~np.isnan(values)) - 1, mask=np.isnan(values)
        )
        state_column = np.full(len(table), None)
        state_column[np.roll(starts, -1) - 1] = np.array(
            [cloudpickle.dumps(state) for state in states], object
        )
        columns = [
            *table.select(passthrough_schema.names).columns,
            *pa.concat_tables(output_tables).take(output_indices).columns,
        ]
        return pa.table(
            [*columns, pa.array(state_column, pa.binary())], names=schema.names
        ).filter(is_bar)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_row = None
        for table in _rebatch(batches):
            is_same_asset = (
                last_row is not None and last_row[ASSET][0] == table[ASSET][0]
            )
            if is_same_asset:
                yield from last_row.set_column(
                    len(schema) - 1, _STATE, pa.nulls(1, pa.binary())
                ).to_batches()
            elif last_row is not None:
                yield from last_row.to_batches()
            result = process_batch(
                table, last_row[_STATE][0].as_py() if is_same_asset else None
            )
            yield from result[:-1].to_batches()
            last_row = result[-1:]
        if last_row is not None:
            yield from last_row.to_batches()

    checkpoint_paths = []
    scratch_dir = new_scratch_path(spark, "scan")
    for chunk_no in range(
        chunked_df.agg(F.coalesce(F.max(BLOCK) + 1, F.lit(0))).first()[0]
    ):
        state_df = (
            spark.read.schema(schema)
            .parquet(*checkpoint_paths[-1:])
            .where(F.isnotnull(_STATE))
            .select(ASSET, TS, _STATE)
        )
        current_df = chunked_df.where(F.col(BLOCK) == chunk_no).unionByName(
            state_df, allowMissingColumns=True
        )
        checkpoint_paths.append(f"{scratch_dir}/wave-{chunk_no}")
        colocate_by_keys(current_df, ASSET).sortWithinPartitions(ASSET, TS).mapInArrow(
            process_partition, schema
        ).write.parquet(checkpoint_paths[-1])
    result_df = spark.read.schema(schema).parquet(*checkpoint_paths).drop(_STATE)
    return result_df.withColumns(
        {
            name: finite(name)
            for name in double_columns(result_df)
            if name in output_schema.names
        }
    )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``_ROWS_PER_CALL`` rows, keeping each state row with the next bar."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_CALL and not batch[_STATE][-1].is_valid:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_arrow_table(
    result: ArrayLike | pd.DataFrame, schema: pa.Schema, n_rows: int
) -> pa.Table:
    columns = (
        [result[name] for name in schema.names]
        if isinstance(result, pd.DataFrame)
        else [result]
    )
    for values in columns:
        if np.shape(values) != (n_rows,):
            raise ValueError(
                f"got {n_rows} values but returned an array of shape {np.shape(values)}"
            )
    return pa.table(
        [pa.array(values, from_pandas=True) for values in columns], schema=schema
    )
