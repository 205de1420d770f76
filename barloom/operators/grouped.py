"""Batch many small, sorted groups into each NumPy call.

``groupBy().applyInArrow`` costs about a millisecond per group. That is negligible for a full block, but
it dominates when there are many assets with only a few bars each, as in every live micro-batch.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.operators.blocks import colocate_by_keys


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    function: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
    min_rows: int = 1,
) -> DataFrame:
    """Apply ``function`` to Arrow tables of complete groups, passing the start offset of each group.

    Each group is sorted by ``order_by``. The ``keys`` must be integer columns and each group must fit in memory.
    A task buffers about ``min_rows`` rows, or all its remaining rows, for each call.
    """

    def find_group_starts(table: pa.Table) -> np.ndarray:
        key_values = np.column_stack([table[key].to_numpy() for key in keys])
        return np.flatnonzero(
            np.concatenate([[True], (key_values[1:] != key_values[:-1]).any(axis=1)])
        )

    def iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending_batches, n_new_rows = [], 0
        for batch in batches:
            pending_batches.append(batch)
            n_new_rows += len(batch)
            if n_new_rows >= min_rows:
                table = pa.Table.from_batches(pending_batches)
                last_start = find_group_starts(table)[-1]
                yield table[:last_start]
                pending_batches = table[last_start:].to_batches()
                n_new_rows = 0
        if pending_batches:
            yield pa.Table.from_batches(pending_batches)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in filter(len, iter_complete_groups(batches)):
            sorted_table = table.sort_by(
                [(name, "ascending") for name in (*keys, order_by)]
            )
            yield from function(
                sorted_table, find_group_starts(sorted_table)
            ).to_batches()

    return (
        colocate_by_keys(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def schema_with_doubles(df: DataFrame, names: Sequence[str]) -> StructType:
    """Return the schema of ``df`` with a double column appended for each of ``names``."""
    return StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in names)]
    )
