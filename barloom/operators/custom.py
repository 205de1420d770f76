"""Apply a user-defined pandas function with a bounded window to each asset's series, in parallel across blocks.

For a function that depends on all earlier bars, see :mod:`barloom.operators.scan`.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import finite
from barloom.operators.blocks import BLOCK, is_owned, merge_blocks, split_into_blocks
from barloom.operators.grouped import map_groups, schema_with_doubles
from barloom.runtime import materialize
from barloom.schema import ASSET, KEY, TS

_IS_OVERLAP = "_margin"


def series_transform(
    bars: DataFrame,
    column: str,
    function: Callable[[pd.Series], ArrayLike],
    output: str,
    lookback: int,
    lookahead: int = 0,
    skip_nulls: bool = False,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Add the result of ``function`` to the bars as column ``output``; non-finite results become null.

    The function receives a segment of one asset's ``column``, sorted and indexed by ``ts``, and must
    return one number per row. Its input is limited to one block plus overlap, so the caller declares
    how many preceding and following rows a result depends on. With ``skip_nulls``, null rows are
    excluded from the input, don't count towards ``lookback`` or ``lookahead``, and get a null result.

    Adjacent blocks both compute the rows at their boundary. If the results differ by more than ``tolerance``,
    relative to ``max(abs(value), 1)``, the function exceeds its declared window and a ``ValueError`` is raised.
    """

    def transform_blocks(table: pa.Table, starts: np.ndarray) -> pa.Table:
        values = table[column].to_numpy()
        timestamps = table[TS].to_numpy()
        input_mask = pd.notna(values) | (not skip_nulls)
        result = np.full(len(values), np.nan)
        margin = np.full(len(values), -1.0)
        for block in np.split(np.arange(len(values)), starts[1:]):
            indices = block[input_mask[block]]
            if len(indices):
                block_result = np.asarray(
                    function(
                        pd.Series(values[indices], timestamps[indices], name=column)
                    ),
                    dtype=float,
                )
                if block_result.shape != indices.shape:
                    raise ValueError(
                        f"got {len(indices)} values but returned an array of shape {block_result.shape}"
                    )
                offsets = np.arange(len(indices))
                result[indices], margin[indices] = block_result, np.minimum(
                    offsets - lookback, offsets[::-1] - lookahead
                )
        return table.append_column(output, pa.array(result)).append_column(
            _IS_OVERLAP, pa.array(margin)
        )

    blocks = split_into_blocks(
        bars, lookback + 1, lookahead + 1, [F.isnotnull(column)] if skip_nulls else None
    )
    transformed_df = map_groups(
        blocks,
        [ASSET, BLOCK],
        TS,
        transform_blocks,
        schema_with_doubles(blocks, [output, _IS_OVERLAP]),
    )
    materialized_df = materialize(transformed_df.withColumn(output, finite(output)))
    result = merge_blocks(materialized_df).drop(_IS_OVERLAP)

    value, other = F.col(output), F.col("_other")
    overlap_df = materialized_df.where(~is_owned() & (F.col(_IS_OVERLAP) >= 0)).select(
        *KEY, value.alias("_other")
    )
    is_close = F.coalesce(
        F.abs(value - other) <= tolerance * F.greatest(F.abs(value), F.lit(1.0)),
        value.eqNullSafe(other),
    )
    if mismatch := result.join(overlap_df, list(KEY)).where(~is_close).first():
        raise ValueError(
            f"the function reaches beyond lookback={lookback} or lookahead={lookahead}: for asset {mismatch[ASSET]} "
            f"at {mismatch[TS]} one block got {mismatch[output]} and its neighbour {mismatch['_other']}"
        )
    return result
