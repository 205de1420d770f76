"""Downcast each numeric column to the narrowest type that fits its value range."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import finite

# The (min, max) limits of each type, ordered from narrowest to widest within each family.
INTEGER_LIMITS = {
    name: (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
    for name, bits in {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}.items()
}
FLOAT_LIMITS = {
    name: (float(np.finfo(dtype).min), float(np.finfo(dtype).max))
    for name, dtype in {"float": np.float32, "double": np.float64}.items()
}


class ColumnRange(NamedTuple):
    """A column's finite min and max, if any, and the type to downcast it to."""

    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str


def infer_narrowest_types(df: DataFrame) -> list[ColumnRange]:
    """For each numeric column, find the narrowest type in its family whose limits strictly contain its range.

    Only the range is considered: a double becomes a float even if that loses precision. A column
    without finite values keeps its type.
    """
    dtypes = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in INTEGER_LIMITS | FLOAT_LIMITS
    }
    values = [
        finite(name) if dtype in FLOAT_LIMITS else F.col(name)
        for name, dtype in dtypes.items()
    ]
    bounds = df.agg(*(F.array(F.min(value), F.max(value)) for value in values)).first()

    ranges = []
    for (name, dtype), (low, high) in zip(dtypes.items(), bounds, strict=True):
        if low is None:
            ranges.append(ColumnRange(name, None, None, dtype))
            continue
        limits = FLOAT_LIMITS if dtype in FLOAT_LIMITS else INTEGER_LIMITS
        candidates = (
            type_name
            for type_name, (type_min, type_max) in limits.items()
            if type_min < low and high < type_max
        )
        ranges.append(
            ColumnRange(name, float(low), float(high), next(candidates, dtype))
        )
    return ranges


def cast_to_narrowed_types(df: DataFrame, ranges: Sequence[ColumnRange]) -> DataFrame:
    """Cast each column in ``ranges`` to its ``narrow_type``."""
    return df.withColumns(
        {
            spec.column_name: F.col(spec.column_name).cast(spec.narrow_type)
            for spec in ranges
        }
    )
