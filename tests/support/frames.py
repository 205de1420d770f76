"""Helpers for comparing tables regardless of row order."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def to_pandas(table) -> pd.DataFrame:
    """Convert a Spark or Arrow table to pandas, casting timestamps to integers and rejecting NaN and infinity.

    A pandas DataFrame is returned unchanged.
    """
    if isinstance(table, pd.DataFrame):
        return table
    if isinstance(table, DataFrame):
        table = table.toArrow()
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(i, field.name, table[field.name].cast(pa.int64()))
        if pa.types.is_floating(field.type):
            assert np.isfinite(
                table[field.name].drop_null().to_numpy()
            ).all(), f"{field.name} is not finite"
    return table.to_pandas()


def assert_frames_equal(actual, expected, atol=1e-12, rtol=1e-9):
    """Assert that two tables have the same columns and rows, within floating-point tolerance."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if actual.empty:
        return
    array_cols = [
        name for name in actual if isinstance(actual[name].iloc[0], np.ndarray)
    ]
    float_cols = [name for name in actual if actual[name].dtype.kind == "f"]
    sort_cols = [
        name for name in actual if name not in array_cols + float_cols
    ] + float_cols
    actual, expected = actual.sort_values(sort_cols), expected.sort_values(sort_cols)
    for name in actual:
        if name in array_cols + float_cols:
            left, right = (
                np.array(table[name].tolist(), dtype=float)
                for table in (actual, expected)
            )
            np.testing.assert_allclose(left, right, rtol=rtol, atol=atol, err_msg=name)
        else:
            np.testing.assert_array_equal(
                actual[name].to_numpy(), expected[name].to_numpy(), err_msg=name
            )
