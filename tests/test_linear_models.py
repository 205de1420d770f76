"""Tests that linear models fitted from moments match a direct solution on the full design matrix."""

import pandas as pd
import pytest

from barloom.features import columns
from barloom.models.linear import fit_linear
from barloom.runtime import create_small_df

KEY_COLUMNS = ["asset_id", "ts"]
SCORED_COLUMNS = ["target", "prediction", "score"]


def test_duplicate_features_split_coefficient_and_uninformative_features_get_zero(
    spark,
):
    rows = [
        (x, x, 0.1, 1 + x * 2**-52, None, 3.0 + 2.0 * x) for x in (-1.0, 1.0, -1.0, 1.0)
    ]
    df = create_small_df(
        spark,
        rows,
        "a double, copy double, constant double, noise double, empty double, target double",
    )
    (model,) = fit_linear(df, ["a", "copy", "constant", "noise", "empty"]).collect()
    assert model.coefficients == pytest.approx([1, 1, 0, 0, 0])
    assert (model.intercept, model.fills) == (3, [0, 0, 0.1, 1, 0])


@pytest.mark.parametrize(("deviation", "is_used"), [(0.5e-12, False), (2e-12, True)])
def test_feature_is_treated_as_constant_within_relative_tolerance(
    spark, deviation, is_used
):
    df = create_small_df(
        spark,
        [(8 + 8 * deviation * sign, float(sign)) for sign in (-1, 1) * 5],
        "x double, target double",
    )
    assert bool(fit_linear(df, ["x"], 100).first().coefficients[0]) == is_used
