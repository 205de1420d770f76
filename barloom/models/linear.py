"""Least squares and ridge regression, for any number of models in one pass over the rows.

Filling, scaling and fitting all follow from the pairwise moments of the inputs and the label: a
null that takes its column's mean adds nothing to any centred sum. So the rows are reduced to those
moments once, and each model is then a small system of equations, solved in a task.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import ColumnOrName, number_array
from barloom.models.base import MODEL_FILE, validate_input_columns
from barloom.operators.moments import column_moments, pool_moments
from barloom.operators.splits import Fold, Holdout, Span, tag_spans
from barloom.runtime import create_small_df
from barloom.schema import PREDICTION, TARGET
from barloom.sources.files import Folder

PARAMETER_COLUMNS = ("intercept", "fills", "scales", "coefficients")
FIT_SCHEMA = "group bigint, intercept double, fills array<double>, scales array<double>, coefficients array<double>"

# An input that varies by no more than this share of its mean is a constant with rounding noise, like
# the beta of an asset that trades alone. Scaling that noise up would make predictions explode.
_ROUNDING_TOLERANCE = 1e-12

# Directions with less than this share of the inputs' largest variance count as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-13


def fit_linear(
    rows: DataFrame,
    inputs: Sequence[str],
    penalty: float = 0.0,
    group: ColumnOrName | None = None,
) -> DataFrame:
    """Fit ``target`` in each integer ``group`` of labelled rows, giving one row of parameters each.

    Null inputs take their mean (``fills``, 0 if there is none). Inputs are centred there and divided
    by their population deviation (``scales``); constant ones are ignored. The fit minimizes the sum
    of squared errors plus ``penalty`` times the sum of squared ``coefficients``, with a free
    ``intercept``. Among equally good fits, the one with the smallest coefficients wins.
    """
    return _solve_normal_equations(
        column_moments(rows, [*inputs, TARGET], group), len(inputs) + 1, penalty
    )


def _solve_normal_equations(
    all_moments: DataFrame, size: int, penalty: float
) -> DataFrame:
    """Fit each group from the moments of its ``size`` columns, of which the last is the label."""

    def solve(moments: pa.Table) -> pa.Table:
        i, j, n, sxy = (moments[name].to_numpy() for name in ("i", "j", "n", "sxy"))
        mean_x, mean_y = (
            np.nan_to_num(moments[name].to_numpy()) for name in ("mean_x", "mean_y")
        )
        means = np.zeros(size)
        scatter = np.zeros((size, size))
        means[i[i == j]] = mean_x[i == j]
        scatter[i, j] = scatter[j, i] = sxy + n * (mean_x - means[i]) * (
            mean_y - means[j]
        )

        deviations = np.sqrt(np.diag(scatter)[:-1] / n.max())
        varies = deviations > _ROUNDING_TOLERANCE * np.abs(means[:-1])
        used = np.flatnonzero(varies)
        scales = np.where(varies, deviations, 1.0)
        coefficients = np.zeros(size - 1)
        system = scatter[np.ix_(used, used)] / np.outer(
            scales[used], scales[used]
        ) + penalty * np.eye(len(used))
        coefficients[used] = np.linalg.lstsq(
            system, scatter[used, -1] / scales[used], rcond=_COLLINEARITY_TOLERANCE
        )[0]
        fit = {
            "intercept": means[-1:],
            "fills": [means[:-1]],
            "scales": [scales],
            "coefficients": [coefficients],
        }
        return pa.table({"group": moments["group"][:1], **fit})

    return all_moments.groupBy("group").applyInArrow(solve, FIT_SCHEMA)


def predict_linear(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Replace the parameters of a fit, which the rows carry as columns, by its ``prediction``."""
    centred = F.zip_with(F.array(*inputs), "fills", lambda value, fill: value - fill)
    slopes = F.zip_with(
        "coefficients", "scales", lambda coefficient, scale: coefficient / scale
    )
    terms = F.zip_with(
        centred, slopes, lambda value, slope: F.coalesce(value * slope, F.lit(0.0))
    )
    prediction = F.aggregate(terms, "intercept", lambda total, term: total + term)
    return rows.withColumn(PREDICTION, prediction).drop(*PARAMETER_COLUMNS)


@dataclass(frozen=True)
class LinearModel:
    """One fit of :func:`fit_linear`."""

    inputs: Sequence[str]
    intercept: float
    fills: Sequence[float]
    scales: Sequence[float]
    coefficients: Sequence[float]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``. A null input counts as its fill value."""
        validate_input_columns(rows, self.inputs)
        values = F.lit(self.intercept), *map(
            number_array, (self.fills, self.scales, self.coefficients)
        )
        return predict_linear(
            rows.withColumns(dict(zip(PARAMETER_COLUMNS, values, strict=True))),
            self.inputs,
        )

    def save(self, folder: Folder) -> None:
        """Write the ordered inputs, their fill values and scaling, and the coefficients."""
        folder.create_json(MODEL_FILE, {"kind": "linear", **asdict(self)})

    @classmethod
    def restore(cls, folder: Folder, saved: dict) -> "LinearModel":
        """Rebuild the model from its saved description, which is all there is in its folder."""
        return cls(**saved)


@dataclass(frozen=True)
class Ridge:
    """Pooled, unweighted ridge regression. Each split is filled and scaled from its own train bars."""

    inputs: Sequence[str]
    penalty: float = 100.0

    def describe(self) -> dict:
        """The settings."""
        return {"learner": "ridge", "penalty": self.penalty}

    def fit(
        self, rows: DataFrame, splits: Sequence[Fold | Holdout]
    ) -> list[LinearModel | None]:
        """One model per split. Train spans overlap, so each stretch between their ends is summarized once."""
        stretches = [
            Span(*ends)
            for ends in pairwise(
                sorted({end for split in splits for end in split.train})
            )
        ]
        uses = [
            (number, place)
            for number, stretch in enumerate(stretches)
            for place, split in enumerate(splits)
            if split.train.start <= stretch.start and stretch.stop <= split.train.stop
        ]
        tagged = tag_spans(
            rows,
            [(stretch, (number,)) for number, stretch in enumerate(stretches)],
            "_stretch int",
        )
        parts = column_moments(
            tagged, [*self.inputs, TARGET], "_stretch"
        ).withColumnRenamed("group", "_stretch")
        parts = parts.join(
            F.broadcast(
                create_small_df(rows.sparkSession, uses, "_stretch int, group bigint")
            ),
            "_stretch",
        )
        fits = _solve_normal_equations(
            pool_moments(parts, ["group", "i", "j"]), len(self.inputs) + 1, self.penalty
        )
        models = {
            place: LinearModel(list(self.inputs), *parameters)
            for place, *parameters in fits.collect()
        }
        return [models.get(place) for place in range(len(splits))]
