"""The primary metric as a Spark ML evaluator, for model selection."""

import math

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from barloom.operators.metrics import weighted_correlation
from barloom.schema import PREDICTION, TARGET, WEIGHT


class WeightedCorrelationEvaluator(
    Evaluator,
    HasPredictionCol,
    HasLabelCol,
    HasWeightCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Scores predictions by their weighted correlation with the label; larger is better.

    An undefined score, such as that of a constant prediction, is returned as negative infinity so it ranks last.
    """

    def __init__(
        self,
        predictionCol: str = PREDICTION,
        labelCol: str = TARGET,
        weightCol: str = WEIGHT,
    ):
        super().__init__()
        self._set(predictionCol=predictionCol, labelCol=labelCol, weightCol=weightCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions_df = dataset.select(
            self.getPredictionCol(), self.getLabelCol(), self.getWeightCol()
        )
        score = weighted_correlation(
            predictions_df.toDF(PREDICTION, TARGET, WEIGHT)
        ).first()["score"]
        return -math.inf if score is None else score

    def isLargerBetter(self) -> bool:
        return True
