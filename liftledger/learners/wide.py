"""Ridge and logistic regression on more category values than can be listed, such as postal codes or devices.

The rows are joined to their feature dictionary once, and MLlib's L-BFGS then passes over their sparse vectors. It
minimises the same loss as ``linear``, in more passes. All that leaves the executors is one number per feature: no
category value, and no sum for a pair of values.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.errors import DataCheckError, SizeLimitError
from liftledger.learners.base import EMPTY_TRAINING_SET_MESSAGE
from liftledger.learners.dictionary import load_features
from liftledger.learners.space import Features
from liftledger.sources.small import create_local_dataframe
from liftledger.sources.workspace import materialize

# Coefficients are broadcast on every iteration (80 MB at most), and L-BFGS keeps about twenty vectors of that size.
MAX_SLOPES = 10_000_000

MAX_PASSES = 5_000

# The fit stops once the relative change in the loss or its gradient falls below this tolerance.
TOLERANCE = 1e-12

# A fit is rejected if updating individual coefficients could still explain more than this fraction of label variance.
MAX_GAIN_LEFT = 1e-6

_MLLIB_SETTINGS = {
    "featuresCol": "_scaled",
    "labelCol": "_label",
    "weightCol": "_weight",
    "predictionCol": "_prediction",
    "standardization": False,
    "tol": TOLERANCE,
    "aggregationDepth": 3,
}


@dataclass(frozen=True)
class WideModel:
    """A linear model over a feature dictionary. ``stages`` rescales the features, then applies the coefficients."""

    space: Features
    stages: PipelineModel
    deviations: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        space: Features,
        penalty_fn: Callable[..., np.ndarray],
        logistic: bool,
    ) -> "WideModel":
        """Fit ``_label`` weighted by ``_weight``. ``penalty_fn`` maps feature means and variances to L2 penalties."""
        if space.size > MAX_SLOPES:
            raise SizeLimitError(
                f"A linear model has at most {MAX_SLOPES:,} features, but there are {space.size:,}"
            )
        encoded_df = materialize(
            space.with_vector(train_df, "_features").select(
                "_features", "_label", "_weight"
            )
        )
        total_weight, label_std = _compute_label_stats(encoded_df)
        mean, variance = _compute_feature_moments(
            encoded_df.withColumn("_weight", F.lit(1.0)) if logistic else encoded_df
        )

        # MLlib applies a single penalty to all coefficients, so scale each feature to make its own penalty 1.
        # Zero out constant features, or MLlib would treat the rounding noise in their variance as a real scale.
        scales = (variance > 0) * penalty_fn(mean, variance) ** -0.5
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(scales), inputCol="_features", outputCol="_scaled"
        )
        # MLlib also averages the loss and, for least squares, divides the penalty by the label's standard deviation.
        if logistic:
            output_cols = {
                "probabilityCol": "_probability",
                "rawPredictionCol": "_score",
            }
            estimator = LogisticRegression(
                family="binomial", regParam=1 / total_weight, **output_cols
            )
        else:
            estimator = LinearRegression(
                solver="l-bfgs", regParam=label_std / total_weight
            )
        fitted = estimator.setParams(maxIter=MAX_PASSES, **_MLLIB_SETTINGS).fit(
            scaler.transform(encoded_df)
        )
        model = cls(space, PipelineModel([scaler, fitted]), np.sqrt(variance))

        # MLlib returns its current solution when the line search stalls, so verify convergence with one more pass.
        gain = np.sum(
            model._gradient(encoded_df, mean * scales) ** 2
            / (total_weight * variance * scales**2 + 1)
        )
        if label_std > 0 and gain > MAX_GAIN_LEFT * total_weight * label_std**2:
            raise ArithmeticError(
                f"The linear model did not converge in {fitted.summary.totalIterations:,} steps"
            )
        return model

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.stages.transform(self.space.with_vector(df, "_features"))
        return scored_df.select(
            *df.drop(output_col).columns, self._prediction().alias(output_col)
        )

    def importances(self, spark: SparkSession) -> list[float]:
        """Return the absolute change in the linear score per standard deviation of each feature."""
        scaler, fitted = self.stages.stages
        return (
            np.abs(fitted.coefficients.toArray())
            * scaler.getScalingVec().toArray()
            * self.deviations
        ).tolist()

    def save(self, spark: SparkSession, folder: str) -> None:
        self.space.save(spark, folder)
        create_local_dataframe(
            spark, [(self.deviations,)], "deviations array<double>"
        ).write.parquet(f"{folder}/deviations")
        self.stages.save(f"{folder}/stages")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WideModel":
        deviations = np.array(spark.read.parquet(f"{folder}/deviations").first()[0])
        return cls(
            load_features(spark, folder),
            PipelineModel.load(f"{folder}/stages"),
            deviations,
        )

    def _prediction(self) -> Column:
        is_logistic = isinstance(self.stages.stages[-1], LogisticRegressionModel)
        return (
            vector_to_array(F.col("_probability"))[1]
            if is_logistic
            else F.col("_prediction")
        )

    def _gradient(self, encoded_df: DataFrame, mean: np.ndarray) -> np.ndarray:
        """Return the penalised loss gradient for the coefficients of the scaled features, centred on ``mean``."""
        error = F.col("_weight") * (self._prediction() - F.col("_label"))
        # Summarizer rejects negative weights, so add an offset to the errors and subtract its contribution afterwards.
        offset = F.abs(error) + F.col("_weight")
        sums = [
            Summarizer.sum(F.col("_scaled"), weight)
            for weight in (offset + error, offset)
        ]
        total_error, shifted_sum, offset_sum = (
            self.stages.transform(encoded_df).agg(F.sum(error), *sums).first()
        )
        return (
            shifted_sum.toArray()
            - offset_sum.toArray()
            - total_error * mean
            + self.stages.stages[-1].coefficients.toArray()
        )


def _compute_label_stats(encoded_df: DataFrame) -> tuple[float, float]:
    """Return the total weight and the label's standard deviation as MLlib computes it."""
    summary = Summarizer.metrics("std").summary(
        array_to_vector(F.array("_label")), F.col("_weight")
    )
    stats = (
        encoded_df.where(F.col("_weight") > 0)
        .groupBy(F.lit("all"))
        .agg(F.sum("_weight"), summary)
        .first()
    )
    if not stats:
        raise DataCheckError(EMPTY_TRAINING_SET_MESSAGE)
    return stats[1], float(stats[2].std[0])


def _compute_feature_moments(encoded_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's weighted mean and population variance."""
    summary = Summarizer.metrics("mean", "normL2").summary(
        F.col("_features"), F.col("_weight")
    )
    total_weight, (mean, norm) = encoded_df.agg(F.sum("_weight"), summary).first()
    mean = mean.toArray()
    mean_square = norm.toArray() ** 2 / total_weight
    variance = mean_square - mean**2
    return mean, np.where(variance > 1e-12 * mean_square, variance, 0.0)
