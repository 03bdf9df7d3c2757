"""Linear models fitted with MLlib, persisted as small tables and scored as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import ratio_of_sums
from courtledger.session import checkpoint
from courtledger.sources.literals import literal_dataframe
from courtledger.sources.table import Table

CONSTANT = "constant"


@dataclass(frozen=True)
class LinearModel:
    """An intercept (``constant``) plus a weighted sum of named feature columns."""

    constant: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (
            weight * F.col(name).cast("double") for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.constant))

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with ``term`` and ``weight`` columns."""
        terms = {CONSTANT: self.constant, **self.weights}
        rows = [{"term": term, "weight": weight} for term, weight in terms.items()]
        Table(spark, path).overwrite(
            literal_dataframe(spark, rows, "term string, weight double")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the most recently saved model from ``path``."""
        weights = dict(Table(spark, path).read().collect())
        return cls(weights.pop(CONSTANT), weights)


def _fit(estimator, train_df: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in feature_cols))
    )
    model = estimator.setWeightCol("weight").fit(
        train_df.select(
            vector.alias("features"), F.col("label").cast("double"), "weight"
        )
    )
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(feature_cols, weights)))


def fit_least_squares(train_df: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    """Fit unregularized least squares on ``label``, weighted by ``weight``, in one pass.

    Returns an all-zero model for empty input.
    """
    if train_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(feature_cols, 0.0))
    # maxIter and tol apply only if the direct solver fails on collinear features.
    return _fit(
        LinearRegression(solver="normal", maxIter=2_000, tol=1e-14),
        train_df,
        feature_cols,
    )


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    penalty: float = 0.0,
    constant: bool = True,
) -> LinearModel:
    """Fit a logistic regression on a boolean ``label``, weighted by ``weight``.

    Both classes must be present. Rows with identical features are pre-aggregated into one row
    with their weighted success rate, so solver iterations scan only the aggregated data.
    """
    success_rates_df = train_df.groupBy(*feature_cols).agg(
        ratio_of_sums(F.col("weight") * F.col("label").cast("int"), "weight").alias(
            "label"
        ),
        F.sum("weight").alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=penalty, fitIntercept=constant, tol=1e-4
    )
    return _fit(estimator, checkpoint(success_rates_df), feature_cols)
