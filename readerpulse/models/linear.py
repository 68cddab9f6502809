"""Linear models, fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        terms = (
            f"({weight!r}D * {feature})" for feature, weight in self.weights.items()
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        """Convert the linear predictor from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def fit_linear(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> LinearModel:
    """Fit the estimator on all rows. Training is distributed; only the weights are collected to the driver."""
    vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    model = estimator.fit(
        df.select(vector.alias("features"), F.col(label_col).alias("label"))
    )
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
