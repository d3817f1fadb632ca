"""Fit linear models with MLlib and apply them as column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round the coefficients because their last digits depend on task completion order.
_WEIGHT_PLACES = 6

_IRLS_ITERATIONS = 2


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib estimators expect."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_linear_score(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[str],
    fallback_score: Column,
) -> Column:
    """Fit a linear model to the ``label`` column and return its score as a column expression.

    Returns ``fallback_score`` if ``train_df`` is empty.
    """
    if train_df.isEmpty():
        return fallback_score
    model = estimator.fit(with_feature_vector(train_df, features))
    weights = model.coefficients.toArray().round(_WEIGHT_PLACES).tolist()
    terms = [
        F.col(name) * weight for name, weight in zip(features, weights, strict=True)
    ]
    return sum(terms, F.lit(round(model.intercept, _WEIGHT_PLACES)))


def fit_huber_score(
    train_df: DataFrame, features: Sequence[str], initial_score: Column, delta: float
) -> Column:
    """Fit a regression with Huber loss, which penalizes residuals above ``delta`` linearly.

    Uses the two-step estimator: two rounds of iteratively reweighted least squares (IRLS).
    """
    regression = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
    score = initial_score
    for _ in range(_IRLS_ITERATIONS):
        floored_residual = F.greatest(F.abs(F.col("label") - score), F.lit(delta))
        weighted_df = train_df.withColumn("weight", delta / floored_residual)
        score = fit_linear_score(regression, weighted_df, features, score)
    return score
