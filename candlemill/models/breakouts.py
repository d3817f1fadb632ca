"""Forecast whether a close will fall outside its Bollinger bands.

The preceding closes in the window determine how far from their mean the next close must be to break
out. The features measure the distance from the previous close to each threshold, scaled by the
ticker's average daily move, and a logistic regression maps them to a probability.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.defaults import BAND_ROWS, BAND_WIDTH
from candlemill.functions.series import (
    before,
    series_window,
    mean_of_previous,
    cumulative_window,
)
from candlemill.models.linear import fit_linear_score
from candlemill.operators.bands import breakout_side, with_raw_bands
from candlemill.schemas import BAR_KEY
from candlemill.sources.stored import materialize

_FEATURES = ["past_near_limit", "short_of_far_limit", "flat"]

# Breakout threshold in standard deviations of the preceding closes, adjusted because a close
# widens its own bands.
_LIMIT = BAND_WIDTH * math.sqrt(
    (BAND_ROWS - 2)
    / (BAND_ROWS - 1)
    / ((1 - 1 / BAND_ROWS) ** 2 - BAND_WIDTH**2 / BAND_ROWS)
)

# The daily move is averaged over this many bars, with each absolute return capped at this fraction.
_STEP_ROWS = 20
_MAX_CREDIBLE_MOVE = 0.1
_HALF_CENT = 0.005

# Bin the probabilities to bound the size of the global window that ranks them.
_PROBABILITY_BINS = 10_000


def forecast(bars: DataFrame, test_start: date) -> tuple[DataFrame, DataFrame]:
    """Train on the bars before ``test_start`` and predict breakout probabilities for the rest.

    Returns the predictions and one row of metrics: ROC AUC, mean squared error, and the mean
    squared error of a baseline that always predicts the training breakout rate.
    """
    examples = materialize(_build_examples(bars))
    is_test = F.col("trade_date") >= F.lit(test_start)
    train_df = examples.filter(~is_test)

    regression = LogisticRegression(family="binomial", regParam=1e-5, tol=1e-4)
    score = fit_linear_score(regression, train_df, _FEATURES, F.col("past_near_limit"))
    test_df = examples.filter(is_test).withColumn(
        "probability", 1 / (1 + F.exp(-score))
    )

    predictions = test_df.selectExpr(
        *BAR_KEY, "boolean(label) AS broke_out", "probability"
    )
    return predictions, _evaluate_predictions(
        test_df.withColumn("share", train_df.agg(F.avg("label")).scalar())
    )


def _build_examples(bars: DataFrame) -> DataFrame:
    window = series_window(bars)
    preceding_frame = window.rowsBetween(1 - BAND_ROWS, -1)
    close = F.col("close_price").cast("double")
    abs_return = F.abs(F.try_divide(close, "last_close") - 1)
    capped_return = F.when(
        abs_return > _MAX_CREDIBLE_MOVE, _MAX_CREDIBLE_MOVE
    ).otherwise(abs_return)
    stats_df = (
        with_raw_bands(bars)
        .withColumns(
            {
                "earlier_bars": F.row_number().over(window) - 1,
                "last_close": F.last(close, True).over(before(window)),
                "earlier_mean": F.avg(close).over(preceding_frame),
                "earlier_deviation": F.stddev_samp(close).over(preceding_frame),
            }
        )
        .withColumn("move", capped_return)
        .withColumn("usual_move", mean_of_previous("move", _STEP_ROWS, window))
        .filter(F.col("earlier_bars") >= BAND_ROWS)
        .filter("close_price IS NOT NULL AND band_stddev IS NOT NULL")
    )
    scale = f"(coalesce(usual_move, 0) * abs(last_close) + {_HALF_CENT})"
    offset = "abs(last_close - earlier_mean)"
    threshold = f"coalesce(earlier_deviation, 0) * {_LIMIT}"
    excess = f"{offset} - {threshold}"
    return stats_df.select(
        *BAR_KEY,
        breakout_side().isNotNull().cast("double").alias("label"),
        # Spark's asinh of a large negative number is infinite, so the sign is applied afterwards.
        F.expr(f"sign({excess}) * asinh(abs({excess}) / {scale}) AS past_near_limit"),
        F.expr(f"asinh(({offset} + {threshold}) / {scale}) AS short_of_far_limit"),
        F.expr(f"double({threshold} = 0) AS flat"),
    )


def _evaluate_predictions(test_df: DataFrame) -> DataFrame:
    bins = test_df.groupBy(
        F.floor(F.col("probability") * _PROBABILITY_BINS).alias("bin")
    ).agg(
        F.expr("sum(label) AS breakouts"),
        F.expr("sum(1 - label) AS calm"),
        F.expr("sum(pow(label - probability, 2)) AS model_squares"),
        F.expr("sum(pow(label - share, 2)) AS share_squares"),
    )
    negatives_below = (
        F.sum("calm").over(cumulative_window(Window.orderBy("bin"))) - F.col("calm") / 2
    )
    return bins.withColumn("calm_below", negatives_below).selectExpr(
        "bigint(coalesce(sum(breakouts + calm), 0)) AS case_count",
        "try_divide(sum(breakouts * calm_below), sum(breakouts) * sum(calm)) AS area_under_curve",
        "sum(model_squares) / sum(breakouts + calm) AS model_error",
        "sum(share_squares) / sum(breakouts + calm) AS training_share_error",
    )
