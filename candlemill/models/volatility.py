"""Forecast a bar's intraday volatility from the preceding bars.

Volatility clusters over time, so its trailing daily, weekly and monthly means predict it well
(Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility", 2009). The regression is
fitted in log space, where it targets the median, and uses Huber loss to downweight bad bars.
"""

import sys
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.series import before, series_window, mean_of_previous
from candlemill.models.linear import fit_huber_score
from candlemill.schemas import BAR_KEY, conform_to_schema
from candlemill.sources.stored import materialize

MIN_HISTORY_BARS = 10

# Log residuals up to this size (a factor of 1.65) are not treated as outliers.
_HUBER_DELTA = 0.5

# The features are the mean log volatility over each lookback window and over all preceding bars.
_LOOKBACK_ROWS = {"day": 1, "week": 5, "month": 20}
_FEATURES = [*_LOOKBACK_ROWS, "ever"]


def forecast(bars: DataFrame, test_start: date) -> tuple[DataFrame, DataFrame]:
    """Train on the bars before ``test_start`` and predict volatility for the rest.

    Returns the predictions and one row with the mean absolute error of the model and of two
    baselines: the previous bar's volatility and the training mean.
    """
    examples = materialize(_build_examples(bars))
    is_test = F.col("trade_date") >= F.lit(test_start)
    eligible_df = examples.filter(F.col("earlier_bars") >= MIN_HISTORY_BARS)

    score = fit_huber_score(
        eligible_df.filter(~is_test), _FEATURES, F.col("month"), _HUBER_DELTA
    )
    clipped_prediction = F.least(
        F.greatest(F.expm1(score), F.lit(0.0)), F.lit(sys.float_info.max)
    )
    test_df = eligible_df.filter(is_test).withColumn(
        "predicted_pct", clipped_prediction
    )

    training_mean = examples.filter(~is_test).agg(F.avg("volatility_pct")).scalar()
    metrics = test_df.withColumn("mean_pct", training_mean).selectExpr(
        "count(*) AS case_count",
        "avg(abs(volatility_pct - predicted_pct)) AS model_error",
        "avg(abs(volatility_pct - previous_pct)) AS previous_bar_error",
        "avg(abs(volatility_pct - mean_pct)) AS training_mean_error",
    )
    predictions = conform_to_schema(
        test_df,
        """ticker string, trade_date date, volatility_pct decimal(38,6),
        previous_pct decimal(38,6), predicted_pct double""",
    )
    return predictions, metrics


def _build_examples(bars: DataFrame) -> DataFrame:
    window = series_window(bars)
    label = F.expr("log1p(greatest(double(volatility_pct), 0))")
    means = [
        mean_of_previous("label", n, window).alias(name)
        for name, n in _LOOKBACK_ROWS.items()
    ]
    return (
        bars.filter("volatility_pct IS NOT NULL")
        .withColumn("label", label)
        .select(
            *BAR_KEY,
            "volatility_pct",
            "label",
            F.lag("volatility_pct").over(window).alias("previous_pct"),
            (F.row_number().over(window) - 1).alias("earlier_bars"),
            *means,
            F.avg("label").over(before(window)).alias("ever"),
        )
    )
