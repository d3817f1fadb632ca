"""Compute anomaly scores to detect source errors that rule-based checks miss.

Real news causes a lasting price change, while a data error reverts the next day. Each *signal*
therefore measures how far one value of a bar deviates from the adjacent bars, relative to what is
typical for its ticker. A baseline for each signal is then estimated across the market. A bar whose
prices are all ten times too high is internally consistent, but scores far above that baseline.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.series import series_window
from candlemill.schemas import BAR_KEY
from candlemill.sources.stored import materialize


class Signal(NamedTuple):
    """The distance of a log ``value`` outside the range of ``anchors``, scaled by ``unit``."""

    value: str
    anchors: str
    unit: str

    def sql(self) -> str:
        """Return the signal's SQL expression, which is zero if the value or all anchors are null."""
        above = f"{self.value} - greatest({self.anchors})"
        below = f"least({self.anchors}) - {self.value}"
        return f"greatest({above}, {below}, 0) / {self.unit}"


SIGNALS = {
    "close_spike": Signal(
        "close", "previous.close, next.open, next.close", "usual_range"
    ),
    "open_spike": Signal(
        "open", "previous.open, previous.close, next.open", "usual_range"
    ),
    "high_spike": Signal("high", "open, close", "usual_range"),
    "low_spike": Signal("low", "open, close", "usual_range"),
    "adjustment_spike": Signal(
        "adjustment", "previous.adjustment, next.adjustment", "cent_noise"
    ),
    "volume_spike": Signal(
        "traded", "previous.traded, next.traded, usual_traded", "0.5"
    ),
}

_LOG_EXPRESSIONS = {
    "open": "ln(open_price)",
    "high": "ln(high_price)",
    "low": "ln(low_price)",
    "close": "ln(close_price)",
    "adjustment": "ln(adj_close) - ln(close_price)",
    "traded": "ln(volume)",
}

# A signal's baseline is this quantile over all bars, with a minimum of 1.
_BASELINE_QUANTILE = 0.99

# Bounds on the daily log range, so that trading halts and bad bars do not distort its average.
_RANGE_FLOOR, _RANGE_CAP = 0.005, 0.25

_FAULTY_CLOSE_RANGES = 5


def suspect_scores(bars: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Return each bar's anomaly ``score``, strongest ``signal`` and ``is_suspect`` flag.

    The score is the bar's highest ratio of a signal to its baseline. Missing and non-positive
    values trigger no signal, since the rule-based checks catch those.
    """
    signals = materialize(_compute_signals(bars))
    quantiles = [
        F.percentile_approx(name, _BASELINE_QUANTILE).alias(name) for name in SIGNALS
    ]
    baselines = signals.agg(*quantiles).first()
    scores = [
        F.expr(
            f"struct({name} / {max(baselines[name] or 0, 1)}d AS score, '{name}' AS signal)"
        )
        for name in SIGNALS
    ]
    return signals.select(*BAR_KEY, F.greatest(*scores).alias("strongest")).selectExpr(
        *BAR_KEY,
        "strongest.score",
        "if(strongest.score > 0, strongest.signal, null) AS signal",
        f"strongest.score >= {min_score} AS is_suspect",
    )


def _compute_signals(bars: DataFrame) -> DataFrame:
    ordered_window = series_window(bars)
    ticker_window = Window.partitionBy("ticker")
    neighbour = F.struct("open", "close", "adjustment", "traded")
    log_bars = bars.selectExpr(
        *BAR_KEY,
        *[f"{log_expr} AS {name}" for name, log_expr in _LOG_EXPRESSIONS.items()],
        # Allow 1%, plus the error that rounding to cents adds to the ratio of two low prices.
        "0.01 + coalesce(try_divide(0.01d, abs(least(adj_close, close_price))), 0) AS cent_noise",
    )
    daily_range = F.expr(f"if(high >= low, least(high - low, {_RANGE_CAP}), null)")
    windowed = log_bars.withColumns(
        {
            "previous": F.lag(neighbour).over(ordered_window),
            "next": F.lead(neighbour).over(ordered_window),
            "usual_range": F.greatest(
                F.avg(daily_range).over(ticker_window), F.lit(_RANGE_FLOOR)
            ),
            "usual_traded": F.avg("traded").over(ticker_window),
        }
    )
    signal_exprs = [f"{signal.sql()} AS {name}" for name, signal in SIGNALS.items()]
    # A bad close also distorts the adjustment ratio, so attribute the anomaly to the close only.
    adj_spike = F.expr(f"if(close_spike > {_FAULTY_CLOSE_RANGES}, 0, adjustment_spike)")
    return windowed.selectExpr(*BAR_KEY, *signal_exprs).withColumn(
        "adjustment_spike", adj_spike
    )
