"""Test rolling indicators against pandas."""

import numpy as np
import pandas as pd
import pytest

from candlemill.datasets import Datasets
from candlemill.operators.bands import breakout_spells, with_bands
from candlemill.operators.listing import with_company
from candlemill.operators.rolling import with_exponential_average, with_long_indicators
from candlemill.plans.signals import exponential_moving_averages
from tests.markets import make_series


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["ticker", "trade_date"], ignore_index=True)


def make_closes_with_gaps(count: int) -> list[float | None]:
    rng = np.random.default_rng(count)
    closes = [
        None if rng.random() < 0.1 else round(rng.uniform(-5, 90), 2)
        for _ in range(count)
    ]
    return [None, *closes[:100], *[None] * 60, *closes[100:]]


@pytest.mark.parametrize("rows", [1, 24, 25, 26, 252])
def test_tiled_windows_match_pandas_rolling_windows(spark, rows):
    bars = make_series(
        spark,
        "close_price",
        A=make_closes_with_gaps(600),
        B=make_closes_with_gaps(120),
        C=[7],
    )

    result = to_sorted_pandas(
        with_long_indicators(bars, range_rows=rows, average_rows=[rows])
    )

    windows = result.groupby("ticker")["close_price"].rolling(rows, min_periods=1)
    np.testing.assert_array_equal(result["high_52w"], windows.max())
    np.testing.assert_array_equal(result["low_52w"], windows.min())
    np.testing.assert_allclose(result[f"sma_{rows}"], windows.mean(), atol=1e-10)


@pytest.mark.parametrize("batch_rows", [7, 252, 10_000])
def test_batched_indicators_match_window_functions_exactly(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    # The invalid close prices are synthetic.
    bars = make_series(
        session,
        "close_price",
        A=make_closes_with_gaps(600),
        B=[np.nan, None, np.inf, -np.inf, 1e305, *make_closes_with_gaps(300)],
        C=[-np.inf, *[None] * 260, 2.0000005],
        D=np.random.default_rng(0).lognormal(30, 5, size=300),
        E=[-1e-9],
    )

    batched = with_long_indicators(bars.repartition(2, "ticker"), in_batches=True)

    windowed = with_long_indicators(bars)
    cast_exprs = [f"string({name})" for name in windowed.columns]
    assert batched.dtypes == windowed.dtypes
    assert to_sorted_pandas(batched.selectExpr(*cast_exprs)).equals(
        to_sorted_pandas(windowed.selectExpr(*cast_exprs))
    )


def test_52_week_window_spans_252_rows(spark):
    result = to_sorted_pandas(
        with_long_indicators(make_series(spark, "close_price", A=range(1, 301)))
    )

    assert list(result["low_52w"][251:253]) == [1, 2]
    last_row = result.iloc[-1][["high_52w", "low_52w", "sma_50", "sma_200"]]
    assert list(last_row) == [300, 49, 275.5, 200.5]


def test_extreme_close_outside_window_does_not_affect_indicators(spark):
    bars = make_series(spark, "close_price", A=[1e30, *[10.01] * 60])

    result = to_sorted_pandas(with_bands(with_long_indicators(bars))).iloc[-1]

    assert list(result[["sma_50", "band_sma", "band_stddev"]]) == [10.01, 10.01, 0]


@pytest.mark.parametrize("span", [2, 3, 50])
def test_ema_matches_pandas_across_block_boundaries(spark, span):
    closes = np.random.default_rng(span).lognormal(3, 2, size=2000)
    bars = make_series(spark, "close_price", A=closes, B=closes[:1])

    result = to_sorted_pandas(with_exponential_average(bars, span))

    expected = (
        result.groupby("ticker")["close_price"].ewm(span=span, adjust=False).mean()
    )
    np.testing.assert_allclose(result[f"ema_{span}"], expected, rtol=1e-11)


def test_ema_skips_null_closes_and_stays_within_price_range(spark, awkward_dir):
    result = to_sorted_pandas(exponential_moving_averages(spark, awkward_dir))

    assert (
        len(result)
        == Datasets(spark, awkward_dir).bars.dropna(subset="close_price").count()
    )
    closes = result["close_price"].astype(float).groupby(result["ticker"])
    for span in (50, 200):
        ema = result[f"ema_{span}"]
        np.testing.assert_allclose(
            ema, closes.ewm(span=span, adjust=False).mean(), rtol=1e-11
        )
        assert ema.between(closes.cummin(), closes.cummax()).all()


@pytest.mark.parametrize(("width", "spells"), [(1.5, 1), (2.5, 0)])
def test_breakout_count_depends_on_band_width(spark, width, spells):
    bars = with_company(make_series(spark, "close_price", A=[10, 11] * 10 + [12.5]))

    assert breakout_spells(with_bands(bars, width=width)).count() == spells


def test_rejects_zero_window_size(spark):
    bars = make_series(spark, "close_price", A=[1])
    with pytest.raises(ValueError, match="at least one row"):
        with_long_indicators(bars, range_rows=0)
    with pytest.raises(ValueError, match="at least one row"):
        with_bands(bars, rows=0)
