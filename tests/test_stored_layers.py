"""Operators return the same results on stored silver (decimal columns) and recomputed bars."""

import pytest

from candlemill.datasets import Datasets
from candlemill.operators import (
    bands,
    growth,
    layers,
    market,
    rankings,
    strategies,
    trends,
)
from candlemill.operators.band_sweep import breakout_counts
from candlemill.operators.trimming import trimmed_daily_means
from candlemill.sources.stored import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.parallel import run_in_parallel

OPERATORS = {
    operator.__name__: operator
    for operator in (
        bands.breakout_spells,
        breakout_counts,
        growth.yearly_growth,
        market.betas,
        market.breadth,
        market.daily_averages,
        market.portfolio_value_history,
        rankings.gain_ranks,
        rankings.top_movers,
        strategies.crossover_backtest,
        strategies.holding_period_odds,
        strategies.savings_plans,
        strategies.total_returns,
        trends.growth_vs_yardstick,
        trends.max_drawdowns,
        trends.monthly_bars,
        trends.sma_crossovers,
        trends.trend_fits,
        trimmed_daily_means,
    )
}


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir):
    datasets = Datasets(spark, awkward_dir)
    stored_df = materialize(datasets.silver).selectExpr("*", "company AS ticker")
    silver_df = layers.to_silver(layers.with_rounded_indicators(datasets.staged))
    recomputed_df = materialize(silver_df.withColumn("ticker", silver_df.company))

    def check_operator(name: str) -> None:
        assert_same_rows(
            collect_rows(OPERATORS[name](stored_df)),
            collect_rows(OPERATORS[name](recomputed_df)),
        )

    return run_in_parallel(request, check_operator)


@pytest.mark.parametrize("name", OPERATORS)
def test_results_match_on_stored_and_recomputed_silver(checks, name):
    checks[name].result()
