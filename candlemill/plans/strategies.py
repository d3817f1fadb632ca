"""Investment strategy analysis: total returns, investment timing and trading rule backtests."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.datasets import Datasets, load_datasets
from candlemill.defaults import STUDY_PERIOD, BENCHMARK_RATE
from candlemill.operators import rankings, strategies
from candlemill.period import Period


def total_return_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare each company's total return (dividends reinvested) with its price return."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return strategies.total_returns(data.study_bars)


def holding_period_odds(
    spark: SparkSession, data_dir: str, rate: float = BENCHMARK_RATE
) -> DataFrame:
    """Count how often 1, 3, 5 and 10-year holding periods lost money or beat a fixed rate."""
    return strategies.holding_period_odds(Datasets(spark, data_dir).bars, rate=rate)


def savings_plan_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dollar-cost averaging of one unit a month with an equal lump sum, per ticker."""
    return strategies.savings_plans(Datasets(spark, data_dir).bars)


def crossover_backtest(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backtest the moving average crossover strategy against buy-and-hold for each company."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return strategies.crossover_backtest(data.study_indicators)


def top_companies_backtest(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    investment: float = 20.0,
    rate: float = BENCHMARK_RATE,
) -> DataFrame:
    """Backtest each prior year's largest companies against hindsight and fixed-rate benchmarks."""
    data = Datasets(spark, data_dir)
    top_companies_df = rankings.get_largest_by_year(
        data.downloads, data.companies, count
    )
    return strategies.backtest_yearly_lists(
        top_companies_df, data.price_bars, investment, rate
    )
