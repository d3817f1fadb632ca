"""Jobs that compute investment returns for an equal-weighted portfolio and actual portfolios."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from candlemill.datasets import Datasets, load_datasets
from candlemill.defaults import (
    REPORT_YEAR,
    STUDY_PERIOD,
    BENCHMARK_RATE,
    BENCHMARK_YEARS,
)
from candlemill.operators import growth, holdings, market, scenarios, trends
from candlemill.operators.listing import with_known_industry
from candlemill.period import Period


def investment_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    investment: Decimal = Decimal(1),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Value an investment in each company, held from its first open to its last close."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return growth.investment_report(growth.with_present_value(data.stakes, investment))


def portfolio_total(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    rate: float = BENCHMARK_RATE,
    years: int = BENCHMARK_YEARS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare the total value of one unit invested per company with fixed-rate compounding."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return growth.portfolio_total(data.stakes, rate, years)


def portfolio_share(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute each company's share of the equal-weighted portfolio's present value."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return growth.compute_portfolio_shares(
        with_known_industry(data.stakes, data.industries)
    )


def industry_growth(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Aggregate the equal-weighted portfolio by industry, with each industry's top performer."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return growth.compute_industry_totals(
        with_known_industry(data.stakes, data.industries)
    )


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's growth and rank per calendar year."""
    return growth.yearly_growth(Datasets(spark, data_dir).bars)


def growth_vs_yardstick(
    spark: SparkSession, data_dir: str, rate: float = BENCHMARK_RATE
) -> DataFrame:
    """Compare each ticker's annualized growth with a fixed benchmark rate over the same period."""
    return trends.growth_vs_yardstick(Datasets(spark, data_dir).bars, rate)


def portfolio_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily portfolio value with one unit invested per ticker on its first trading day."""
    return market.portfolio_value_history(Datasets(spark, data_dir).bars)


def compound_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each holding's value at its fixed annual rate, as an alternative to buying shares."""
    return holdings.project_holdings(Datasets(spark, data_dir).holdings)


def holdings_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every holding, from the first open after its purchase to its ticker's last close."""
    data = Datasets(spark, data_dir)
    return holdings.compute_valuations(data.holdings, data.bars)


def portfolio_industry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each portfolio's invested amount and present value by industry."""
    data = Datasets(spark, data_dir)
    return holdings.compute_industry_shares(data.holdings, data.bars, data.companies)


def portfolio_implied_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the fixed annual rate that would have matched each portfolio's return."""
    data = Datasets(spark, data_dir)
    return holdings.compute_implied_rates(data.holdings, data.bars)


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, tail_percent: int = 5
) -> DataFrame:
    """Estimate each portfolio's one-day value at risk by historical simulation over a year."""
    data = Datasets(spark, data_dir)
    positions = holdings.compute_positions(data.holdings, data.bars)
    return scenarios.compute_value_at_risk(positions, data.bars, year, tail_percent)
