"""Jobs that compute market-wide averages, breadth, a cap-weighted index and rankings."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.datasets import Datasets, load_datasets
from candlemill.defaults import REPORT_YEAR, STUDY_PERIOD
from candlemill.operators import market, rankings, sketches, trimming
from candlemill.operators.listing import with_metadata
from candlemill.period import Period


def market_daily_avg(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute the mean intraday volatility and mean daily change across companies per date."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return market.daily_averages(data.study_bars)


def market_daily_avg_year(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute the mean volatility and mean change per date for one calendar year of the period."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return market.daily_averages(data.study_bars.filter(Period.of_year(year).covers()))


def industry_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily means and trading volume per industry."""
    data = Datasets(spark, data_dir)
    return market.compute_industry_averages(with_metadata(data.bars, data.companies))


def trimmed_market_avg(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute a mean daily change that is robust to bad bars by iteratively removing outliers."""
    return trimming.trimmed_daily_means(Datasets(spark, data_dir).bars, deviations)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily change and volatility per year."""
    return sketches.estimate_move_quantiles(Datasets(spark, data_dir).bars)


def market_breadth(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Measure market breadth by counting advancers, decliners and companies at a price extreme."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return market.breadth(data.study_indicators)


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound daily changes into a market-cap-weighted index."""
    data = Datasets(spark, data_dir)
    return market.cap_weighted_index(with_metadata(data.bars, data.companies))


def daily_top_movers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List each trading day's biggest gainers and losers."""
    return rankings.top_movers(Datasets(spark, data_dir).bars, count)


def top_companies_by_year(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """List the largest companies at the end of each year, with their prior-year ranks."""
    data = Datasets(spark, data_dir)
    return rankings.get_largest_by_year(data.downloads, data.companies, count)
