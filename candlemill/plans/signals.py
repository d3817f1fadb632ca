"""Per-company technical signals: best days, Bollinger bands, moving averages and trends."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.datasets import Datasets, load_datasets
from candlemill.defaults import BAND_ROWS, BAND_WIDTH, STUDY_PERIOD
from candlemill.operators import band_sweep, bands, rankings, rolling, trends
from candlemill.operators.listing import with_known_industry
from candlemill.operators.bars import round_to_cents
from candlemill.period import Period
from candlemill.schemas import conform_to_schema


def best_day(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find the day with the largest open-to-close gain for each company."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    best_days_df = rankings.get_best_days(data.study_bars, ["ticker", "company"])
    return rankings.build_best_day_report(
        with_known_industry(best_days_df, data.industries)
    )


def rank_daily_gain(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank each company's trading days by daily gain, in descending order."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return rankings.gain_ranks(data.study_bars)


def company_band_series(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    rows: int = BAND_ROWS,
    width: float = BAND_WIDTH,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return close prices and Bollinger bands for charting, optionally filtered to one company."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    bars_df = data.study_bars if company is None else data.company_bars(company)
    return bands.band_series(bands.with_bands(bars_df, rows, width))


def bollinger_bands_pooled(
    spark: SparkSession,
    data_dir: str,
    rows: int = BAND_ROWS,
    width: float = BAND_WIDTH,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute Bollinger bands over a single date-ordered window across all companies.

    The window mixes companies, so use this only to reconcile with figures computed the same way.
    """
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    closes_df = data.study_bars.select("company", "trade_date", "close_price")
    pooled_bands_df = bands.with_pooled_bands(closes_df, rows, width)
    return conform_to_schema(
        pooled_bands_df,
        f"company string, trade_date date, close_price decimal(38,2), {bands.BANDS_SCHEMA}",
    )


def band_breakouts(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find each company's streaks of closes outside its bands, with their direction and length."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return bands.breakout_spells(bands.with_raw_bands(data.study_bars))


def band_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count band breakouts per ticker for each combination of window size and band width."""
    return band_sweep.breakout_counts(Datasets(spark, data_dir).bars)


def sma_crossovers(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find the days on which a company's 50-row SMA crossed its 200-row SMA."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return trends.sma_crossovers(data.study_indicators)


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs with spans of 50 and 200 rows, which react faster than the matching SMAs."""
    closes_df = round_to_cents(Datasets(spark, data_dir).histories).filter(
        "close_price IS NOT NULL"
    )
    for span in rolling.AVERAGE_ROWS:
        closes_df = rolling.with_exponential_average(closes_df, span)
    return conform_to_schema(
        closes_df,
        "ticker string, trade_date date, close_price decimal(38,2), ema_50 double, ema_200 double",
    )


def latest_snapshot(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each company's latest close, market cap, trend and 52-week range for screening."""
    data = Datasets(spark, data_dir, period)
    return rankings.latest_snapshot(data.study_downloads, data.companies)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into monthly bars for multi-year charts."""
    return trends.monthly_bars(Datasets(spark, data_dir).bars)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's maximum drawdown and its recovery date."""
    return trends.max_drawdowns(Datasets(spark, data_dir).bars)


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth curve per ticker, so the growth rate does not depend only on the endpoints."""
    return trends.trend_fits(Datasets(spark, data_dir).bars)
