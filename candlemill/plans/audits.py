"""Data quality audits of the raw source data."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.datasets import Datasets
from candlemill.operators import audits, profiling, responses, sketches


def raw_bar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and present values in each raw column. NaN counts as both."""
    return profiling.column_profile(Datasets(spark, data_dir).price_bars).select(
        "column_name", "row_count", "column_count", "missing_count", "present_count"
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many tickers and bars the downloads cover per month, per year and overall."""
    return sketches.estimate_coverage_counts(Datasets(spark, data_dir).price_bars)


def bar_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars with missing, invalid or inconsistent prices or volume."""
    return audits.bar_faults(Datasets(spark, data_dir).bars)


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's missing trading days, which make row-based windows span more time."""
    return audits.trading_gaps(Datasets(spark, data_dir).price_bars)


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bars the source restated between downloads, and how often."""
    return audits.restatements(Datasets(spark, data_dir).price_bars)


def adjustment_events(
    spark: SparkSession, data_dir: str, min_step: float = 0.005
) -> DataFrame:
    """Find the days on which the adjusted close steps: payouts, splits or faulty adjustments."""
    return audits.adjustment_events(Datasets(spark, data_dir).downloads, min_step)


def company_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's reported industry and share count history, with validity intervals."""
    return responses.build_metadata_history(
        responses.parse_responses(Datasets(spark, data_dir).info_responses)
    )
