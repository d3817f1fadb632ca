"""Jobs that measure ticker co-movement: market beta, correlation and similarity."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.datasets import Datasets
from candlemill.defaults import REPORT_YEAR
from candlemill.operators import market, similarity
from candlemill.operators.vectors import build_change_vectors


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's market beta from its daily changes."""
    return market.betas(Datasets(spark, data_dir).bars)


def industry_peers(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, count: int = 3
) -> DataFrame:
    """Find each ticker's most similar industry peers, based on a year of daily changes."""
    data = Datasets(spark, data_dir)
    return similarity.industry_peers(
        build_change_vectors(data.bars, year), data.companies, count
    )


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Group correlated tickers within each industry; such tickers offer little diversification."""
    data = Datasets(spark, data_dir)
    vectors = build_change_vectors(data.bars, year)
    return similarity.find_comovement_groups(vectors, data.companies, min_correlation)


def approx_similar_companies(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Search the whole market for ticker pairs with similar daily changes in a year."""
    vectors = build_change_vectors(Datasets(spark, data_dir).bars, year)
    return similarity.find_similar_pairs(vectors, min_similarity)
