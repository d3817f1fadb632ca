"""Jobs that train models on the bars, storing and logging evaluation metrics where available."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.datasets import Datasets
from candlemill.defaults import REPORT_YEAR, TEST_START
from candlemill.models import breakouts, industries, risk, suspects, volatility
from candlemill.operators.vectors import build_change_vectors
from candlemill.warehouse import Warehouse

log = logging.getLogger(__name__)


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: date = TEST_START,
) -> DataFrame:
    """Train a model to predict intraday volatility from earlier bars; evaluate on later dates."""
    predictions, metrics = volatility.forecast(
        Datasets(spark, data_dir).bars, test_start
    )
    _store_and_log_metrics(
        Warehouse(spark, output_dir), "volatility_forecast_quality", metrics
    )
    return predictions


def band_breakout_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: date = TEST_START,
) -> DataFrame:
    """Model the probability of a band breakout at the next close; evaluate on later dates."""
    predictions, metrics = breakouts.forecast(
        Datasets(spark, data_dir).bars, test_start
    )
    _store_and_log_metrics(
        Warehouse(spark, output_dir), "band_breakout_forecast_quality", metrics
    )
    return predictions


def industry_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Predict every ticker's industry from a year of daily changes, to impute missing metadata."""
    data = Datasets(spark, data_dir)
    predictions, metrics = industries.predict(
        build_change_vectors(data.bars, year), data.companies
    )
    _store_and_log_metrics(
        Warehouse(spark, output_dir), "industry_imputation_quality", metrics
    )
    return predictions


def company_risk_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster tickers into risk profiles by typical volatility, typical move and down days."""
    return risk.risk_clusters(Datasets(spark, data_dir).bars, clusters)


def suspect_bar_scores(
    spark: SparkSession, data_dir: str, min_score: float = 5.0
) -> DataFrame:
    """Fit an anomaly detection model and score every bar for likely source data errors."""
    return suspects.suspect_scores(Datasets(spark, data_dir).bars, min_score)


def _store_and_log_metrics(warehouse: Warehouse, name: str, quality: DataFrame) -> None:
    log.info("%s: %s", name, warehouse.store(name, quality).first().asDict())
