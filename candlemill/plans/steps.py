"""Individual transformation steps of the pipeline layers, each returned with its inputs.

Use them to trace the lineage of a figure in a report, or to get one indicator without computing
the others.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.datasets import Datasets
from candlemill.defaults import BAND_ROWS, BAND_WIDTH, REPORT_YEAR, STUDY_PERIOD
from candlemill.functions import csv_text
from candlemill.operators import (
    bands,
    deliveries,
    growth,
    layers,
    listing,
    profiling,
    tables,
)
from candlemill.operators.rolling import with_long_indicators
from candlemill.period import Period
from candlemill.plans import signals
from candlemill.schemas import (
    BAR_KEY,
    BAR_VALUES,
    BRONZE_SCHEMA,
    LAYER_KEY,
    SILVER_SCHEMA,
    STAGED_SCHEMA,
    conform_to_schema,
    project_schema,
)
from candlemill.warehouse import Warehouse

_BAND_COLUMNS = ["band_sma", "band_stddev", "upper_band", "lower_band"]


def company_from_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listed ticker's company name and file name."""
    return listing.company_files(Datasets(spark, data_dir).universe)


def attach_metadata(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Enrich each bar with its company's industry and outstanding shares."""
    data = Datasets(spark, data_dir, period)
    return listing.with_metadata(
        data.study_downloads.select(*BAR_KEY, *BAR_VALUES), data.companies
    )


def market_cap(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute market cap as the unrounded close times the current outstanding shares."""
    staged_df = Datasets(spark, data_dir, period).staged
    return staged_df.select(
        *LAYER_KEY, "close_price", "outstanding_shares", "market_cap"
    )


def high_52w(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the 252-row rolling maximum close per company, unrounded."""
    return _select_long_indicator(Datasets(spark, data_dir, period), "high_52w")


def low_52w(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the 252-row rolling minimum close per company, unrounded."""
    return _select_long_indicator(Datasets(spark, data_dir, period), "low_52w")


def sma_50(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the 50-row simple moving average of the close per company, unrounded."""
    return _select_long_indicator(Datasets(spark, data_dir, period), "sma_50")


def sma_200(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the 200-row simple moving average of the close per company, unrounded."""
    return _select_long_indicator(Datasets(spark, data_dir, period), "sma_200")


def enrich_prices(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Add industry, market cap and all long-term indicators to the bars, without writing files."""
    return conform_to_schema(
        Datasets(spark, data_dir, period).staged, f"company string, {STAGED_SCHEMA}"
    )


def required_columns(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Select the 13 company CSV columns from the enriched bars, in file order."""
    return conform_to_schema(Datasets(spark, data_dir, period).staged, STAGED_SCHEMA)


def company_csv_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Write one CSV file per company and return each file's row count and date range."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.stage(Datasets(spark, data_dir, period))
    by_company = warehouse.staged().groupBy("company")
    return by_company.agg(
        F.count("*").alias("row_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def company_csv_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Read the company CSV files in an output folder, staging them first if missing or stale."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.stage_once(Datasets(spark, data_dir, period))
    return warehouse.staged()


def combined_csv_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Write the enriched bars directly to a single CSV dataset and return its contents."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.combine(Datasets(spark, data_dir, period).staged)
    return warehouse.combined()


def union_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the downloaded bars and the update feed by column name, and add the company column."""
    data = Datasets(spark, data_dir)
    return listing.with_company(
        tables.stack_by_name([data.price_bars, data.bar_updates])
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input line's raw date string and its parsed date, which is null if invalid."""
    data = Datasets(spark, data_dir)
    records_df = deliveries.files_to_records(data.price_files, data.universe)
    raw_date = F.col("trade_date")
    return deliveries.with_raw_fields(records_df, ["trade_date"]).select(
        "company",
        raw_date.alias("date_text"),
        csv_text.parse_date(raw_date).alias("trade_date"),
    )


def bronze_cast(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Cast the enriched bars to the bronze decimal types, without writing them."""
    return Datasets(spark, data_dir, period).bronze


def table_shape(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count the rows and columns of the bronze table."""
    return profiling.table_shape(Datasets(spark, data_dir, period).bronze)


def null_counts(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count the nulls in each bronze column."""
    return profiling.null_counts(Datasets(spark, data_dir, period).bronze)


def non_null_counts(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count the non-null values in each bronze column."""
    return profiling.non_null_counts(Datasets(spark, data_dir, period).bronze)


def numeric_columns(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Select the decimal columns of the bronze table."""
    return profiling.decimal_columns(Datasets(spark, data_dir, period).bronze)


def numeric_min_max(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the minimum and maximum of each decimal column in the bronze table."""
    return profiling.decimal_ranges(Datasets(spark, data_dir, period).bronze)


def negative_count(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count bronze's negative adjusted closes."""
    return profiling.negative_count(Datasets(spark, data_dir, period).bronze)


def clamp_negative(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Give every adjusted close after negative ones have been set to zero."""
    clamped_df = layers.clamp_negative(Datasets(spark, data_dir, period).study_bars)
    return conform_to_schema(
        clamped_df, project_schema(BRONZE_SCHEMA, [*LAYER_KEY, "adj_close"])
    )


def daily_change(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each bar's close minus its open."""
    bars_df = Datasets(spark, data_dir, period).study_bars
    return _conform_to_silver(bars_df, "open_price", "close_price", "daily_change")


def daily_pct_change(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each bar's open-to-close change as a percentage of the open."""
    bars_df = Datasets(spark, data_dir, period).study_bars
    return _conform_to_silver(bars_df, "open_price", "close_price", "daily_pct_change")


def daily_range(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each bar's high minus its low."""
    bars_df = Datasets(spark, data_dir, period).study_bars
    return _conform_to_silver(bars_df, "high_price", "low_price", "daily_range")


def volatility_pct(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each bar's high-low range as a percentage of the open."""
    bars_df = Datasets(spark, data_dir, period).study_bars
    return _conform_to_silver(
        bars_df, "open_price", "high_price", "low_price", "volatility_pct"
    )


def band_sma(
    spark: SparkSession,
    data_dir: str,
    rows: int = BAND_ROWS,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return the middle Bollinger band: the simple moving average of the close per company."""
    bands_df = bands.with_raw_bands(Datasets(spark, data_dir, period).study_bars, rows)
    return _conform_to_silver(bands_df, "close_price", "band_sma")


def band_stddev(
    spark: SparkSession,
    data_dir: str,
    rows: int = BAND_ROWS,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return the rolling sample stddev of the close per company; null for fewer than two closes."""
    bands_df = bands.with_raw_bands(Datasets(spark, data_dir, period).study_bars, rows)
    return _conform_to_silver(bands_df, "close_price", "band_stddev")


def bollinger_bands(
    spark: SparkSession,
    data_dir: str,
    rows: int = BAND_ROWS,
    width: float = BAND_WIDTH,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return each company's middle, upper and lower Bollinger bands and standard deviation."""
    bands_df = bands.with_bands(
        Datasets(spark, data_dir, period).study_bars, rows, width
    )
    return _conform_to_silver(bands_df, "close_price", *_BAND_COLUMNS)


def fill_band_nulls(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fill null band values with zero, flagging rows that had too few closes as ``filled``."""
    raw_bands_df = bands.with_raw_bands(Datasets(spark, data_dir, period).study_bars)
    filled_df = bands.fill_band_nulls(
        raw_bands_df.withColumn("filled", F.isnull("band_stddev"))
    )
    return conform_to_schema(
        filled_df,
        f"company string, trade_date date, {bands.BANDS_SCHEMA}, filled boolean",
    )


def year_filter(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Filter the silver table to one calendar year. Rolling windows still include earlier years."""
    return Datasets(spark, data_dir, period).silver.filter(
        Period.of_year(year).covers()
    )


def date_ordered_series(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return all companies' closes, sorted by date and then company."""
    sorted_df = Datasets(spark, data_dir, period).study_bars.orderBy(
        "trade_date", "company"
    )
    return _conform_to_silver(sorted_df, "close_price")


def company_growth(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each company's first open, last close and the growth between them."""
    return conform_to_schema(
        Datasets(spark, data_dir, period).stakes,
        f"company string, {growth.GROWTH_SCHEMA}",
    )


def company_industry_growth(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each company's growth and industry."""
    data = Datasets(spark, data_dir, period)
    growth_df = listing.with_known_industry(data.stakes, data.companies)
    return conform_to_schema(
        growth_df, f"company string, industry string, {growth.GROWTH_SCHEMA}"
    )


def present_value(
    spark: SparkSession,
    data_dir: str,
    investment: Decimal = Decimal(1),
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Compute the ending value of the same initial investment in each company."""
    growth_df = growth.with_present_value(
        Datasets(spark, data_dir, period).stakes, investment
    )
    return conform_to_schema(
        growth_df,
        "company string, percent_growth decimal(38,2), present_value decimal(38,2)",
    )


def preview(
    spark: SparkSession, data_dir: str, count: int = 5, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the first ``count`` rows of the best-day report, sorted by company."""
    return tables.preview(signals.best_day(spark, data_dir, period), ["company"], count)


def _select_long_indicator(data: Datasets, name: str) -> DataFrame:
    indicators_df = with_long_indicators(data.study_histories)
    return indicators_df.select(*LAYER_KEY, "close_price", name)


def _conform_to_silver(rows: DataFrame, *columns: str) -> DataFrame:
    return conform_to_schema(
        rows, project_schema(SILVER_SCHEMA, [*LAYER_KEY, *columns])
    )
