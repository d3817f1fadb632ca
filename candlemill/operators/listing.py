"""Ticker selection and enrichment with company names and metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.defaults import UNKNOWN_SHARES
from candlemill.functions.names import (
    company_file_name,
    company_name,
    industry_or_unknown,
    industry_or_null,
)
from candlemill.operators.bars import latest_downloads
from candlemill.period import Period
from candlemill.schemas import BAR_KEY, BAR_VALUES


def with_company(df: DataFrame) -> DataFrame:
    """Add the ``company`` name for each row's ticker."""
    return df.withColumn("company", company_name())


def company_files(universe: DataFrame) -> DataFrame:
    """Map each ticker to its ``company`` and the ``file_name`` of its delivered prices."""
    return with_company(universe.select("ticker")).withColumn(
        "file_name", company_file_name()
    )


def with_metadata(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each ticker's ``industry`` and ``outstanding_shares``, using defaults where missing.

    There is no broadcast hint because the company table grows with the market. Spark broadcasts it
    automatically while it is small; beyond that, downstream windows reuse the shuffle by ticker.
    """
    metadata = companies.select("ticker", "industry", "outstanding_shares")
    return with_metadata_defaults(df.join(metadata, "ticker", "left"))


def with_known_industry(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each ticker's ``industry``, using null instead of a placeholder when it is unknown."""
    industries = companies.select("ticker", industry_or_null().alias("industry"))
    return df.join(industries, "ticker", "left")


def with_metadata_defaults(df: DataFrame) -> DataFrame:
    """Fill missing industries and share counts with defaults. A share count of zero is preserved."""
    shares = F.coalesce("outstanding_shares", F.lit(UNKNOWN_SHARES))
    return df.withColumns(
        {"industry": industry_or_unknown(), "outstanding_shares": shares}
    )


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the rows whose ticker has an exact match in ``tickers``."""
    return df.join(tickers.select("ticker"), "ticker", "left_semi")


def get_valid_tickers(universe: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Return listed tickers with no null ``trade_date``, as one makes the whole history suspect."""
    invalid_tickers = (
        price_bars.filter("trade_date IS NULL").select("ticker").distinct()
    )
    return universe.join(invalid_tickers, "ticker", "left_anti")


def get_missing_tickers(universe: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Return listed tickers that have no downloaded rows."""
    return universe.join(price_bars.select("ticker").distinct(), "ticker", "left_anti")


def get_price_history(
    price_bars: DataFrame, period: Period, tickers: DataFrame | None = None
) -> DataFrame:
    """Return the latest version of each unrounded bar in ``period``, optionally filtered by ticker."""
    latest_bars = latest_downloads(price_bars.filter(period.covers())).select(
        *BAR_KEY, *BAR_VALUES
    )
    return latest_bars if tickers is None else filter_by_tickers(latest_bars, tickers)


def compute_ingest_status(
    universe: DataFrame, price_bars: DataFrame, period: Period
) -> DataFrame:
    """Compute each listed ticker's ingestion ``status`` and supporting row counts.

    The status is ``error`` if any row has a null date, ``missing`` if there are no bars in the
    period and ``ok`` otherwise. Distinct dates are counted with 64-day bitmasks, so only about one
    row in forty is shuffled.
    """
    day_bit = F.expr("shiftleft(1L, unix_date(trade_date) & 63)")
    masks = price_bars.groupBy(
        "ticker", F.shiftright(F.unix_date("trade_date"), 6)
    ).agg(
        F.bit_or(F.when(period.covers(), day_bit)).alias("days"),
        F.count("*").alias("raw_rows"),
        F.count_if(F.isnull("trade_date")).alias("undated_rows"),
    )
    counts = masks.groupBy("ticker").agg(
        F.sum(F.bit_count("days")).alias("row_count"),
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("undated_rows").alias("undated_rows"),
    )
    status = (
        F.when(F.col("undated_rows") > 0, "error")
        .when(F.col("row_count") == 0, "missing")
        .otherwise("ok")
    )
    return (
        universe.join(counts, "ticker", "left")
        .fillna(0)
        .select(
            "ticker", status.alias("status"), "row_count", "raw_rows", "undated_rows"
        )
    )
