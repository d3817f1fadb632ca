"""Clean and deduplicate raw downloads into one bar per ticker and date."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.returns import percent_change
from candlemill.functions.rounding import finite, fast_round, to_cents
from candlemill.functions.series import repartition_by_series, get_num_partitions
from candlemill.schemas import BAR_KEY, PRICES


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ticker and trade date."""
    return df.filter("ticker IS NOT NULL AND trade_date IS NOT NULL")


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_keys`` drops, each with a rejection ``reason``."""
    reason = F.when(F.isnull("ticker"), "no_ticker").when(
        F.isnull("trade_date"), "no_date"
    )
    return updates.filter("ticker IS NULL OR trade_date IS NULL").withColumn(
        "reason", reason
    )


def latest_downloads(
    price_bars: DataFrame, clean: Callable[[str], Column] = finite
) -> DataFrame:
    """Return the latest download of each bar with a valid key, applying ``clean`` to its prices.

    Rows are partially aggregated before the shuffle, and the shuffle key is ticker *and* date, so
    a frequently downloaded ticker cannot cause skew. Rows with the same fetch time are duplicates,
    which allows selecting each column independently in a hash aggregation.
    """
    return (
        filter_valid_keys(price_bars)
        .groupBy(*BAR_KEY)
        .agg(
            *[F.max_by(clean(price), "fetched_at").alias(price) for price in PRICES],
            F.max_by("volume", "fetched_at").alias("volume"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )


def current_bars(price_bars: DataFrame) -> DataFrame:
    """Return the latest bars, rounded to cents and with daily moves, as most operators expect."""
    return with_daily_moves(latest_downloads(price_bars, clean=to_cents))


def latest_histories(price_bars: DataFrame) -> DataFrame:
    """Return the same rows as ``latest_downloads``, partitioned by ticker and sorted by date.

    Downstream windows and joins by ticker reuse the shuffle and sort from the deduplication.
    """
    row_count = price_bars.count()
    return _deduplicate_by_precedence(
        _deduplicate_skewed_tickers(price_bars, row_count), row_count, "fetched_at"
    )


def latest_versions(price_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each bar with a valid key across downloads and updates.

    Versions are ranked by fetch time. Ties prefer updates over downloads, then the highest update
    ID. The output is partitioned and sorted as in ``latest_histories``.
    """
    row_count = price_bars.count() + updates.count()
    latest = F.max(F.struct("fetched_at", "update_id", *PRICES, "volume")).alias(
        "winner"
    )
    latest_updates = (
        with_finite_prices(filter_valid_keys(updates)).groupBy(*BAR_KEY).agg(latest)
    )
    versions = _deduplicate_skewed_tickers(price_bars, row_count).unionByName(
        latest_updates.select(*BAR_KEY, "winner.*"), allowMissingColumns=True
    )
    return _deduplicate_by_precedence(versions, row_count, "fetched_at", "update_id")


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns({price: finite(price) for price in PRICES})


def round_to_cents(bars: DataFrame) -> DataFrame:
    """Round the five prices to cents, which removes their single-precision noise."""
    return bars.withColumns({price: to_cents(price) for price in PRICES})


def with_daily_moves(bars: DataFrame) -> DataFrame:
    """Add each bar's open-to-close change and low-to-high range.

    ``daily_change`` and ``daily_range`` are amounts; ``daily_pct_change`` and ``volatility_pct``
    express them as percentages of the open. Prices must be rounded to cents.
    """
    return bars.withColumns(
        {
            "daily_change": fast_round("double(close_price) - double(open_price)", 2),
            "daily_pct_change": percent_change(
                "open_price", "close_price", base="open_price"
            ),
            "daily_range": fast_round("double(high_price) - double(low_price)", 2),
            "volatility_pct": percent_change(
                "low_price", "high_price", base="open_price"
            ),
        }
    )


def _deduplicate_skewed_tickers(price_bars: DataFrame, row_count: int) -> DataFrame:
    """Return the downloads with valid keys, deduplicating the tickers that could cause skew.

    The top N tickers by row count, where N is the number of partitions, are reduced to one bar per
    date. No other ticker can have more than 1/N of the input rows.
    """
    valid_df = filter_valid_keys(price_bars)
    ticker_counts = (
        valid_df.groupBy("ticker").count().orderBy(F.desc("count"), "ticker")
    )
    top_tickers = ticker_counts.take(
        get_num_partitions(valid_df.sparkSession, row_count)
    )
    is_hot_key = F.col("ticker").isin([row.ticker for row in top_tickers])
    deduped = latest_downloads(valid_df.filter(is_hot_key))
    return deduped.union(
        with_finite_prices(valid_df.filter(~is_hot_key)).select(*deduped.columns)
    )


def _deduplicate_by_precedence(
    versions: DataFrame, row_count: int, *precedence: str
) -> DataFrame:
    """Keep one version per bar, ranked by the ``precedence`` columns descending with nulls last."""
    window = Window.partitionBy("ticker").orderBy(
        "trade_date", *map(F.desc, precedence)
    )
    is_first = ~F.lag("trade_date").over(window).eqNullSafe(F.col("trade_date"))
    flagged = repartition_by_series(versions, row_count).withColumn(
        "_is_first", is_first
    )
    return flagged.filter("_is_first").drop("_is_first")
