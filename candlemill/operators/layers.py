"""Price transformations for the staged, bronze and silver layers.

These functions compute each layer's values as doubles. ``schemas.conform_to_schema`` then selects
the stored columns and applies their decimal types.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.names import industry_or_null
from candlemill.functions.rounding import to_cents
from candlemill.functions.series import with_hash_join_hint
from candlemill.operators.bands import with_bands
from candlemill.operators.bars import round_to_cents, with_daily_moves
from candlemill.operators.listing import with_company, with_metadata
from candlemill.operators.rolling import with_long_indicators
from candlemill.schemas import BAR_KEY, BAR_VALUES, LONG_INDICATORS, PRICES


def with_market_cap(bars: DataFrame) -> DataFrame:
    """Add ``market_cap``: the unrounded close times the current shares outstanding."""
    return bars.withColumn("market_cap", F.expr("close_price * outstanding_shares"))


def to_staged(
    bars: DataFrame, companies: DataFrame, in_batches: bool = False
) -> DataFrame:
    """Enrich unrounded bars with long-window indicators, company, metadata and market cap.

    By default, string columns are added last to keep them out of the shuffle and the windows.
    Use ``in_batches`` for bars that are already partitioned by ticker and are written directly to
    files (see ``with_trailing_aggregates``). In that mode the metadata is joined first, while Spark
    can still use the existing partitioning to avoid shuffling the bars.
    """
    if in_batches:
        joined = with_metadata(
            bars.select(*BAR_KEY, *BAR_VALUES), with_hash_join_hint(companies)
        )
        return with_market_cap(
            with_company(with_long_indicators(joined, in_batches=True))
        )
    enriched = with_company(with_long_indicators(bars))
    return with_market_cap(with_metadata(enriched, with_hash_join_hint(companies)))


def with_rounded_indicators(staged: DataFrame) -> DataFrame:
    """Round prices and long-window indicators to cents, so comparisons match those in bronze."""
    return staged.withColumns(
        {name: to_cents(name) for name in [*PRICES, *LONG_INDICATORS]}
    )


def to_bronze(staged: DataFrame) -> DataFrame:
    """Round staged prices to cents and replace the placeholder industry with null."""
    return round_to_cents(staged).withColumn("industry", industry_or_null())


def to_silver(bronze: DataFrame) -> DataFrame:
    """Clamp negative adjusted closes to zero and add daily moves and bands. No rows are dropped."""
    return with_daily_moves(with_bands(clamp_negative(bronze)))


def negative_rows(df: DataFrame, column: str = "adj_close") -> DataFrame:
    """Return the rows where ``column`` is negative."""
    return df.filter(F.col(column) < 0)


def clamp_negative(df: DataFrame, column: str = "adj_close") -> DataFrame:
    """Clamp negative values in ``column`` to zero, as prices cannot be negative. Preserves nulls."""
    return df.withColumn(column, F.expr(f"if({column} < 0, 0, {column})"))
