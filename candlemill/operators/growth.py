"""Investment growth from first open to last close, and portfolio-level aggregates."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.defaults import BENCHMARK_RATE, BENCHMARK_YEARS
from candlemill.functions.names import industry_or_unknown
from candlemill.functions.returns import compounded, percent_change, present_value
from candlemill.functions.rounding import divide_half_up
from candlemill.operators.ordering import with_descending_rank
from candlemill.schemas import conform_to_schema

GROWTH_SCHEMA = "starting_price decimal(38,2), final_price decimal(38,2), percent_growth decimal(38,2)"
STAKE_SCHEMA = f"{GROWTH_SCHEMA}, present_value decimal(38,2)"


def get_endpoints(
    bars: DataFrame, keys: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``first_bar`` and ``last_bar`` as structs with ``trade_date`` and ``price``.

    The price is the first bar's open or the last bar's close, even if null. Duplicate dates resolve
    to the row with the highest ``precedence`` values. This lets raw downloads be partially
    aggregated to one row per ticker within each task, avoiding a deduplication shuffle.
    """
    epoch_day = F.unix_date("trade_date")

    def max_bar_by(sort_key: Column, price_col: str) -> Column:
        fields = [
            sort_key.alias("order"),
            *precedence,
            "trade_date",
            F.col(price_col).alias("price"),
        ]
        return F.max(F.struct(*fields))

    return bars.groupBy(*keys).agg(
        max_bar_by(F.negative(epoch_day), "open_price").alias("first_bar"),
        max_bar_by(epoch_day, "close_price").alias("last_bar"),
    )


def compute_growth(endpoints: DataFrame) -> DataFrame:
    """Add dates, prices rounded to cents and percent growth to the output of ``get_endpoints``."""
    prices = endpoints.withColumns(
        {
            "first_date": F.col("first_bar.trade_date"),
            "last_date": F.col("last_bar.trade_date"),
            "starting_price": F.col("first_bar.price").try_cast("decimal(38,2)"),
            "final_price": F.col("last_bar.price").try_cast("decimal(38,2)"),
        }
    )
    return with_percent_growth(prices)


def with_percent_growth(prices: DataFrame) -> DataFrame:
    """Add ``percent_growth`` from ``starting_price`` to ``final_price``, to two decimal places."""
    growth_pct = percent_change("starting_price", "final_price", base="starting_price")
    return prices.withColumn("percent_growth", growth_pct.try_cast("decimal(38,2)"))


def with_present_value(growth: DataFrame, investment: int | Decimal = 1) -> DataFrame:
    """Add ``present_value``, assuming the same initial ``investment`` for every row."""
    principal = F.lit(Decimal(str(investment)))
    return growth.withColumn(
        "present_value", present_value(principal, F.col("percent_growth"))
    )


def investment_report(positions: DataFrame) -> DataFrame:
    """Report each company's prices, growth and present value."""
    return conform_to_schema(positions, f"company string, {STAKE_SCHEMA}")


def portfolio_total(
    positions: DataFrame, rate: float = BENCHMARK_RATE, years: int = BENCHMARK_YEARS
) -> DataFrame:
    """Compute the total value of all one-unit positions alongside a fixed-rate benchmark."""
    valued_count = F.count("present_value")
    totals = positions.agg(
        F.count("*").alias("company_count"),
        valued_count.alias("valued_count"),
        F.try_sum("present_value").alias("total_present_value"),
        compounded(valued_count, F.lit(rate), F.lit(years)).alias("yardstick_value"),
    )
    return conform_to_schema(
        totals,
        """company_count bigint, valued_count bigint, total_present_value decimal(38,2),
        yardstick_value decimal(38,2)""",
    )


def compute_portfolio_shares(positions: DataFrame) -> DataFrame:
    """Return each company's position, industry and share of the portfolio's present value."""
    return conform_to_schema(
        with_value_shares(positions),
        f"company string, industry string, {STAKE_SCHEMA}, value_share double, share_pct decimal(38,1)",
    )


def with_value_shares(positions: DataFrame) -> DataFrame:
    """Add each position's share of the total present value, as ``value_share`` and ``share_pct``."""
    value = F.col("present_value")
    total = F.col("total")
    with_total = positions.withColumn(
        "total", positions.agg(F.try_sum("present_value")).scalar()
    )
    share_exprs = {
        "value_share": F.try_divide(value.cast("double"), total.cast("double")),
        "share_pct": share_percent(value, total),
    }
    return with_total.withColumns(share_exprs).drop("total")


def share_percent(amount: Column, total: Column) -> Column:
    """Return a decimal amount as a percentage of a total, to one decimal place; null for a zero total."""
    return divide_half_up(amount, total, places=3) * 100


def compute_industry_totals(positions: DataFrame) -> DataFrame:
    """Aggregate positions by industry and identify the company with the highest growth in each."""
    growth = F.col("percent_growth")
    valued_count = F.count("percent_growth")
    top_performer = F.min(F.when(growth.isNotNull(), F.struct(-growth, "company")))
    totals = positions.groupBy(industry_or_unknown().alias("industry")).agg(
        F.count("*").alias("company_count"),
        valued_count.alias("valued_count"),
        F.try_sum("present_value").alias("total_present_value"),
        divide_half_up(F.try_sum(growth), valued_count, places=2).alias("avg_growth"),
        top_performer["company"].alias("best_company"),
    )
    return conform_to_schema(
        totals,
        """industry string, company_count bigint, valued_count bigint,
        total_present_value decimal(38,2), avg_growth decimal(38,2), best_company string""",
    )


def yearly_growth(bars: DataFrame) -> DataFrame:
    """Compute each ticker's growth per calendar year and its rank within that year."""
    yearly_prices = bars.groupBy(
        "ticker", F.year("trade_date").alias("trade_year")
    ).agg(
        F.count("*").alias("bar_count"),
        F.min_by("open_price", "trade_date").alias("starting_price"),
        F.max_by("close_price", "trade_date").alias("final_price"),
    )
    ranked = with_descending_rank(
        with_percent_growth(yearly_prices),
        "growth_rank",
        "trade_year",
        "percent_growth",
        key="ticker",
    )
    return conform_to_schema(
        ranked,
        f"ticker string, trade_year int, bar_count bigint, {GROWTH_SCHEMA}, growth_rank int",
    )
