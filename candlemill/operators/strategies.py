"""Return metrics and strategy backtests beyond growth from first open to last close."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.defaults import BENCHMARK_RATE
from candlemill.functions.returns import DAYS_PER_YEAR, percent_change
from candlemill.functions.series import series_window, cumulative_window
from candlemill.operators.bars import filter_valid_keys
from candlemill.operators.groups import broadcast_if_small
from candlemill.operators.growth import get_endpoints, compute_growth
from candlemill.schemas import conform_to_schema
from candlemill.sources.stored import materialize


def total_returns(bars: DataFrame) -> DataFrame:
    """Compute each company's price return and total return (with dividends reinvested).

    Both are measured between the first and last bars with a positive close and adjusted close.
    This excludes adjusted closes that are negative or were set to zero during cleaning.
    """
    endpoint_aggs = [
        agg_fn(price, "trade_date").alias(f"{endpoint}_{price}")
        for endpoint, agg_fn in (("first", F.min_by), ("last", F.max_by))
        for price in ("close_price", "adj_close")
    ]
    endpoints = (
        bars.filter("close_price > 0 AND adj_close > 0")
        .groupBy("company")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            *endpoint_aggs,
        )
    )
    growth = {
        name: percent_change(f"first_{price}", f"last_{price}", base=f"first_{price}")
        for name, price in (
            ("price_growth", "close_price"),
            ("total_growth", "adj_close"),
        )
    }
    return conform_to_schema(
        endpoints.withColumns(growth),
        """company string, first_date date, last_date date, price_growth decimal(38,2),
        total_growth decimal(38,2)""",
    )


def holding_period_odds(
    bars: DataFrame, terms: Sequence[int] = (1, 3, 5, 10), rate: float = BENCHMARK_RATE
) -> DataFrame:
    """Summarize the returns from buying at every close of every ticker, for each term in years.

    Each position is sold at the last close within its term. Delisted tickers are sold at their
    final close to avoid survivorship bias. Only terms that end on or before the market's last
    trading date are included.
    """
    closes = bars.filter("close_price > 0")
    last_market_date = closes.agg(F.max("trade_date")).scalar()
    day_window = Window.partitionBy("ticker").orderBy("day")
    exits = []
    for years in terms:
        days = math.floor(years * DAYS_PER_YEAR)
        exit_price = F.last("close_price").over(
            day_window.rangeBetween(Window.unboundedPreceding, days)
        )
        exits.append(
            F.struct(
                F.lit(years).alias("term_years"),
                F.date_add("trade_date", days).alias("term_end"),
                (exit_price.cast("double") / F.col("close_price")).alias("multiple"),
            )
        )
    # Add a tolerance so floating-point error cannot make a return equal to the benchmark beat it.
    benchmark_multiple = F.pow(F.lit(1 + rate), "term_years") + 1e-9
    return (
        closes.withColumn("day", F.unix_date("trade_date"))
        .select(F.array(*exits).alias("sales"))
        .select(F.inline("sales"))
        .filter(F.col("term_end") <= last_market_date)
        .groupBy("term_years")
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_if(F.col("multiple") < 1).alias("lost_money"),
            F.count_if(F.col("multiple") > benchmark_multiple).alias("beat_yardstick"),
            F.expr("exp(avg(ln(multiple)) / term_years) AS typical_annual_factor"),
        )
    )


def savings_plans(bars: DataFrame) -> DataFrame:
    """Compare dollar-cost averaging with an upfront lump sum of the same total, per ticker.

    One currency unit is invested at each month's first positive open. Both positions are valued
    at the last close.
    """
    monthly_prices = bars.groupBy(
        "ticker", F.trunc("trade_date", "month").alias("month")
    ).agg(
        F.expr(
            "double(min_by(open_price, if(open_price > 0, trade_date, null))) AS paid"
        ),
        F.expr(
            "max_by(close_price, if(close_price IS NULL, null, trade_date)) AS close_price"
        ),
    )
    plans = monthly_prices.groupBy("ticker").agg(
        F.expr("count(paid) AS instalments"),
        F.expr("sum(1 / paid) AS shares"),
        F.expr("min_by(paid, if(paid IS NULL, null, month)) AS first_paid"),
        F.expr(
            "max_by(close_price, if(close_price IS NULL, null, month)) AS last_close"
        ),
    )
    return plans.filter("instalments > 0").selectExpr(
        "ticker",
        "instalments",
        "shares * last_close AS plan_value",
        "instalments / first_paid * last_close AS lump_sum_value",
    )


def crossover_backtest(bronze: DataFrame) -> DataFrame:
    """Backtest a moving average crossover strategy against buy-and-hold for each company.

    The strategy is invested only while the short average is above the long one. A signal is known
    at the close, so it applies to the return up to the next positive close. Assumes no transaction
    costs and no interest on cash.
    """
    window = series_window(bronze)
    signal = F.expr("(sma_50 > sma_200) IS TRUE")
    log_price = F.log("close_price")
    log_returns = bronze.filter("close_price > 0").select(
        "company",
        F.lag(signal, 1, False).over(window).alias("invested"),
        F.lag(signal, 2, False).over(window).alias("was_invested"),
        F.zeroifnull(log_price - F.lag(log_price).over(window)).alias("gain"),
    )
    return log_returns.groupBy("company").agg(
        F.expr("count(*) AS bar_count"),
        F.expr("count_if(invested) AS bars_invested"),
        F.expr("count_if(invested AND NOT was_invested) AS purchases"),
        F.expr("exp(sum(if(invested, gain, 0))) AS strategy_multiple"),
        F.expr("exp(sum(gain)) AS holding_multiple"),
    )


def backtest_yearly_lists(
    constituents: DataFrame,
    price_bars: DataFrame,
    investment: float,
    rate: float = BENCHMARK_RATE,
) -> DataFrame:
    """Backtest holding each year's ``constituents(trade_year, ticker)`` through the next year.

    The portfolio is equal-weighted. It is compared with holding the latest constituents throughout
    (which has look-ahead bias) and with a fixed rate. A position earns zero in any year for which
    its ticker has no growth figure.
    """
    join_keys = ["ticker", "trade_year"]
    valid_bars = filter_valid_keys(price_bars).withColumn(
        "trade_year", F.year("trade_date")
    )
    traded_years = valid_bars.select("trade_year").distinct()
    holdings = materialize(
        _build_yearly_stakes(constituents).join(traded_years, "trade_year", "left_semi")
    )

    held_bars = valid_bars.join(
        broadcast_if_small(holdings, holdings.count()), join_keys, "left_semi"
    )
    growth = compute_growth(
        get_endpoints(held_bars, join_keys, precedence=["fetched_at"])
    )
    growth_factor = "1 + coalesce(double(percent_growth), 0) / 100"
    by_year = holdings.join(growth, join_keys, "left").groupBy("trade_year")
    yearly_returns = by_year.agg(
        F.expr("count_if(is_chosen) AS member_count"),
        F.expr("count_if(is_chosen AND percent_growth IS NULL) AS idle_count"),
        F.expr(f"avg(if(is_chosen, {growth_factor}, null)) AS year_factor"),
        F.expr(f"avg(if(is_latest, {growth_factor}, null)) AS hindsight_factor"),
    )
    # There is only one row per year, so an unpartitioned window is safe.
    running_window = cumulative_window(Window.orderBy("trade_year"))
    value_columns = {
        "portfolio_value": investment * F.product("year_factor").over(running_window),
        "hindsight_value": investment
        * F.product("hindsight_factor").over(running_window),
        "yardstick_value": investment
        * F.pow(F.lit(1 + rate), F.count("*").over(running_window)),
    }
    return yearly_returns.withColumns(value_columns).drop("hindsight_factor")


def _build_yearly_stakes(constituents: DataFrame) -> DataFrame:
    """Return the holdings for the year after each constituent list.

    Includes the tickers on that list (``is_chosen``) and on the latest list (``is_latest``).
    """
    yearly_lists = materialize(
        constituents.groupBy("trade_year").agg(F.collect_list("ticker").alias("chosen"))
    )
    return (
        yearly_lists.withColumn(
            "latest", yearly_lists.agg(F.max_by("chosen", "trade_year")).scalar()
        )
        .withColumn("ticker", F.explode(F.array_union("chosen", "latest")))
        .selectExpr(
            "trade_year + 1 AS trade_year",
            "ticker",
            "array_contains(chosen, ticker) AS is_chosen",
            "array_contains(latest, ticker) AS is_latest",
        )
    )
