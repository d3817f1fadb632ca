"""Valuation of actual holdings and their portfolios.

A holding's entry price is its ticker's first positive open on or after the purchase date. It is
valued at the ticker's last close, provided that close is not before the entry date.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.defaults import BENCHMARK_RATE, BENCHMARK_YEARS
from candlemill.functions.returns import compounded, present_value, years_between
from candlemill.functions.series import cumulative_window
from candlemill.operators.groups import with_salt
from candlemill.operators.growth import share_percent, with_percent_growth
from candlemill.operators.listing import with_metadata
from candlemill.schemas import conform_to_schema

# An annual growth factor outside this range most likely indicates bad price data.
FACTOR_RANGE = (0.01, 100.0)

# Relative errors in value: the solver's stopping tolerance and the maximum accepted as converged.
_NEWTON_TOLERANCE = 1e-14
_MAX_SOLVER_ERROR = 1e-10


def project_holdings(holdings: DataFrame) -> DataFrame:
    """Project each holding's future value at its own rate and term, defaulting to the benchmark's."""
    terms = holdings.select(
        "holding_id",
        "portfolio_id",
        "principal",
        F.coalesce("annual_rate", F.lit(BENCHMARK_RATE)).alias("annual_rate"),
        F.coalesce("term_years", F.lit(BENCHMARK_YEARS)).alias("term_years"),
    )
    future_value = compounded(
        F.col("principal"), F.col("annual_rate"), F.col("term_years")
    )
    return terms.withColumn("future_value", future_value)


def compute_valuations(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each holding's entry, final price and present value; null if it cannot be valued."""
    return conform_to_schema(
        _with_valuation(holdings, bars),
        """holding_id bigint, portfolio_id bigint, principal decimal(18,2), entry_date date,
        starting_price decimal(38,2), final_date date, final_price decimal(38,2),
        percent_growth decimal(38,2), present_value decimal(38,2)""",
    )


def compute_positions(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Sum ``present_value`` by portfolio and ticker."""
    valuations = _with_valuation(holdings, bars).filter("present_value IS NOT NULL")
    total = F.try_sum("present_value").alias("present_value")
    return valuations.groupBy("portfolio_id", "ticker").agg(total)


def compute_industry_shares(
    holdings: DataFrame, bars: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute each portfolio's invested amount, present value and share of value by industry."""
    industry_totals = (
        _with_valuation(holdings, bars, companies)
        .filter("present_value IS NOT NULL")
        .groupBy("portfolio_id", "industry")
        .agg(
            F.count("*").alias("holding_count"),
            F.sum("principal").alias("invested"),
            F.try_sum("present_value").alias("present_value"),
        )
    )
    total = F.try_sum("present_value").over(Window.partitionBy("portfolio_id"))
    share = share_percent(F.col("present_value"), F.col("total"))
    return conform_to_schema(
        industry_totals.withColumn("total", total).withColumn("share_pct", share),
        """portfolio_id bigint, industry string, holding_count bigint, invested decimal(38,2),
        present_value decimal(38,2), share_pct decimal(38,1)""",
    )


def compute_implied_rates(
    holdings: DataFrame, bars: DataFrame, max_steps: int = 100
) -> DataFrame:
    """Solve for the constant annual growth factor implied by each portfolio's present value.

    Holdings are first aggregated by holding period. The number of terms in a portfolio's equation
    is then bounded by the date range rather than the holding count, so they fit in one array. The
    job fails if the solver does not converge within ``max_steps`` iterations.
    """
    eligible_holdings = _with_valuation(holdings, bars).filter(
        "principal > 0 AND final_price > 0 AND final_date > entry_date"
    )
    years = years_between("entry_date", "final_date").alias("years")
    terms = eligible_holdings.groupBy("portfolio_id", years).agg(
        F.count("*").alias("holding_count"),
        F.sum("principal").alias("invested"),
        F.expr(
            "sum(double(principal) * final_price / starting_price) AS present_value"
        ),
    )
    portfolios = terms.groupBy("portfolio_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("holding_count", "invested", "present_value")
        ],
        F.expr(
            "sort_array(collect_list(struct(years, double(invested) AS amount))) AS terms"
        ),
    )
    factor = F.col("annual_factor")
    solution = _solve_factor("terms", "present_value", max_steps)
    solved = portfolios.withColumn("annual_factor", solution)
    return conform_to_schema(
        solved.withColumn(
            "annual_factor", F.when(factor.between(*FACTOR_RANGE), factor)
        ),
        """portfolio_id bigint, holding_count bigint, invested decimal(38,2),
        present_value double, annual_factor double""",
    )


def _with_valuation(
    holdings: DataFrame, bars: DataFrame, companies: DataFrame | None = None
) -> DataFrame:
    """Add each holding's quote and present value, plus metadata if ``companies`` is given.

    Join keys are deduplicated before the as-of join. The join back to the holdings is salted to
    avoid skew from common purchase dates.
    """
    salted = with_salt(holdings, "holding_id")
    join_keys = ["ticker", "bought_on", "salt"]
    quotes = _asof_join_quotes(salted.select(*join_keys).dropna().distinct(), bars)
    if companies is not None:
        quotes = with_metadata(quotes, companies)
    value = present_value(F.col("principal"), F.col("percent_growth"))
    return salted.join(quotes, join_keys, "left").withColumn("present_value", value)


def _asof_join_quotes(purchases: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the purchases that can be valued, with their entry, final price and growth.

    To avoid a range join, this as-of join unions the purchases with the bars and backfills their
    prices in a single window pass from newest to oldest.
    """
    prices = bars.selectExpr(
        "ticker",
        "trade_date",
        "if(open_price > 0, trade_date, null) AS entry_date",
        "if(open_price > 0, open_price, null) AS starting_price",
        "if(close_price IS NOT NULL, trade_date, null) AS final_date",
        "close_price AS final_price",
    )
    newest_first = [
        F.coalesce("trade_date", "bought_on").desc(),
        F.asc_nulls_first("bought_on"),
    ]
    window = cumulative_window(Window.partitionBy("ticker").orderBy(*newest_first))
    entry_exprs = {
        name: F.last(name, True).over(window)
        for name in ("entry_date", "starting_price")
    }
    final_exprs = {
        name: F.first(name, True).over(window) for name in ("final_date", "final_price")
    }
    quotes = (
        prices.unionByName(purchases, allowMissingColumns=True)
        .withColumns(entry_exprs | final_exprs)
        .filter("bought_on IS NOT NULL AND final_date >= entry_date")
    )
    return with_percent_growth(quotes.drop("trade_date"))


def _solve_factor(terms_col: str, value_col: str, max_steps: int) -> Column:
    """Solve ``sum(amount * x ** years) = value`` for ``x``, given terms sorted by ``years``.

    The logarithm of the sum is convex and increasing in ``log x``, so Newton's method converges to
    the unique solution from any initial guess, usually in under ten iterations.
    """
    min_years = F.element_at(terms_col, 1)["years"]
    max_years = F.element_at(terms_col, -1)["years"]

    def newton_step(state: Column, _: Column) -> Column:
        rate = state["rate"]
        # Subtract the largest exponent to prevent overflow (the log-sum-exp trick).
        shift = F.greatest(rate * min_years, rate * max_years)

        def add_term(acc: Column, term: Column) -> Column:
            value = term["amount"] * F.exp(rate * term["years"] - shift)
            return _named_struct(
                total=acc["total"] + value, slope=acc["slope"] + value * term["years"]
            )

        def update_rate(acc: Column) -> Column:
            residual = F.log(acc["total"] / F.col(value_col)) + shift
            return _named_struct(
                rate=rate - residual * acc["total"] / acc["slope"],
                error=F.abs(residual),
            )

        updated = F.aggregate(
            terms_col,
            _named_struct(total=F.lit(0.0), slope=F.lit(0.0)),
            add_term,
            update_rate,
        )
        return F.when(state["error"] < _NEWTON_TOLERANCE, state).otherwise(updated)

    def extract_factor(state: Column) -> Column:
        failure = F.raise_error(
            f"An implied rate did not converge in {max_steps} steps"
        )
        return F.when(
            state["error"] <= _MAX_SOLVER_ERROR, F.exp(state["rate"])
        ).otherwise(failure)

    initial_state = _named_struct(rate=F.lit(0.0), error=F.lit(math.inf))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(max_steps)),
        initial_state,
        newton_step,
        extract_factor,
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[column.alias(name) for name, column in fields.items()])
