"""Tests for iterative and approximate jobs against brute-force reference implementations."""

import statistics
from bisect import bisect_left, bisect_right
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from candlemill.datasets import Datasets
from candlemill.operators.holdings import compute_implied_rates
from candlemill.operators.sketches import QUANTILES
from candlemill.operators.trimming import trimmed_daily_means
from candlemill.plain_sql import with_shared_ctes
from candlemill.plans.audits import approx_coverage_counts
from candlemill.plans.investing import portfolio_implied_rate
from candlemill.plans.market import approx_change_quantiles, trimmed_market_avg
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.markets import make_bar, day, write_market


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, with_shared_ctes(query))[1]


def reference_trimmed_mean(values: list[Decimal]) -> tuple:
    remaining, iterations = values, 0
    while len(remaining) > 1:
        mean, threshold = statistics.mean(remaining), 3 * statistics.stdev(
            remaining
        ) + Decimal("1e-6")
        inliers = [value for value in remaining if abs(value - mean) <= threshold]
        if inliers == remaining:
            break
        remaining, iterations = inliers, iterations + 1
    mean = statistics.mean(remaining).quantize(Decimal("1e-10"), ROUND_HALF_UP)
    return len(remaining), len(values) - len(remaining), iterations, mean


def test_trimmed_means_match_reference(spark, data_dir):
    daily_changes = query_rows(
        data_dir,
        """SELECT trade_date, list(daily_pct_change) FROM bars
        WHERE daily_pct_change IS NOT NULL GROUP BY trade_date""",
    )
    expected = [
        (trade_date, *reference_trimmed_mean(changes))
        for trade_date, changes in daily_changes
    ]

    assert_same_rows(collect_rows(trimmed_market_avg(spark, data_dir)), expected)


@pytest.mark.parametrize("tasks", [1, 7])
def test_trimming_is_independent_of_partition_count(spark, tasks):
    baseline = [Decimal(n % 21 - 10) / 8 for n in range(200)]
    daily_changes = {
        day(0): baseline + [Decimal(value) for value in (9, -90, 900, 9000, 90000)],
        day(1): [Decimal("0.1")] * 30 + [Decimal(5)],
        day(2): [Decimal(7)],
        day(3): baseline,
        day(5): [99900 + Decimal(n) / 10_000 for n in [*range(10)] * 3 + [30]],
    }
    rows = [
        (trade_date, float(change))
        for trade_date, changes in daily_changes.items()
        for change in changes
    ]
    bars = spark.createDataFrame(
        [*rows, (day(4), None)], ["trade_date", "daily_pct_change"]
    )

    result = trimmed_daily_means(bars.repartition(tasks))

    assert reference_trimmed_mean(daily_changes[day(5)])[:2] == (30, 1)
    assert_same_rows(
        collect_rows(result),
        [
            (trade_date, *reference_trimmed_mean(changes))
            for trade_date, changes in daily_changes.items()
        ],
    )


def solve_factor_by_bisection(
    terms: list[list[float]], target_value: float
) -> float | None:
    def future_value(factor: float) -> float:
        return sum(principal * factor**years for principal, years in terms)

    low, high = 0.01, 100.0
    if not future_value(low) <= target_value <= future_value(high):
        return None
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if future_value(mid) < target_value else (low, mid)
    return low


def test_implied_rates_match_bisection(spark, data_dir):
    portfolios = query_rows(
        data_dir,
        """SELECT portfolio_id, count(*), sum(principal),
            sum(principal::DOUBLE * final_price / starting_price),
            list([principal::DOUBLE, (final_date - entry_date) / 365.25])
        FROM priced_holdings
        WHERE principal > 0 AND final_price > 0 AND final_date > entry_date
        GROUP BY portfolio_id""",
    )
    expected = [
        (*summary, solve_factor_by_bisection(terms, summary[-1]))
        for *summary, terms in portfolios
    ]

    assert_same_rows(collect_rows(portfolio_implied_rate(spark, data_dir)), expected)


def test_implied_rates_for_extreme_and_mixed_holding_periods(spark, tmp_path):
    scenarios = {
        "DAY": (1, 1.5),
        "CRASH": (30, 0.01),
        "DECADES": (9000, 5000.0),
        "SAME": (400, 1.0),
    }
    bars = [
        make_bar(ticker, day(-days), 1.0, 1.0)
        for ticker, (days, _) in scenarios.items()
    ]
    bars += [
        make_bar(ticker, day(0), 1.0, close) for ticker, (_, close) in scenarios.items()
    ]
    portfolios = [{"DAY": 1}, {"CRASH": 1}, {"SAME": 1}, {"DAY": 10**9, "DECADES": 1}]
    purchases = [
        (n, *position)
        for n, positions in enumerate(portfolios)
        for position in positions.items()
    ]
    holdings = [
        (holding_id, portfolio_id, ticker, day(-9999), Decimal(principal), None, None)
        for holding_id, (portfolio_id, ticker, principal) in enumerate(purchases)
    ]
    data_dir = write_market(tmp_path, price_bars=bars, holdings=holdings)

    factors = portfolio_implied_rate(spark, data_dir).select(
        "portfolio_id", "annual_factor"
    )

    mixed_factor = solve_factor_by_bisection(
        [[1e9, 1 / 365.25], [1, 9000 / 365.25]], 1.5e9 + 5000
    )
    assert_same_rows(collect_rows(factors), enumerate([None, None, 1.0, mixed_factor]))
    datasets = Datasets(spark, data_dir)
    with pytest.raises(PySparkException, match="did not converge"):
        compute_implied_rates(datasets.holdings, datasets.bars, max_steps=2).collect()


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = query_rows(
        data_dir,
        """SELECT year(trade_date), metric, list(value ORDER BY value)
        FROM (SELECT trade_date, daily_pct_change AS change, volatility_pct AS volatility FROM bars)
            UNPIVOT (value FOR metric IN (change, volatility))
        GROUP BY ALL""",
    )
    values_by_group = {(year, metric): values for year, metric, values in groups}

    result = collect_rows(approx_change_quantiles(spark, data_dir))

    assert {row[:3] for row in result} == {
        (*key, len(values)) for key, values in values_by_group.items()
    }
    for year, metric, count, *estimates in result:
        values, tolerance = values_by_group[year, metric], 0.001 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = query_rows(
        data_dir,
        """SELECT span, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, trade_date))
        FROM (
            SELECT *,
                unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS span
            FROM price_bars WHERE trade_date IS NOT NULL
        ) GROUP BY span""",
    )

    result = collect_rows(approx_coverage_counts(spark, data_dir))

    for approx_row, exact_row in zip(sorted(result), sorted(exact_counts), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
