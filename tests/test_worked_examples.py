"""Test jobs on small inputs against hand-calculated results covering ties, nulls and boundaries."""

import math
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

import pytest

from candlemill.catalog import JOBS
from candlemill.schemas import fields_of
from tests.comparing import assert_same_rows, collect_rows
from tests.markets import FETCHED_AT, HEADER, make_bar, day, write_market
from tests.parallel import run_in_parallel

MONEY = "decimal(38,2)"
PERCENT = "decimal(38,6)"
WHOLE = "decimal(38,0)"

# The short SMA is above the long SMA on day 50, equal on 51, below on 52 and above again on 53.
CROSSOVER_CLOSE_PRICES = [100] * 50 + [150, 50, 50, 200]


@dataclass(frozen=True)
class Example:
    columns: str
    rows: list[tuple]
    tables: dict[str, list[tuple]]


def example(
    schema: str, rows: list[tuple], bars: list[list[tuple]] = (), **tables
) -> Example:
    """Build a test case. The universe defaults to all tickers in `bars`."""
    price_bars = [row for history in bars for row in history]
    universe = sorted({row[:1] for row in price_bars})
    return Example(
        schema, rows, {"price_bars": price_bars, "universe": universe} | tables
    )


def make_bars_from_open_close(
    ticker: str, *prices: tuple, first: int = 0
) -> list[tuple]:
    """Build bars for consecutive days from (open, close) pairs."""
    return [
        make_bar(ticker, day(offset), *pair)
        for offset, pair in enumerate(prices, first)
    ]


def make_bars_from_closes(
    ticker: str, *prices: float | None, first: int = 0
) -> list[tuple]:
    """Build bars for consecutive days with equal open and close prices."""
    return make_bars_from_open_close(
        ticker, *zip(prices, prices, strict=True), first=first
    )


def make_holdings(*rows: tuple) -> list[tuple]:
    """Build holdings from (portfolio, ticker, date, principal) tuples, with IDs starting at 1."""
    return [
        (
            holding_id,
            *fields,
            None if principal is None else Decimal(principal),
            None,
            None,
        )
        for holding_id, (*fields, principal) in enumerate(rows, start=1)
    ]


def make_raw_files(**contents: str) -> list[tuple]:
    return [
        (f"{company}_data.csv", FETCHED_AT, text) for company, text in contents.items()
    ]


EXAMPLES = {
    "rank_daily_gain": example(
        f"company string, trade_date date, daily_pct_change {PERCENT}, gain_rank int",
        bars=[
            make_bars_from_open_close(
                "A.BO", (10, 11), (0, 5), (20, 22), (3, 4), (10, None), (10, 9)
            )
        ],
        rows=[
            ("A", day(3), 33.3333, 1),
            ("A", day(0), 10, 2),
            ("A", day(2), 10, 3),
            ("A", day(5), -10, 4),
            ("A", day(1), None, 5),
            ("A", day(4), None, 6),
        ],
    ),
    "industry_growth": example(
        f"""industry string, company_count bigint, valued_count bigint, total_present_value {MONEY},
        avg_growth {MONEY}, best_company string""",
        bars=[
            make_bars_from_open_close(ticker, pair)
            for ticker, pair in dict(
                B=(2, 3), A=(10, 15), C=(3, 2), D=(0, 1), E=(1, None)
            ).items()
        ],
        companies=[*[(ticker, "Mills", 1) for ticker in "ABCD"], ("E", "", 1)],
        rows=[("Mills", 4, 3, 3.67, 22.22, "A"), ("N/A", 1, 0, None, None, None)],
    ),
    "growth_vs_yardstick": example(
        """ticker string, start_date date, end_date date, years_held double, growth_multiple double,
        annual_factor double, yardstick_multiple double, beats_yardstick boolean""",
        bars=[
            make_bars_from_closes("A", 0, 1, first=-1)
            + make_bars_from_closes("A", 16, 0, first=1461),
            make_bars_from_closes("YEAR", 1)
            + make_bars_from_closes("YEAR", 1, first=365),
            make_bars_from_closes("LESS", 1)
            + make_bars_from_closes("LESS", 1, first=364),
        ],
        rows=[
            ("A", day(0), day(1461), 4, 16, 2, 1.4641, True),
            (
                "YEAR",
                day(0),
                day(365),
                365 / 365.25,
                1,
                1,
                1.1 ** (365 / 365.25),
                False,
            ),
        ],
    ),
    "portfolio_value_history": example(
        "trade_date date, stake_count bigint, portfolio_value double",
        bars=[
            make_bars_from_open_close("A", (0, 5), (2, 4)),
            make_bars_from_closes("A", 6, 0, first=3),
            make_bars_from_open_close("B", (10, 5), first=2),
        ],
        rows=[(day(1), 1, 2), (day(2), 2, 2.5), (day(3), 2, 3.5), (day(4), 2, 3.5)],
    ),
    "holdings_valuation": example(
        f"""holding_id bigint, portfolio_id bigint, principal decimal(18,2), entry_date date,
        starting_price {MONEY}, final_date date, final_price {MONEY}, percent_growth {MONEY},
        present_value {MONEY}""",
        bars=[make_bars_from_open_close("A", (0, 1), (3, 5), (8, 4), (9, None))],
        holdings=make_holdings(
            (1, "A", day(-9), 100),
            (1, "A", day(2), None),
            (1, "A", day(3), 100),
            (2, "a", day(0), 100),
            (2, "A", None, 100),
        ),
        rows=[
            (1, 1, 100, day(1), 3, day(2), 4, 33.33, 133.33),
            (2, 1, None, day(2), 8, day(2), 4, -50, None),
            (3, 1, 100, *[None] * 6),
            (4, 2, 100, *[None] * 6),
            (5, 2, 100, *[None] * 6),
        ],
    ),
    "portfolio_industry_share": example(
        f"""portfolio_id bigint, industry string, holding_count bigint, invested {MONEY},
        present_value {MONEY}, share_pct decimal(38,1)""",
        bars=[
            make_bars_from_closes("A", 1),
            make_bars_from_closes("B", 1),
            make_bars_from_open_close("BUST", (1, 0)),
        ],
        companies=[("A", "Mills", 1)],
        holdings=make_holdings(
            *[(1, "A", day(0), principal) for principal in (0.5, 0.5, None)],
            (1, "B", day(0), 15),
            (2, "BUST", day(0), 10),
        ),
        rows=[
            (1, "Mills", 2, 1, 1, 6.3),
            (1, "N/A", 1, 15, 15, 93.8),
            (2, "N/A", 1, 10, 0, None),
        ],
    ),
    "portfolio_value_at_risk": example(
        f"""portfolio_id bigint, present_value {MONEY}, worst_date date, worst_loss {MONEY},
        value_at_risk {MONEY}, expected_shortfall {MONEY}""",
        bars=[
            make_bars_from_open_close(
                "A", (200, 1), (200, 199), (200, 180), (0, 5), (200, 200), first=-1
            ),
            make_bars_from_open_close("UP", *[(1, 2)] * 21),
        ],
        holdings=make_holdings(
            *[(1, "A", day(0), 0.5)] * 2, (2, "UP", day(0), 1), (3, "A", None, 1)
        ),
        rows=[(1, 1, day(1), 0.1, 0.01, 0.06), (2, 2, day(0), -2, -2, -2)],
    ),
    "industry_daily_avg": example(
        f"""industry string, trade_date date, ticker_count bigint, avg_volatility decimal(38,10),
        avg_daily_change decimal(38,10), total_volume {WHOLE}""",
        bars=[
            make_bars_from_open_close("A", (3, 4))
            + make_bars_from_open_close("B", (10, 9))
            + make_bars_from_closes("E", 1),
            [
                make_bar("C", day(0), 0, 1, volume=None),
                make_bar("D", day(0), None, None, volume=None),
            ],
        ],
        companies=[*[(ticker, "Mills", 1) for ticker in "ABC"], ("D", "mills", 1)],
        rows=[
            ("Mills", day(0), 3, 21.66665, 11.66665, 200),
            ("mills", day(0), 1, None, None, None),
            ("N/A", day(0), 1, 0, 0, 100),
        ],
    ),
    "market_breadth": example(
        """trade_date date, company_count bigint, advancing bigint, declining bigint,
        at_high bigint, at_low bigint, above_sma_200 bigint""",
        bars=[
            make_bars_from_open_close("A", (1, 2), (2, 3), (3, 1)),
            make_bars_from_open_close("B", (5, 5), (5, None), first=1),
        ],
        rows=[
            (day(0), 1, 1, 0, 1, 1, 0),
            (day(1), 2, 1, 0, 2, 1, 1),
            (day(2), 2, 0, 1, 0, 1, 0),
        ],
    ),
    "cap_weighted_index": example(
        "trade_date date, member_count bigint, day_factor double, index_level double",
        bars=[
            make_bars_from_closes("A", 10, 20, 0, 10),
            make_bars_from_closes("B", 40, None, 20, first=1),
            make_bars_from_closes("Z", 1, 9, 9),
        ],
        companies=[("A", None, 3), ("Z", None, 0)],
        rows=[(day(1), 1, 2, 200), (day(3), 2, 0.5, 100)],
    ),
    "daily_top_movers": example(
        f"trade_date date, side string, place int, ticker string, daily_pct_change {PERCENT}",
        bars=[
            *[make_bars_from_open_close(ticker, (10, 11)) for ticker in "aEDCB"],
            make_bars_from_open_close("F", (10, 12))
            + make_bars_from_open_close("G", (10, 5))
            + make_bars_from_closes("H", 1)
            + make_bars_from_open_close("I", (0, 1)),
        ],
        rows=[
            (day(0), "gainer", 1, "F", 20),
            *[
                (day(0), "gainer", rank, ticker, 10)
                for rank, ticker in enumerate("BCDE", 2)
            ],
            (day(0), "loser", 1, "G", -50),
        ],
    ),
    "top_companies_by_year": example(
        f"""trade_year int, place int, ticker string, industry string, trade_date date,
        market_cap {WHOLE}, previous_place int""",
        bars=[
            *[make_bars_from_closes(f"T{i:02d}", 1, first=-1) for i in range(1, 21)],
            make_bars_from_closes("T21", 0.3, 2.5, math.nan, first=-1)
            + make_bars_from_closes("T06", 2),
        ],
        companies=[("T21", "Mills", 3)],
        rows=[
            *[
                (2023, rank, f"T{rank:02d}", "N/A", day(-1), 1, None)
                for rank in range(1, 21)
            ],
            (2024, 1, "T21", "Mills", day(0), 8, None),
            (2024, 2, "T06", "N/A", day(0), 2, 6),
        ],
    ),
    "top_companies_backtest": example(
        """trade_year int, member_count bigint, idle_count bigint, year_factor double,
        portfolio_value double, hindsight_value double, yardstick_value double""",
        bars=[
            make_bars_from_closes("GONE", 1, first=-1)
            + make_bars_from_closes("GONE", 1, first=-1000),
            make_bars_from_open_close("A", (1, 1), (1, 2), first=-1)
            + make_bars_from_open_close("A", (4, 2), first=400),
            make_bars_from_open_close("LATE", (1, 4), first=400),
        ],
        rows=[(2024, 2, 1, 1.5, 30, 30, 22), (2025, 1, 0, 0.5, 15, 67.5, 24.2)],
    ),
    "band_parameter_sweep": example(
        """ticker string, window_size int, band_width decimal(38,1), tested bigint,
        above_count bigint, below_count bigint""",
        bars=[
            make_bars_from_closes("A", *[10] * 4, 20),
            make_bars_from_closes("B", 1000, *[10] * 9, 5),
            make_bars_from_closes("C", 5, None),
        ],
        rows=[
            row
            for window_size in (10, 20, 50)
            for band_width in (1.5, 2.0, 2.5)
            for row in (
                ("A", window_size, band_width, 4, int(band_width == 1.5), 0),
                ("B", window_size, band_width, 10, 0, int(window_size == 10)),
                ("C", window_size, band_width, 0, 0, 0),
            )
        ],
    ),
    "sma_crossovers": example(
        f"""company string, trade_date date, direction string, close_price {MONEY}, sma_50 {MONEY},
        sma_200 {MONEY}""",
        bars=[make_bars_from_closes("A", *CROSSOVER_CLOSE_PRICES)],
        rows=[
            ("A", day(52), "down", 50, 99, 99.06),
            ("A", day(53), "up", 200, 101, 100.93),
        ],
    ),
    "crossover_backtest": example(
        """company string, bar_count bigint, bars_invested bigint, purchases bigint,
        strategy_multiple double, holding_multiple double""",
        bars=[make_bars_from_closes("A", *CROSSOVER_CLOSE_PRICES, None, 0)],
        rows=[("A", 54, 1, 1, 1 / 3, 2)],
    ),
    "latest_snapshot": example(
        f"""company string, trade_date date, industry string, close_price {MONEY},
        market_cap {WHOLE}, high_52w {MONEY}, low_52w {MONEY}, sma_50 {MONEY}, sma_200 {MONEY},
        range_pct {PERCENT}, size_rank int""",
        bars=[
            make_bars_from_closes("A", 1, 4, 2, None),
            make_bars_from_closes("B", 5),
            make_bars_from_closes("C", 7),
            make_bars_from_closes("D", None),
        ],
        companies=[("A", "Mills", 10), ("B", "Mills", 4)],
        rows=[
            ("A", day(2), "Mills", 2, 20, 4, 1, 2.33, 2.33, 33.3333, 1),
            ("B", day(0), "Mills", 5, 20, 5, 5, 5, 5, None, 2),
            ("C", day(0), None, 7, 7, 7, 7, 7, 7, None, 1),
        ],
    ),
    "monthly_bars": example(
        f"""ticker string, month_start date, bar_count bigint, open_price {MONEY},
        high_price {MONEY}, low_price {MONEY}, close_price {MONEY}, volume {WHOLE},
        pct_change {PERCENT}""",
        bars=[
            make_bars_from_open_close("A", (None, 2), (3, 4), (9, None), first=28),
            [make_bar("A", day(31), None, None, volume=None)],
        ],
        rows=[
            ("A", day(0), 3, 3, 9, 2, 4, 300, 33.3333),
            ("A", day(31), 1, *[None] * 6),
        ],
    ),
    "max_drawdown": example(
        f"""ticker string, drawdown_pct {PERCENT}, peak_date date, peak_close {MONEY},
        trough_date date, trough_close {MONEY}, recovery_date date""",
        bars=[
            make_bars_from_closes("A", 10, 10, 5, 0, 10, 5),
            make_bars_from_closes("B", 1, 2),
            make_bars_from_closes("C", 3, 2),
        ],
        rows=[
            ("A", 50, day(0), 10, day(2), 5, day(4)),
            ("B", 0, day(0), 1, day(0), 1, None),
            ("C", 33.3333, day(0), 3, day(1), 2, None),
        ],
    ),
    "price_trend_fit": example(
        """ticker string, bar_count bigint, annual_factor double, fitted_start double,
        fitted_end double""",
        bars=[
            *[make_bars_from_closes("A", 2**i, first=1461 * i) for i in range(30)],
            make_bars_from_closes("FLAT", 0, *[5] * 30)
            + make_bars_from_closes("FEW", None, *[5] * 29),
        ],
        rows=[("A", 30, 2**0.25, 1, 2**29), ("FLAT", 30, 1, 5, 5)],
    ),
    "market_beta": example(
        "ticker string, day_count bigint, beta double, correlation double",
        bars=[
            make_bars_from_open_close("A", *[(100, 103), (100, 97)] * 15)
            + make_bars_from_closes("STILL", *[1] * 30),
            make_bars_from_closes("FEW", 0, *[1] * 29, first=100)
            + make_bars_from_open_close("ALONE", *[(100, 101)] * 30, first=200),
        ],
        rows=[("A", 30, 2, 1), ("STILL", 30, 0, None), ("ALONE", 30, None, None)],
    ),
    "bar_consistency_audit": example(
        "ticker string, trade_date date, fault string",
        bars=[
            make_bars_from_open_close("A", (None, 1), (0, 1)),
            [make_bar("B", day(0), 2, 2, high_price=1, low_price=3)],
            [make_bar("C", day(0), 2, 2, adj_close=-1, volume=None)],
            [make_bar("SOUND", day(0), 1, 2, adj_close=-0.004, volume=0)],
        ],
        rows=[
            ("A", day(0), "missing_price"),
            ("A", day(1), "non_positive_price"),
            ("B", day(0), "high_below_low"),
            ("B", day(0), "outside_range"),
            ("C", day(0), "negative_adj_close"),
            ("C", day(0), "bad_volume"),
        ],
    ),
    "trading_gaps": example(
        "ticker string, last_date_before date, first_date_after date, missed_days bigint",
        bars=[
            [make_bar("A", day(offset), 1, 1) for offset in (0, 0, 5, 6)],
            [
                make_bar("B", trade_date, None, None)
                for trade_date in (day(1), day(3), day(9), None)
            ],
        ],
        rows=[("A", day(0), day(5), 2), ("B", day(3), day(9), 2)],
    ),
    "restatement_audit": example(
        f"""ticker string, trade_date date, version_count bigint, close_changes bigint,
        adj_close_changes bigint, volume_changes bigint, first_close {MONEY},
        latest_close {MONEY}""",
        bars=[
            [
                make_bar("A", day(0), 1, close, n, adj_close=1)
                for n, close in enumerate([1, 2, 1])
            ]
            * 2,
            [
                make_bar("B", day(0), 1, None),
                make_bar("B", day(0), 1, math.nan, hours_later=1, volume=5),
            ],
            [
                make_bar("NOISE", day(0), 1, 1.001),
                make_bar("NOISE", day(0), 2, 1.002, hours_later=1),
            ],
        ],
        rows=[("A", day(0), 3, 2, 0, 0, 1, 1), ("B", day(0), 2, 0, 0, 1, None, None)],
    ),
    "adjustment_events": example(
        "ticker string, trade_date date, previous_date date, factor double, previous_factor double",
        bars=[
            [make_bar("A", day(offset), 1, 100, adj_close=adj_close)]
            for offset, adj_close in enumerate([50, 50.2, -1, 100, 99])
        ],
        rows=[("A", day(3), day(1), 1, 0.502), ("A", day(4), day(3), 0.99, 1)],
    ),
    "required_columns_check": example(
        """file_name string, status string, column_count int, missing_columns array<string>,
        extra_columns array<string>""",
        price_files=make_raw_files(
            A=f"\ufeff\r\n{HEADER}\r\n",
            B=f'{HEADER},"x,y",x,x',
            C=HEADER.replace("Open,High", "open, High"),
            D="\n\n",
        ),
        rows=[
            ("A_data.csv", "ok", 8, [], []),
            ("B_data.csv", "different_layout", 11, [], ["x,y", "x", "x"]),
            ("C_data.csv", "missing_columns", 8, ["Open", "High"], ["open", " High"]),
            ("D_data.csv", "empty", 0, HEADER.split(","), []),
        ],
    ),
    "stale_file_report": example(
        """ticker string, status string, file_last_date date, stored_last_date date,
        bars_behind bigint, changed_closes bigint""",
        bars=[make_bars_from_closes(ticker, 1, 2) for ticker in "ABCD"],
        universe=[(ticker,) for ticker in "ABCDE"],
        price_files=make_raw_files(
            A="Date,Close\n2024-01-02,2.004\n2024-01-03,9",
            B="Date,Close\n2024-01-01,\n2024-01-02,two",
            C="Date,Close\n2024-01-02,3\n2024-01-02,3",
            E="",
        ),
        rows=[
            ("A", "current", day(2), day(1), 0, 0),
            ("B", "stale", day(0), day(1), 1, 1),
            ("C", "differs", day(1), day(1), 0, 2),
            ("D", "no_file", None, day(1), 2, 0),
            ("E", "current", None, None, 0, 0),
        ],
    ),
    "total_return_report": example(
        f"""company string, first_date date, last_date date, price_growth {MONEY},
        total_growth {MONEY}""",
        bars=[
            [
                make_bar("A", day(0), 1, 1, adj_close=-1),
                make_bar("A", day(1), 1, 10, adj_close=3),
            ],
            make_bars_from_closes("A", 15, None, first=2),
        ],
        rows=[("A", day(1), day(2), 50, 400)],
    ),
    "holding_period_odds": example(
        """term_years int, purchase_count bigint, lost_money bigint, beat_yardstick bigint,
        typical_annual_factor double""",
        bars=[
            make_bars_from_closes("LEVEL", 100)
            + make_bars_from_closes("LEVEL", 110, first=365),
            make_bars_from_closes("DOUBLED", 100)
            + make_bars_from_closes("DOUBLED", 200, first=365),
            make_bars_from_closes("DELISTED", 100, 50, None),
        ],
        rows=[(1, 3, 1, 1, 1.1 ** (1 / 3))],
    ),
    "savings_plan_value": example(
        "ticker string, instalments bigint, plan_value double, lump_sum_value double",
        bars=[
            make_bars_from_open_close("A", (0, 1), (2, 2), (5, 5), (4, 8), first=28)
            + make_bars_from_closes("A", None, first=60),
            make_bars_from_open_close("UNBUYABLE", (0, 1)),
        ],
        rows=[("A", 2, 6, 8)],
    ),
    "company_metadata_history": example(
        """ticker string, response_id bigint, industry string, outstanding_shares bigint,
        valid_from timestamp_ntz, valid_until timestamp_ntz""",
        info_responses=[
            *[(1, "A", FETCHED_AT, '{"industry": "Mills"}')] * 2,
            (2, "A", FETCHED_AT + timedelta(1), "try later"),
            (3, "A", FETCHED_AT + timedelta(2), '{"industry": "Mills"}'),
            (4, "A", FETCHED_AT + timedelta(2), '{"sharesOutstanding": 5}'),
        ],
        rows=[
            ("A", 1, "Mills", 1, FETCHED_AT, FETCHED_AT + timedelta(2)),
            ("A", 4, "N/A", 5, FETCHED_AT + timedelta(2), None),
        ],
    ),
}


def as_doubles(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(float(v) if type(v) in (int, Decimal) else v for v in row) for row in rows
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> tuple[list, list]:
        result_df = JOBS[name](
            spark, write_market(root / name, **EXAMPLES[name].tables)
        )
        return result_df.dtypes, collect_rows(result_df)

    return run_in_parallel(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_schema_and_rows(results, name):
    dtypes, rows = results[name].result()

    expected = EXAMPLES[name]
    assert dtypes == [
        (f.name, f.dataType.simpleString()) for f in fields_of(expected.columns)
    ]
    assert_same_rows(as_doubles(rows), as_doubles(expected.rows))
