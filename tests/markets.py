"""Building small input tables. All tickers, prices and damaged texts are made up for the tests."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import PRICES

FETCHED_AT = datetime(2024, 12, 20, 12)
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume,Industry"

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_BAR_COLUMNS = {
    "ticker": _TEXT,
    "trade_date": pa.date32(),
    **dict.fromkeys(PRICES, pa.float64()),
    "volume": _LONG,
    "fetched_at": _TIME,
}
_COLUMNS = {
    "universe": {"ticker": _TEXT},
    "companies": {"ticker": _TEXT, "industry": _TEXT, "outstanding_shares": _LONG},
    "price_bars": _BAR_COLUMNS,
    "bar_updates": {"update_id": _LONG, **_BAR_COLUMNS},
    "price_files": {"file_name": _TEXT, "modified_at": _TIME, "csv_text": _TEXT},
    "staged_files": {"file_name": _TEXT, "modified_at": _TIME, "csv_text": _TEXT},
    "info_responses": {
        "response_id": _LONG,
        "ticker": _TEXT,
        "fetched_at": _TIME,
        "payload": _TEXT,
    },
    "holdings": {
        "holding_id": _LONG,
        "portfolio_id": _LONG,
        "ticker": _TEXT,
        "bought_on": pa.date32(),
        "principal": pa.decimal128(18, 2),
        "annual_rate": pa.float64(),
        "term_years": pa.int32(),
    },
}


def day(number: int) -> date:
    """Return the date ``number`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(number)


def make_bar(
    ticker: str | None,
    bar_date: date | None,
    open_price: float | None,
    close: float | None,
    hours_later: int = 0,
    **overrides: float | None,
) -> tuple:
    """Build a consistent raw bar fetched ``hours_later`` hours after ``FETCHED_AT``, then apply ``overrides``."""
    non_null_prices = [price for price in (open_price, close) if price is not None]
    high = max(non_null_prices, default=None)
    low = min(non_null_prices, default=None)
    fetched_at = FETCHED_AT + timedelta(hours=hours_later)
    defaults = (ticker, bar_date, open_price, high, low, close, close, 100, fetched_at)
    return tuple((dict(zip(_BAR_COLUMNS, defaults, strict=True)) | overrides).values())


def write_market(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each input table as a Parquet directory. Omitted tables are written empty."""
    for name in _COLUMNS:
        add_rows(folder, name, tables.get(name, []))
    return str(folder)


def add_rows(folder: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append rows to an input table as a new part file."""
    columns = _COLUMNS[table]
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), part_file)


def make_series(
    spark: SparkSession, column: str, **values_by_ticker: Iterable[float | None]
) -> DataFrame:
    """Build a DataFrame of bars on consecutive days with a single value column."""
    rows = [
        (ticker, day(offset), None if value is None else float(value))
        for ticker, values in values_by_ticker.items()
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, f"ticker string, trade_date date, {column} double"
    )


def make_dirty_market(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables of dirty data that satisfy only the key constraints."""
    rng = random.Random(seed)
    long_history = [
        "007.BO",
        "A&B.BO",
        "X.BO.BO",
        "Y.NS",
        "A/B=1%.BO",
        ".BO",
        "É 😀.BO",
        "Ｚ.BO",
    ]
    short_history = ["ONE.BO", "FLAT.BO", "VOID.BO", "EARLY.BO", "UNDATED.BO"]
    universe = [*long_history, *short_history, "NEW.BO", "NOTHING.BO"]
    industries = [
        '"Big", Oil ',
        '"Big", Oil ',
        "a\nb\r\nc\rd",
        " padded\\",
        "N/A",
        "",
        None,
    ]
    companies = [
        (
            ticker,
            industries[0 if index < 4 else index % 7],
            rng.choice([0, 7, 2**33, None]),
        )
        for index, ticker in enumerate([*long_history, *short_history[1:], "X"])
    ]

    market_returns = [rng.gauss(0, 0.03) for _ in range(400)]
    bars = [
        row
        for ticker in [*long_history, "X"]
        for row in _generate_history(rng, ticker, market_returns)
    ]
    bars += [
        make_bar("ONE.BO", day(3), 3.0, 5.0),
        make_bar("EARLY.BO", date(1999, 12, 31), 1.0, 2.0),
    ]
    bars += [make_bar("FLAT.BO", day(offset), 0.1, 0.1) for offset in range(70)]
    bars += [("VOID.BO", day(offset), *[None] * 6, FETCHED_AT) for offset in range(3)]
    bars += [
        make_bar("UNDATED.BO", day(1), 1.0, 2.0),
        make_bar("UNDATED.BO", None, 1.0, 2.0),
    ]
    bars += [
        make_bar("007.BO", date(2000, 1, 1), 2.675, 1.005),
        make_bar("Y.NS", date(2021, 5, 5), 9.0, 8.0),
    ]
    bars += rng.sample(bars, 100)
    rng.shuffle(bars)

    candidate_tickers = [*universe[:-1], "007.bo", " Y.NS", "X", None]
    return {
        "universe": [(ticker,) for ticker in universe],
        "companies": companies,
        "price_bars": bars,
        "bar_updates": _generate_updates(rng, candidate_tickers[2:]),
        "price_files": [
            (name, FETCHED_AT, text) for name, text in DELIVERED_FILES.items()
        ],
        "info_responses": _generate_responses(rng, candidate_tickers[3:-1]),
        "holdings": _generate_holdings(rng, candidate_tickers),
    }


def make_extreme_market() -> dict[str, list[tuple]]:
    """Extend the dirty market with two tickers that share values at the limits of their data types."""
    rng = random.Random(8)
    market = make_dirty_market()
    prices = [1.7e308, -1.7e308, 9e35, -9e35, 1e30, 1e18, 5e-324, 0.01, 0.01, 1.0]
    dates = [date(1600, 1, 1), *map(day, range(300)), date(9000, 12, 31)]
    history = [
        (trade_date, *rng.choices(prices, k=5), 2**63 - 1, FETCHED_AT)
        for trade_date in dates
    ]
    for base_id, ticker in enumerate(["HUGE.BO", "VAST.BO"], start=1000):
        bars = [(ticker, *row) for row in history]
        market["universe"].append((ticker,))
        market["companies"].append((ticker, "Limits", 2**63 - 1))
        market["price_bars"] += [*bars, make_bar(ticker, day(-1), 0.01, 0.01)]
        market["price_bars"].append(make_bar(ticker, day(340), 9e35, 9e35))
        market["bar_updates"] += [
            (base_id * 1000 + n, *row) for n, row in enumerate(bars[::9])
        ]
        principal = Decimal("9999999999999999.99")
        market["holdings"].append(
            (base_id, 0, ticker, day(-1), principal, 1e300, 2**31 - 1)
        )
    return market


DELIVERED_FILES = {
    "007_data.csv": f"\ufeff{HEADER}\r\n\r\n"
    '2024-03-01,1.005,2e1,+.5,-2.675,N/A,826.5,"""Big"", Oil "\r\n'
    '2024-03-01,1.005,2e1,+.5,-2.675,N/A,826.5,"""Big"", Oil "\r\n'
    f"{HEADER}\r\n"
    "2024-02-30,1,1,1,1,1,1,x\r\n"
    "2024-3-1,1,1,1,1,1,1,x\r\n"
    "2024-03-02, 1,1,1,1,1,1,x\r\n"
    '2024-03-03,"1,000.5",1,1,1,1,1,x\r\n'
    "2024-03-04,1e40,1,1,1,1,1,x\r\n"
    "2024-03-05,1,1,1,1,1,1,x,surplus\r\n"
    "2024-03-06,1,1",
    "A&B_data.csv": "\nClose,Extra,Date,Extra\n7,a,2024-12-31,b\nNaN,a,2024-06-01,b\n",
    "X_data.csv": "date,open\n2024-01-01,1\n",
    "Y.NS_data.csv": f"{HEADER}\n",
    "ONE_data.csv": f"{HEADER}\n2024-01-04,3,5,3,5.004,5,null,\n",
    "FLAT_data.csv": "",
    "VOID_data.csv": "\ufeff",
    "É 😀_data.csv": f"{HEADER},Dividends\n2024-05-05,1,2,3,4,5,6, kept ,0\n",
    "ONE_data.csv.bak": f"{HEADER}\n2020-01-01,1,1,1,1,1,1,x\n",
    "combined_data.csv": f"{HEADER},Company\n2020-01-01,1,1,1,1,1,1,x,ONE\n",
}


def _generate_history(
    rng: random.Random, ticker: str, market_returns: list[float]
) -> Iterable[tuple]:
    price = rng.uniform(1, 500)
    for offset in range(rng.randrange(-40, 60), 356):
        if rng.random() < 0.15:
            continue
        close = price * (1 + market_returns[offset] + rng.gauss(0, 0.012))
        for version in range(rng.choice([1, 1, 1, 2, 4])):
            values = _generate_bar_values(
                rng, price, close, fault_rate=0.002 if "." in ticker[:4] else 0.03
            )
            yield ticker, day(offset), *values, FETCHED_AT - timedelta(
                minutes=25 * version
            )
        price = close


def _generate_bar_values(
    rng: random.Random, open_price: float, close: float, fault_rate: float
) -> list:
    """Generate five prices and a volume. About 10% of the prices are half-cent rounding ties."""
    raw_prices = [
        open_price,
        max(open_price, close) * 1.01,
        min(open_price, close),
        close,
        close * 0.9,
    ]
    bad_values = [None, math.nan, math.inf, -math.inf, 0.0, -0.004, -3.5, close * 10]
    prices = [
        rng.choice(bad_values) if rng.random() < fault_rate else round(p, 3)
        for p in raw_prices
    ]
    return [*prices, rng.choice([None, -1, 0, 2**40] + [1000] * 20)]


def _generate_updates(rng: random.Random, tickers: list[str | None]) -> list[tuple]:
    dates = [
        None,
        date(1999, 6, 1),
        day(-300),
        day(20),
        day(200),
        *map(day, range(346, 370)),
    ]
    updates = [
        (
            update_id,
            rng.choice(tickers),
            rng.choice(dates),
            *_generate_bar_values(
                rng, rng.uniform(90, 110), rng.uniform(90, 110), fault_rate=0.05
            ),
            FETCHED_AT + timedelta(minutes=rng.choice([-600, 0, 0, 45, 3000])),
        )
        for update_id in range(500)
    ]
    # This timestamp falls in a daylight saving time gap in the test session's time zone.
    updates.append(
        (500, *make_bar("Y.NS", day(433), 1.0, 2.0)[:-1], datetime(2025, 3, 9, 2, 30))
    )
    updates += rng.sample(updates, 80)
    rng.shuffle(updates)
    return updates


def _generate_responses(rng: random.Random, tickers: list[str]) -> list[tuple]:
    payloads = [
        '{"industry": " Caf\\u00e9s", "sharesOutstanding": 8589934592}',
        '{"industry": 5, "sharesOutstanding": "5"}',
        '{"industry": "", "sharesOutstanding": 2.0}',
        '{"Industry": "x", "parent": {"industry": "y", "sharesOutstanding": 3}}',
        '{"sharesOutstanding": 0}',
        '{"industry": "cut',
        "{}",
        "[]",
        "try later",
        None,
    ]
    responses = [
        (
            response_id,
            rng.choice(tickers),
            FETCHED_AT + timedelta(rng.randrange(2)),
            rng.choice(payloads),
        )
        for response_id in range(40)
    ]
    return responses + responses[:5]


def _generate_holdings(rng: random.Random, tickers: list[str | None]) -> list[tuple]:
    return [
        (
            holding_id,
            rng.choice([0, rng.randrange(40)]),
            rng.choice(tickers),
            rng.choice([None, date(1990, 1, 1), *map(day, range(-50, 400, 23))]),
            rng.choice(
                [
                    None,
                    Decimal(0),
                    Decimal("-5.55"),
                    Decimal("20.00"),
                    Decimal("1234.56"),
                ]
            ),
            rng.choice([None, -1.0, -0.02, 0.0, 0.05, 0.1, math.nan, math.inf]),
            rng.choice([None, -1, 0, 1, 24]),
        )
        for holding_id in range(300)
    ]
