"""End-to-end test of the full refresh on five bars with hand-computed expected results."""

import shutil
from datetime import date

import pytest

from candlemill.period import Period
from candlemill.plans.refresh import full_refresh
from tests.comparing import collect_rows
from tests.markets import FETCHED_AT, add_rows, make_bar, write_market

THURSDAY = date(2023, 12, 28)
FRIDAY = date(2023, 12, 29)
TUESDAY = date(2024, 1, 2)

MARKET = {
    "universe": [("AAA.BO",), ("BBB.BO",), ("CCC.BO",), ("BAD.BO",)],
    "companies": [("AAA.BO", "Banks", 1000)],
    "bar_updates": [(1, *make_bar("AAA.BO", date(2025, 1, 10), 50.0, 50.0))],
    "price_bars": [
        ("AAA.BO", THURSDAY, 10.0, 12.0, 9.0, 11.0, -1.0, 100, FETCHED_AT),
        ("AAA.BO", FRIDAY, 11.0, 13.0, 10.0, 12.1, 12.0, 200, FETCHED_AT),
        ("AAA.BO", TUESDAY, 15.0, 15.0, 12.0, 13.2, None, 300, FETCHED_AT),
        ("BBB.BO", FRIDAY, 3.0, 4.5, 2.5, 4.0, 0.0, 10, FETCHED_AT),
        ("BBB.BO", TUESDAY, 0.0, 5.0, 0.0, 5.0, 5.0, 0, FETCHED_AT),
        make_bar("AAA.BO", THURSDAY, 99.0, 99.0, hours_later=-1),
        make_bar("BAD.BO", None, 1.0, 1.0),
        make_bar("BAD.BO", FRIDAY, 1.0, 1.0),
    ],
}


def test_recomputes_stages_when_input_or_settings_change(spark, tmp_path):
    data_dir = write_market(tmp_path / "input", **MARKET)
    output_dir = str(tmp_path / "output")

    def refresh_and_count(**settings) -> tuple[int, int]:
        stages = full_refresh(spark, data_dir, output_dir, **settings)
        counts = dict(collect_rows(stages.select("stage", "row_count")))
        return counts["silver_table"], counts["market_daily_avg_year"]

    assert refresh_and_count(period=Period(FRIDAY), year=2023) == (4, 1)
    assert refresh_and_count(period=Period(FRIDAY), year=1999) == (4, 0)
    add_rows(data_dir, "price_bars", [make_bar("BBB.BO", None, 1.0, 1.0)])
    assert refresh_and_count(period=Period(FRIDAY), year=1999) == (2, 0)
