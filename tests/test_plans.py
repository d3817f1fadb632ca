"""Test physical plan properties that matter only on large tables."""

import inspect
import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from candlemill.catalog import JOBS
from candlemill.datasets import Datasets
from candlemill.incremental import views
from candlemill.incremental.bar_store import BarStore, IncrementalView
from tests.comparing import collect_rows
from tests.jobs import TABLE_JOBS
from tests.markets import make_bar, day, write_market
from tests.parallel import run_in_parallel

READ_ONLY_JOBS = [
    name
    for name, job in TABLE_JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
    and not job.__module__.endswith(("learning", "steps"))
]
WIDE_JOBS = ["bronze_cast", "year_filter", "numeric_min_max"]

# Jobs allowed a broadcast or global window because the table is bounded: its row count is checked
# first, or it has one row per date or per shuffle partition.
BOUNDED_BROADCASTS = {
    "bollinger_bands_pooled",
    "bronze_preview",
    "company_metadata_history",
    "latest_snapshot",
    "market_beta",
    "negative_rows",
    "top_companies_backtest",
    "trading_gaps",
    "trimmed_market_avg",
    "yearly_growth",
}
BOUNDED_GLOBAL_WINDOWS = {
    "bollinger_bands_pooled",
    "cap_weighted_index",
    "company_metadata_history",
    "latest_snapshot",
    "portfolio_value_history",
    "top_companies_backtest",
    "trading_gaps",
    "yearly_growth",
}
NUMPY_JOBS = {"approx_similar_companies", "industry_peers"}


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast and AQE disabled to simulate large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def results(request, large, awkward_dir):
    return run_in_parallel(request, lambda name: JOBS[name](large, awkward_dir))


@pytest.mark.parametrize("name", READ_ONLY_JOBS + WIDE_JOBS)
def test_plan_has_no_scalability_bottlenecks(results, explain, name):
    result = results[name].result()
    plan = explain(result)

    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert name in NUMPY_JOBS or not re.search("Python|Pandas", plan)
    assert name in BOUNDED_BROADCASTS or "BroadcastExchange" not in plan
    assert name in BOUNDED_GLOBAL_WINDOWS or not re.search(
        r"Sort .*\n.*SinglePartition", plan
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(result, "codegen"))
    assert (
        max(map(int, method_sizes)) < 8000
    ), "the JVM would interpret this code, not compile it"


@pytest.mark.parametrize(
    "name", ["year_filter", "company_band_series", "band_breakouts", "max_drawdown"]
)
def test_joins_and_windows_share_one_shuffle_by_ticker(
    large, awkward_dir, explain, name
):
    above_scan = explain(JOBS[name](large, awkward_dir)).split("FileScan")[0]

    shuffle_keys = re.findall(
        r"Exchange \w+\((.*), \d+\)", re.sub(r"#\d+", "", above_scan)
    )

    assert shuffle_keys == ["ticker", "ticker, trade_date"]


def test_growth_is_partially_aggregated_by_ticker_before_single_shuffle(
    large, awkward_dir, explain
):
    above_scan = explain(JOBS["investment_report"](large, awkward_dir)).split(
        "FileScan"
    )[0]

    _, below_shuffle = above_scan.split("Exchange")

    assert re.search(
        r"Aggregate\(keys?=\[ticker#\d+\], functions=\[partial_", below_shuffle
    )


def test_year_filter_is_pushed_down_and_columns_are_pruned(large, awkward_dir, explain):
    plan = explain(JOBS["market_daily_avg_year"](large, awkward_dir, year=2021))

    scan = plan.split("FileScan")[1].splitlines()[0]

    assert "GreaterThanOrEqual(trade_date,2021-01-01)" in scan
    assert "LessThan(trade_date,2022-01-01)" in scan
    assert not re.search("volume|adj_close", scan)


def test_top_n_limit_is_applied_before_shuffle(large, awkward_dir, explain):
    for name in ("daily_top_movers", "top_companies_by_year"):
        assert re.search(
            r"WindowGroupLimit .* Partial", explain(JOBS[name](large, awkward_dir))
        )


def test_refresh_filters_stored_bars_before_applying_changes(
    large, awkward_dir, explain, tmp_path
):
    data = Datasets(large, awkward_dir)
    store = BarStore(large, str(tmp_path))
    store.seed(data.downloads)
    store.merge(data.bar_updates)
    plans = []

    def revise_spy(changes):
        bars = changes.around_changes(10)
        plans.append(explain(bars))
        return bars

    store.refresh(
        IncrementalView(
            "probe", "ticker string", ["ticker"], revise_spy, covers_history=False
        )
    )

    above_snapshot_scan, _ = plans[0].split("00000000-full")
    assert re.findall("LeftAnti|LeftSemi", above_snapshot_scan)[-2:] == [
        "LeftAnti",
        "LeftSemi",
    ]


def find_file_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_company_filter_is_pushed_down_as_ticker_predicate(large, awkward_dir, explain):
    plan = explain(JOBS["company_band_series"](large, awkward_dir, company="007"))

    assert [
        "EqualTo(ticker,007.BO)" in scan for scan in find_file_scans(plan, "price_bars")
    ] == [True] * 2


def test_negative_rows_filters_tickers_before_shuffling_bars(
    large, awkward_dir, explain
):
    above_scan = explain(JOBS["negative_rows"](large, awkward_dir)).split("FileScan")[0]

    assert re.findall("Exchange|LeftSemi", above_scan)[-1] == "LeftSemi"


def test_restatement_audit_shuffles_versions_once_before_semi_join(
    large, awkward_dir, explain
):
    above_scan = explain(JOBS["restatement_audit"](large, awkward_dir)).split(
        "FileScan"
    )[0]

    assert above_scan.split("LeftSemi")[1].count("Exchange") == 1


def test_refresh_prunes_year_partitions_outside_lookback_window(
    large, explain, tmp_path
):
    history = [make_bar("OLD", day(n), 1, 2) for n in range(-800, 100)] + [
        make_bar("YOUNG", day(99), 1, 2)
    ]
    updates = [
        (n, *make_bar(ticker, day(100), 1, 2))
        for n, ticker in enumerate(["OLD", "YOUNG", "NEW"])
    ]
    data = Datasets(
        large, write_market(tmp_path, price_bars=history, bar_updates=updates)
    )
    store = BarStore(large, str(tmp_path))
    view = views.band_alerts()
    plans = []
    store.seed(data.downloads)
    store.merge(data.bar_updates)

    def revise_spy(changes):
        updated_df = view.revise(changes)
        plans.append(explain(updated_df))
        return updated_df

    store.refresh(replace(view, revise=revise_spy))

    (scan,) = find_file_scans(plans[0], "bars/00000000-full")
    assert re.search(r"PartitionFilters: \[[^\]]*trade_year#\d+ >= 2024", scan)
    assert re.search(r"PushedFilters: .*trade_date,2024-03-21.*In\(ticker_bucket", scan)


def test_stored_bars_are_rescanned_only_when_best_day_is_corrected(
    large, explain, tmp_path
):
    history = [make_bar("A", day(0), 10, 12), make_bar("A", day(1), 10, 15)]
    updates = [
        (1, *make_bar("A", day(2), 10, 11)),
        (2, *make_bar("A", day(1), 10, 10, hours_later=1)),
    ]
    data = Datasets(
        large, write_market(tmp_path, price_bars=history, bar_updates=updates)
    )
    store = BarStore(large, str(tmp_path))
    view = views.best_days()
    plans = []
    store.seed(data.downloads)
    store.refresh(view)

    def revise_spy(changes):
        updated_df = view.revise(changes)
        plans.append(explain(updated_df))
        return updated_df

    for update_id, expected_row in (
        (1, ("A", day(1), 50.0, 3)),
        (2, ("A", day(0), 20.0, 3)),
    ):
        store.merge(data.bar_updates.where(f"update_id = {update_id}"))
        store.refresh(replace(view, revise=revise_spy))
        assert collect_rows(store.read_view(view)) == [expected_row]

    assert ["bars/00000000-full" in plan for plan in plans] == [False, True]
