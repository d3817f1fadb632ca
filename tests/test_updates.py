"""Incremental updates produce the same tables regardless of batching, replays or interruptions."""

import pytest

from candlemill.catalog import JOBS
from candlemill.plain_sql import get_job_sql
from candlemill.plans import updates
from candlemill.sources.progress import InputChangedError
from tests.comparing import assert_matches_sql, collect_rows
from tests.faults import stopped_before_finishing
from tests.markets import add_rows, make_dirty_market, make_bar, day, write_market
from tests.parallel import run_in_parallel

# Maps each job to its source table and the last directory written by its first run.
FIRST_RUN_PATHS = {
    "bars_upsert": ("bar_updates", "bars/00000001-change"),
    "silver_incremental_refresh": ("bar_updates", "silver/00000001-change"),
    "market_daily_avg_refresh": ("bar_updates", "market_averages/00000001-change"),
    "company_metadata_upsert": ("info_responses", "companies/00000001-change"),
}


def check_incremental_runs_and_recovery(spark, tmp_path, name: str) -> None:
    job = getattr(updates, name)
    source_table, interrupted_path = FIRST_RUN_PATHS[name]
    market = make_dirty_market()
    rows = market.pop(source_table)
    data_dir = write_market(tmp_path / "input", **market)
    output_dir = str(tmp_path / "output")

    add_rows(data_dir, source_table, rows[0::3])
    with stopped_before_finishing(tmp_path / "output" / name / interrupted_path):
        job(spark, data_dir, output_dir)
    for batch in (rows[1::3], rows[2::3]):
        add_rows(data_dir, source_table, batch)
        assert_matches_sql(job(spark, data_dir, output_dir), data_dir, get_job_sql(job))

    quarantine_df = spark.read.parquet(f"{output_dir}/{name}/quarantine")
    assert quarantine_df.count() == quarantine_df.distinct().count() > 0


@pytest.fixture(scope="module")
def portion_checks(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("updates")
    return run_in_parallel(
        request,
        lambda name: check_incremental_runs_and_recovery(spark, root / name, name),
    )


@pytest.mark.parametrize("name", FIRST_RUN_PATHS)
def test_incremental_runs_match_full_rebuild_after_interruption(portion_checks, name):
    portion_checks[name].result()


def check_rejects_changed_input(spark, tmp_path, name: str) -> None:
    data_dir = write_market(tmp_path / "input")
    output_dir = str(tmp_path / "output")
    JOBS[name](spark, data_dir, output_dir)
    add_rows(data_dir, "price_bars", [make_bar("A", day(1), 1.0, 2.0)])
    add_rows(data_dir, "companies", [("A", "Mills", 1)])

    with pytest.raises(InputChangedError, match="new output folder"):
        JOBS[name](spark, data_dir, output_dir)


@pytest.fixture(scope="module")
def refusal_checks(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("refusals")
    return run_in_parallel(
        request, lambda name: check_rejects_changed_input(spark, root / name, name)
    )


@pytest.mark.parametrize(
    "name", [*FIRST_RUN_PATHS, "stream_present_value", "stream_band_alerts"]
)
def test_rejects_changed_base_tables(refusal_checks, name):
    refusal_checks[name].result()


def test_rerunning_upsert_writes_no_rows(spark, awkward_dir, tmp_path):
    job = updates.bars_upsert
    job(spark, awkward_dir, str(tmp_path))

    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), awkward_dir, get_job_sql(job)
    )
    assert spark.read.parquet(f"{tmp_path}/bars_upsert/bars/00000002-change").isEmpty()


def test_correction_rewrites_only_rows_with_affected_window_frames(spark, tmp_path):
    history = [
        make_bar(t, day(n), 10.0, 10.0 + n % 17)
        for t in ("A", "B")
        for n in range(1300)
    ]
    corrections = [
        (n, *make_bar("A", day(n), 10.0, 500.0, hours_later=1)) for n in (300, 1000)
    ]
    data_dir = write_market(
        tmp_path / "input",
        universe=[("A",), ("B",)],
        price_bars=history,
        bar_updates=corrections,
    )
    job = updates.silver_incremental_refresh

    assert_matches_sql(job(spark, data_dir, str(tmp_path)), data_dir, get_job_sql(job))

    changes_df = spark.read.parquet(f"{tmp_path}/{job.__name__}/silver/00000001-change")
    assert sorted(collect_rows(changes_df.select("company", "trade_date"))) == [
        ("A", day(start + n)) for start in (300, 1000) for n in range(252)
    ]


def test_window_lookback_spans_multi_year_trading_halt(spark, tmp_path):
    history = [
        make_bar("A", day(n), 10.0, 10.0 + n % 17)
        for n in (*range(-3000, -2700), *range(100))
    ]
    bar_updates = [(1, *make_bar("A", day(100), 10.0, 11.0))]
    data_dir = write_market(
        tmp_path, universe=[("A",)], price_bars=history, bar_updates=bar_updates
    )
    job = updates.silver_incremental_refresh

    assert_matches_sql(job(spark, data_dir), data_dir, get_job_sql(job))
