"""A stream's final table does not depend on batching, arrival order or restarts."""

import pytest

from candlemill.catalog import JOBS
from candlemill.plain_sql import get_job_sql
from candlemill.streaming import bars, feed
from candlemill.streaming.runner import TriggerConfig
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import stopped_before_finishing
from tests.markets import add_rows, make_dirty_market, make_bar, day, write_market
from tests.parallel import run_in_parallel

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Maps each stream to the last directory written by its second micro-batch.
SECOND_BATCH_PATHS = {
    "stream_bar_ingest": "updates/batch=1",
    "stream_feed_health": "hourly_counts/00000001-change",
    "stream_bars_upsert": "bars/00000002-change",
    "stream_market_daily_avg": "market_averages/00000002-change",
    "stream_best_day": "best_days/00000002-change",
    "stream_rolling_indicators": "indicators/00000002-change",
    "stream_band_alerts": "alerts/00000002-change",
    "stream_present_value": "present_values/00000002-change",
}


def check_replay_after_interruption(spark, tmp_path, name: str) -> None:
    job = JOBS[name]
    market = make_dirty_market()
    updates = market.pop("bar_updates")
    data_dir = write_market(tmp_path / "input", bar_updates=updates[0::3], **market)
    add_rows(data_dir, "bar_updates", updates[1::3])
    output_dir = tmp_path / "output"

    with stopped_before_finishing(output_dir / name / SECOND_BATCH_PATHS[name]):
        job(spark, data_dir, str(output_dir), ONE_FILE_PER_BATCH)
    job(spark, data_dir, str(output_dir), ONE_FILE_PER_BATCH)

    # Delete the checkpoint commit file to force a replay of a fully written micro-batch.
    for commit_file in (output_dir / name / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    add_rows(data_dir, "bar_updates", updates[2::3])
    result_df = job(spark, data_dir, str(output_dir), ONE_FILE_PER_BATCH)

    assert_matches_sql(result_df, data_dir, get_job_sql(job))
    if (quarantine_dir := output_dir / name / "quarantine").exists():
        rejected_ids = collect_rows(
            spark.read.parquet(str(quarantine_dir)).select("update_id")
        )
        null_key_ids = {
            (update_id,)
            for update_id, ticker, trade_date, *_ in updates
            if None in (ticker, trade_date)
        }
        assert len(set(rejected_ids)) == len(rejected_ids)
        assert set(rejected_ids) >= null_key_ids


@pytest.fixture(scope="module")
def replay_checks(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    return run_in_parallel(
        request, lambda name: check_replay_after_interruption(spark, root / name, name)
    )


@pytest.mark.parametrize("name", SECOND_BATCH_PATHS)
def test_out_of_order_batches_match_sql_after_restart_and_replay(replay_checks, name):
    replay_checks[name].result()


def test_correction_retracts_alert(spark, tmp_path):
    history = [make_bar("A", day(n), 10.0, 10.0 + n % 2) for n in range(20)]
    spike = (1, *make_bar("A", day(20), 10.0, 50.0))
    data_dir = write_market(tmp_path / "input", price_bars=history, bar_updates=[spike])

    def run_alert_stream() -> list[tuple]:
        alerts_df = bars.stream_band_alerts(spark, data_dir, str(tmp_path / "output"))
        return collect_rows(alerts_df.select("trade_date", "side"))

    assert run_alert_stream() == [(day(20), "above")]
    add_rows(
        data_dir,
        "bar_updates",
        [(2, *make_bar("A", day(19), 10.0, 99.0, hours_later=1))],
    )
    assert run_alert_stream() == [(day(19), "above")]


def test_rejected_updates_are_quarantined_with_reason(spark, tmp_path):
    keys = [("A", day(1)), (None, day(1)), ("A", None), ("a", day(1))]
    updates = [
        (update_id, *make_bar(*key, 1.0, 2.0)) for update_id, key in enumerate(keys)
    ]
    data_dir = write_market(tmp_path / "input", universe=[("A",)], bar_updates=updates)

    ingested_df = feed.stream_bar_ingest(spark, data_dir, str(tmp_path))

    quarantine_df = spark.read.parquet(f"{tmp_path}/stream_bar_ingest/quarantine")
    assert collect_rows(ingested_df.select("update_id")) == [(0,)]
    reasons = collect_rows(quarantine_df.select("update_id", "reason"))
    assert_same_rows(reasons, [(1, "no_ticker"), (2, "no_date"), (3, "unlisted")])
