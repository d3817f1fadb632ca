"""Work and storage keep in step with the input. Tickers and prices are made up for the tests."""

import gzip
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.datasets import Datasets
from candlemill.functions import series
from candlemill.incremental import views
from candlemill.incremental.bar_store import BarStore
from candlemill.operators import day_sets
from candlemill.plans import layers, refresh, signals, steps, updates
from candlemill.session import LISTING_PARALLELISM_KEY
from candlemill.sources import csv_files, delivery_folder, folders
from candlemill.sources.keyed_table import KeyedTable
from candlemill.streaming import bars, files
from candlemill.streaming.runner import TriggerConfig
from tests.comparing import assert_same_rows, collect_rows
from tests.faults import part_files
from tests.markets import make_bar, day, write_market

TICKERS = [f"T{number}" for number in range(64)]
DAYS = 20


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast and AQE disabled and only one shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    return write_market(
        tmp_path_factory.mktemp("market"),
        universe=[(ticker,) for ticker in TICKERS],
        price_bars=[
            make_bar(t, day(n), 10.0, 10.0 + n % 3)
            for t in TICKERS
            for n in range(DAYS)
        ],
        bar_updates=[
            (n, *make_bar(t, day(DAYS), 10.0, 50.0)) for n, t in enumerate(TICKERS[1:])
        ],
    )


@pytest.fixture
def steps_above(capsys):
    def get_scan_ancestors(df: DataFrame, path: str) -> list[str]:
        """Return the physical plan operators above the first scan of `path`."""
        df.explain()
        lines = capsys.readouterr().out.split(path)[0].splitlines()[1:]
        *preceding, node = [re.search("[A-Z][A-Za-z]+", line) for line in lines]
        ancestors = []
        for match in reversed(preceding):
            if match.string.find("- ", 0, match.start()) < node.string.find(
                "- ", 0, node.start()
            ):
                ancestors.append((node := match)[0])
        return ancestors

    return get_scan_ancestors


def assert_partitions_balanced(df: DataFrame, key_fn=F.spark_partition_id) -> None:
    sizes = [
        row["count"]
        for row in df.select(key_fn().alias("p")).groupBy("p").count().collect()
    ]
    assert max(sizes) < 0.75 * sum(sizes)


def test_rows_per_task_stay_bounded_as_input_grows(spark):
    for row_count in (0, 10**6, 10**8, 10**10):
        assert (
            row_count / series.get_num_partitions(spark, row_count)
            <= series.ROWS_PER_TASK
        )


def test_histories_match_latest_downloads_with_skewed_tickers(spark, tmp_path):
    fetches = [(0, 1.0), (2, None), (2, None), (1, 3.0)]
    regular = [
        make_bar(t, day(1), 1.0, close, hours)
        for t in TICKERS
        for hours, close in fetches
    ]
    skewed = [
        make_bar("HEAVY", day(n % 3), 1.0, float(n), hours_later=n) for n in range(300)
    ]
    data = Datasets(spark, write_market(tmp_path, price_bars=regular + skewed))

    assert_same_rows(collect_rows(data.histories), collect_rows(data.downloads))


def test_bronze_cast_is_not_limited_by_session_shuffle_partitions(large, market):
    assert_partitions_balanced(steps.bronze_cast(large, market))


def test_ema_partition_count_scales_with_row_count(large, market, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", DAYS)

    averages = signals.exponential_moving_averages(large, market)

    assert averages.rdd.getNumPartitions() >= len(TICKERS)


def test_tickers_of_same_company_are_written_to_one_file(large, tmp_path):
    tickers = [f"{name}{suffix}" for name in TICKERS[:8] for suffix in ("", ".BO")]
    history = [make_bar(ticker, day(n), 1.0, 2.0) for n, ticker in enumerate(tickers)]
    data_dir = write_market(
        tmp_path, universe=[(t,) for t in tickers], price_bars=history
    )

    written_df = steps.company_csv_write(large, data_dir, str(tmp_path))

    assert collect_rows(written_df.select("row_count")) == [(2,)] * 8
    assert len(list(tmp_path.glob("company_files/*/*"))) == 8


def test_reads_and_validates_only_staged_company_files(spark, market, tmp_path):
    steps.company_csv_write(spark, market, str(tmp_path))
    (tmp_path / "company_files" / "stray=1").mkdir()
    (tmp_path / "company_files" / "stray=1" / "part-0.csv").write_text(
        "made up for the test"
    )

    assert (
        steps.company_csv_read(spark, market, str(tmp_path)).count()
        == len(TICKERS) * DAYS
    )

    (file,) = part_files(tmp_path / "company_files" / "company=T0")
    valid_csv = file.read_text()
    # Deliberately corrupt the header, then the dates.
    for old, new, error_pattern in [
        ("Open,High", "High,Open", "header"),
        ("-01-", "-13-", "date"),
    ]:
        file.write_text(valid_csv.replace(old, new))
        with pytest.raises(Exception, match=error_pattern):
            steps.company_csv_read(spark, market, str(tmp_path)).collect()


@pytest.fixture
def batches_read(spark, tmp_path):
    def read_batches(file_contents: list[str]) -> list[pa.RecordBatch]:
        """Write CSV files keyed by index and return the Arrow batches one task reads from them."""
        keys = [str(index) for index in range(len(file_contents))]
        for key, text in zip(keys, file_contents, strict=True):
            (tmp_path / f"k={key}").mkdir()
            (tmp_path / f"k={key}" / "part-0.csv").write_bytes(text.encode())
        keys_df = spark.range(0).selectExpr("string(id) AS k")
        keys_df.mapInArrow = lambda func, _: list(func([pa.record_batch({"k": keys})]))
        return csv_files.read_by_key(
            keys_df, str(tmp_path), StructType.fromDDL("n int, t string")
        )

    return read_batches


def test_small_files_are_parsed_together_in_blocks_of_bounded_size(
    batches_read, monkeypatch
):
    text = "n,t\n1,a\n2,b\n"
    monkeypatch.setattr(csv_files, "BLOCK_BYTES", 40 * len(text))

    batches = batches_read([text] * 100)

    assert [batch.num_rows for batch in batches] == [80, 80, 40]
    assert pa.Table.from_batches(batches)["k"].to_pylist() == [
        str(n // 2) for n in range(200)
    ]


@pytest.mark.parametrize(
    ("text", "held"),
    [
        ("", []),
        ("n,t\n", []),
        ("n,t\n1,x", ["x"]),
        ("n,t\n\n1,x\n", ["x"]),
        ('n,t\n1,"x\n2,y"\n', ["x\n2,y"]),
        ("n,t\n1,x\r2,y\n\n", ["x", "y"]),
        ('"n","t"\n1,x\n', ["x"]),
    ],
)
def test_irregular_csv_does_not_shift_rows_to_adjacent_keys(batches_read, text, held):
    """The odd files are made up for the test."""
    table = pa.Table.from_batches(batches_read(["n,t\n1,a\n", text, "n,t\n1,b\n2,c\n"]))

    actual = [(row["k"], row["t"]) for row in table.to_pylist()]
    assert actual == [
        ("0", "a"),
        *[("1", value) for value in held],
        ("2", "b"),
        ("2", "c"),
    ]


def test_combined_csv_is_compressed_and_includes_header(spark, market, tmp_path):
    assert (
        steps.combined_csv_write(spark, market, str(tmp_path)).count()
        == len(TICKERS) * DAYS
    )

    compressed = [file.read_bytes() for file in part_files(tmp_path / "combined")]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert all(re.match(b"Date,.*,Company\n", text) for text in decompressed)
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 2


def get_parquet_codecs(directory: Path) -> set[str]:
    footers = [pq.read_metadata(file) for file in part_files(directory)]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_bronze_is_written_in_parallel_with_zstd(large, market, tmp_path):
    assert_partitions_balanced(
        layers.bronze_table(large, market, str(tmp_path)), F.input_file_name
    )
    assert get_parquet_codecs(tmp_path / "bronze") == {"ZSTD"}


def test_silver_is_written_in_parallel_with_zstd(large, market, tmp_path):
    assert_partitions_balanced(
        layers.silver_table(large, market, str(tmp_path)), F.input_file_name
    )
    assert get_parquet_codecs(tmp_path / "silver") == {"ZSTD"}


def test_full_refresh_does_not_use_scratch_directory(
    large, market, tmp_path, monkeypatch
):
    monkeypatch.delattr(folders, "scratch_folder")

    assert refresh.full_refresh(large, market, str(tmp_path)).count() == 11
    assert_partitions_balanced(
        large.read.parquet(f"{tmp_path}/silver"), F.input_file_name
    )


def test_upsert_does_not_shuffle_stored_bars(large, market, steps_above):
    operators = steps_above(updates.bars_upsert(large, market), "bars/00000000-full")

    assert "BroadcastHashJoin" in operators
    assert "Exchange" not in operators


@pytest.mark.parametrize(
    "most_rows", [0, 2, 100], ids=["shuffled", "few series", "few rows"]
)
def test_upsert_replaces_only_matching_keys(spark, tmp_path, monkeypatch, most_rows):
    monkeypatch.setattr(day_sets, "MAX_BROADCAST_ROWS", most_rows)
    schema = "name string, trade_date date, id bigint"
    days = spark.range(-130, 130).selectExpr(
        "date_from_unix_date(int(id)) AS trade_date", "id"
    )
    df = days.withColumn("name", F.explode(F.lit(["a", "b"])))
    updated_ids = [-65, -64, -1, 0, 63, 64]
    table = KeyedTable(spark, str(tmp_path), schema, ["name", "trade_date"])

    table.upsert(df, version=0)
    table.upsert(df.filter((df.name == "a") & df.id.isin(updated_ids)), version=1)

    assert sorted(collect_rows(table.read_versioned().drop("trade_date"))) == [
        (name, n, int(name == "a" and n in updated_ids))
        for name in "ab"
        for n in range(-130, 130)
    ]


def test_initial_bar_load_is_written_in_parallel(large, market, tmp_path):
    updates.market_daily_avg_refresh(large, market, str(tmp_path))

    snapshot_df = large.read.parquet(
        f"{tmp_path}/market_daily_avg_refresh/bars/00000000-full"
    )
    assert_partitions_balanced(snapshot_df, F.input_file_name)


def test_silver_is_refreshed_in_parallel_and_read_without_shuffle(
    large, market, tmp_path, steps_above
):
    silver = updates.silver_incremental_refresh(large, market, str(tmp_path))

    assert "Exchange" not in steps_above(silver, "silver/00000000-full")
    for version in ("00000000-full", "00000001-change"):
        written_df = large.read.parquet(
            f"{tmp_path}/silver_incremental_refresh/silver/{version}"
        )
        assert_partitions_balanced(written_df, F.input_file_name)


def test_streaming_indicators_are_refreshed_in_parallel(large, market, tmp_path):
    bars.stream_rolling_indicators(large, market, str(tmp_path))

    store = BarStore(large, f"{tmp_path}/stream_rolling_indicators")
    assert_partitions_balanced(
        store.read_view(views.feed_indicators()), F.input_file_name
    )


def test_streaming_alerts_are_refreshed_in_parallel(large, market):
    assert_partitions_balanced(
        bars.stream_band_alerts(large, market), F.input_file_name
    )


def test_micro_batch_looks_up_only_its_own_files(spark, market, tmp_path, monkeypatch):
    for ticker in TICKERS[:2]:
        (tmp_path / f"{ticker}_data.csv").write_text("Date\n2024-01-01\n")
    original_with_size = delivery_folder.with_size
    lookup_counts = []

    def with_size_spy(names: DataFrame, folder: str) -> DataFrame:
        lookup_counts.append(names.count())
        return original_with_size(names, folder)

    monkeypatch.setattr(delivery_folder, "with_size", with_size_spy)

    ingestion_log = files.stream_price_files(
        spark, market, str(tmp_path), pace=TriggerConfig(files_per_batch=1)
    )

    assert ingestion_log.count() == 2
    assert lookup_counts == [1, 1, len(TICKERS) - 2]


def test_micro_batch_does_not_launch_one_task_per_file(spark, market, tmp_path):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    file_count = 40 * spark.sparkContext.defaultParallelism
    for index in range(file_count):
        (tmp_path / f"T{index}_data.csv").write_text("Date\n2024-01-01\n")
    session.range(1).collect()
    first_job = max(tracker.getJobIdsForGroup())

    assert files.stream_price_files(session, market, str(tmp_path)).count() == len(
        TICKERS
    )

    jobs = filter(
        None,
        map(tracker.getJobInfo, range(first_job, max(tracker.getJobIdsForGroup()))),
    )
    stages = filter(
        None, [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    )
    assert max(stage.numCompletedTasks for stage in stages) < file_count
    assert session.conf.get(LISTING_PARALLELISM_KEY, None) is None
