"""Tests for keyed tables, batch logs, staged files and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from candlemill.datasets import Datasets
from candlemill.schemas import MissingColumnsError
from candlemill.sources import folders, staging
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.stored import COMPLETE_MARKER, BatchLog, materialize
from candlemill.streaming.redeliveries import SeenUpdates
from candlemill.warehouse import QualityError, Warehouse
from tests.comparing import collect_rows

PAIRS_SCHEMA = "name string, amount int"
STAGED_HEADER = (
    "Date,Open,High,Low,Close,Adj Close,Volume,Industry,"
    "Market Cap,52-Week High,52-Week Low,SMA_50,SMA_200"
)


@pytest.fixture
def pairs(spark):
    return lambda **amounts: spark.createDataFrame(
        list(amounts.items()), PAIRS_SCHEMA
    ).coalesce(1)


def test_upsert_updates_inserts_and_deletes(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    assert (table.version(), collect_rows(table.read())) == (None, [])

    table.upsert(pairs(a=1, b=1, c=1), version=0)
    changes_df = pairs(a=2, b=-1, d=None)
    table.upsert(changes_df, version=1, withdraw=changes_df.amount < 0)
    assert dict(collect_rows(table.read())) == {"a": 2, "c": 1, "d": None}

    table.upsert(pairs(b=3), version=5)
    table.upsert(pairs(b=99), version=5)
    assert sorted(collect_rows(table.read())) == [
        ("a", 2),
        ("b", 3),
        ("c", 1),
        ("d", None),
    ]
    assert collect_rows(table.written_after(1)) == [("b", 3, 5)]


def test_filtered_read_applies_changes(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    for version, batch_df in enumerate(
        [pairs(a=0, b=0, c=0), pairs(a=1, c=1), pairs(a=2, d=2)]
    ):
        table.upsert(batch_df, version)

    filtered_df = table.read(lambda df: df.join(pairs(a=9, b=9), "name", "left_semi"))

    assert sorted(collect_rows(filtered_df)) == [("a", 2), ("b", 0)]


def test_uncommitted_version_is_ignored_then_overwritten(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    table.upsert(pairs(a=1), version=0)
    table.upsert(pairs(a=2, lost=2), version=1)
    (tmp_path / "00000001-change" / COMPLETE_MARKER).unlink()
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    assert collect_rows(table.read()) == [("a", 1)]

    table.upsert(pairs(a=3), version=1)

    assert collect_rows(table.read()) == [("a", 3)]


@pytest.mark.parametrize(
    ("other_rows", "superseded"), [(0, 3), (50, 2)], ids=["rewrite", "fold"]
)
def test_compaction_preserves_rows_and_versions(
    spark, tmp_path, pairs, other_rows, superseded
):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"], compact_after=2)
    filler_rows = {f"other {i}": 0 for i in range(other_rows)}
    batches = [
        pairs(a=0, b=0, gone=0, **filler_rows),
        pairs(b=1, gone=-1),
        pairs(c=2),
        pairs(d=3),
    ]
    for version, batch_df in enumerate(batches):
        table.upsert(batch_df, version, withdraw=batch_df.amount < 0)

    assert len(table.superseded_folders()) == superseded
    assert sorted(collect_rows(table.read())) == sorted(
        dict(a=0, b=1, c=2, d=3, **filler_rows).items()
    )
    assert sorted(collect_rows(table.written_after(1))) == [("c", 2, 2), ("d", 3, 3)]


def test_batch_log_append_is_idempotent(spark, tmp_path, pairs):
    log = BatchLog(spark, str(tmp_path), PAIRS_SCHEMA)
    for batch_id in (2, 10, 10):
        log.append(pairs(a=batch_id), batch_id)

    assert sorted(collect_rows(log.read())) == [("a", 2), ("a", 10)]


def test_deduplicates_updates_without_listing_earlier_batches(
    spark, tmp_path, monkeypatch
):
    seen_updates = SeenUpdates(spark, str(tmp_path))
    monkeypatch.delattr(folders, "marked_subfolders")

    def deduplicate_ids(batch_id: int, *ids: int) -> list[int]:
        updates_df = spark.range(1).select(
            F.explode(F.lit(list(ids)).cast("array<bigint>"))
        )
        deduplicated_df = seen_updates.first_arrivals(
            updates_df.toDF("update_id"), batch_id
        )
        return sorted(row.update_id for row in deduplicated_df.collect())

    assert deduplicate_ids(0, -5, 1, 1, 2) == [-5, 1, 2]
    for _ in range(2):
        assert deduplicate_ids(1, -5, 2, 3, 2**62) == [3, 2**62]
    assert deduplicate_ids(2) == []


def test_staging_writes_one_sorted_csv_with_header_per_company(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        warehouse.stage(Datasets(spark, sample_dir))

    partition_dirs = list((tmp_path / "company_files").glob("company=*"))
    assert len(partition_dirs) == warehouse.staged_tickers().count()
    for partition_dir in partition_dirs:
        (csv_file,) = partition_dir.glob("*.csv")
        header, *lines = csv_file.read_text(encoding="utf-8").splitlines()
        assert header == STAGED_HEADER
        assert lines == sorted(set(lines))


def test_rejects_staged_file_with_reordered_columns(spark, tmp_path):
    """The swapped header is made up for the test."""
    partition_dir = tmp_path / "company=A"
    partition_dir.mkdir()
    bad_header = STAGED_HEADER.replace("Open,High", "High,Open")
    (partition_dir / "part-0.csv").write_text(
        f"{bad_header}\n2024-01-01,1,2,1,1,1,1,x,1,1,1,1,1\n"
    )

    with pytest.raises(Py4JJavaError, match="header"):
        staging.read_company_files(spark, str(tmp_path)).collect()


def test_schema_error_names_missing_column(spark, sample_dir, tmp_path):
    bars_df = Datasets(spark, sample_dir).price_bars
    bars_df.drop("adj_close").write.parquet(str(tmp_path / "price_bars.parquet"))

    with pytest.raises(
        MissingColumnsError, match="price_bars lacks required columns: adj_close"
    ):
        Datasets(spark, str(tmp_path)).read("price_bars")


@pytest.mark.parametrize(
    ("adj_close", "bronze_rows", "complaint"),
    [(1.0, 2, "bronze has 2"), (-1.0, 1, "negative")],
)
def test_invalid_data_does_not_overwrite_silver(
    spark, tmp_path, adj_close, bronze_rows, complaint
):
    warehouse = Warehouse(spark, str(tmp_path))
    for valid_price in (6.0, 7.0):
        warehouse.store_silver(
            spark.range(1).select(F.lit(valid_price).alias("adj_close")), 1
        )
    invalid_df = spark.createDataFrame([(adj_close,)], "adj_close double")

    with pytest.raises(QualityError, match=complaint):
        warehouse.store_silver(invalid_df, bronze_rows)

    assert collect_rows(warehouse.read("silver")) == [(7.0,)]


def test_scratch_dir_is_under_configured_shared_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {folders.SHARED_FOLDER_SETTING: str(tmp_path)}.get
    )

    scratch_dir = Path(folders.scratch_folder(spark).removeprefix("file:"))

    assert scratch_dir.parent == tmp_path


def test_scratch_context_deletes_only_its_own_tables(spark, pairs):
    outer_df = materialize(pairs(a=1))

    with folders.brief_scratch(spark):
        (temp_file,) = materialize(pairs(b=2)).inputFiles()
        assert folders.exists(spark, temp_file)

    assert not folders.exists(spark, temp_file)
    assert collect_rows(outer_df) == [("a", 1)]


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=folders.SHARED_FOLDER_SETTING):
        folders.scratch_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
