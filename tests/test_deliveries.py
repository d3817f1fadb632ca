"""Loading folders of delivered CSV files. The files and their faults are made up for the tests."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from candlemill.operators.deliveries import (
    get_accepted_rows,
    validate_records,
    blocks_to_records,
)
from candlemill.plans import deliveries
from candlemill.schemas import CSV_LABELS
from candlemill.sources import delivery_folder
from candlemill.streaming.files import stream_price_files
from tests.comparing import assert_same_rows, collect_rows
from tests.faults import stopped_before_finishing
from tests.markets import DELIVERED_FILES, make_bar, day, write_market

MARCH_FIRST = date(2024, 3, 1)
ROUNDED_VALUES = [*map(Decimal, ["1.01", "20", "0.5", "-2.68"]), None, 827]
EXPECTED_ACCEPTED_ROWS = [
    ("007", MARCH_FIRST, *ROUNDED_VALUES, '"Big", Oil '),
    ("007", MARCH_FIRST, *ROUNDED_VALUES, '"Big", Oil '),
    ("A&B", date(2024, 12, 31), None, None, None, 7, None, None, None),
    ("A&B", date(2024, 6, 1), *[None] * 7),
    ("ONE", date(2024, 1, 4), 3, 5, 3, 5, 5, None, None),
    ("É 😀", date(2024, 5, 5), 1, 2, 3, 4, 5, 6, " kept "),
]
EXPECTED_LEDGER = [
    ("007_data.csv", 10, 2, 3, 3, 2, MARCH_FIRST, MARCH_FIRST),
    ("A&B_data.csv", 2, 0, 0, 0, 2, date(2024, 6, 1), date(2024, 12, 31)),
    ("X_data.csv", 1, 0, 1, 0, 0, None, None),
    ("Y.NS_data.csv", 0, 0, 0, 0, 0, None, None),
    ("ONE_data.csv", 1, 0, 0, 0, 1, date(2024, 1, 4), date(2024, 1, 4)),
    ("FLAT_data.csv", 0, 0, 0, 0, 0, None, None),
    ("VOID_data.csv", 0, 0, 0, 0, 0, None, None),
    ("É 😀_data.csv", 1, 0, 0, 0, 1, date(2024, 5, 5), date(2024, 5, 5)),
]


def write_delivery_files(
    folder: Path, files: dict[str, str], modified: int | None = None
) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
        if modified is not None:
            os.utime(folder / name, (modified, modified))
    return str(folder)


@pytest.fixture
def files_dir(tmp_path) -> str:
    return write_delivery_files(tmp_path / "files", DELIVERED_FILES)


def test_parses_valid_lines_and_quarantines_invalid_lines(
    spark, awkward_dir, files_dir, tmp_path
):
    prices = deliveries.load_price_files(spark, awkward_dir, files_dir, str(tmp_path))

    assert_same_rows(collect_rows(prices), EXPECTED_ACCEPTED_ROWS)
    quarantine = collect_rows(
        spark.read.parquet(f"{tmp_path}/load_price_files/quarantine")
    )
    assert len(quarantine) == 9
    assert ("007_data.csv", "2024-03-06,1,1", "bad_shape") in quarantine
    assert ("007_data.csv", "2024-02-30,1,1,1,1,1,1,x", "bad_date") in quarantine
    assert ("007_data.csv", "2024-03-02, 1,1,1,1,1,1,x", "bad_number") in quarantine


def test_union_matches_columns_by_name_and_keeps_all_lines(
    spark, awkward_dir, files_dir, tmp_path
):
    for _ in range(2):
        combined = deliveries.union_price_files(
            spark, awkward_dir, files_dir, str(tmp_path)
        )

    rows = collect_rows(combined)
    assert len(rows) == sum(data_lines for _, data_lines, *_ in EXPECTED_LEDGER)
    assert ("2024-12-31", None, None, None, "7", None, None, None, "A&B") in rows
    assert ("2024-03-02", " 1", "1", "1", "1", "1", "1", "x", "007") in rows
    assert ("2024-03-06", "1", "1", None, None, None, None, None, "007") in rows
    missing = spark.read.parquet(
        f"{tmp_path}/union_price_files/missing_files"
    ).toPandas()
    assert set(missing["company"]) == {
        "A/B=1%",
        "",
        "Ｚ",
        "EARLY",
        "UNDATED",
        "NEW",
        "NOTHING",
    }


@pytest.mark.parametrize(
    "job",
    [deliveries.union_price_files, deliveries.load_price_files, stream_price_files],
)
def test_empty_folder_returns_empty_table(spark, awkward_dir, tmp_path, job):
    assert collect_rows(job(spark, awkward_dir, str(tmp_path))) == []


@pytest.mark.parametrize(
    "job",
    [deliveries.union_price_files, deliveries.load_price_files, stream_price_files],
)
def test_reads_only_files_for_companies_in_universe(spark, tmp_path, job):
    companies = ["A", "_B", ".C", "D:E", "F*"]
    universe = [(name,) for name in (*companies, "../OUTSIDE", "LONG" * 99)]
    data_dir = write_market(tmp_path / "input", universe=universe)
    unexpected_files = [
        "old_backup.csv.gz",
        "backup 10:30.csv",
        "old 10:30_data.csv",
        "_A_data.csv",
    ]
    file_names = [
        *unexpected_files,
        *[f"{company}_data.csv" for company in (*companies, "../OUTSIDE")],
    ]
    files_dir = write_delivery_files(
        tmp_path / "in box", dict.fromkeys(file_names, "Date\n2024-01-01\n")
    )

    assert job(spark, data_dir, files_dir).count() == len(companies)


def test_stream_loads_delivery_with_only_a_hidden_file(spark, tmp_path):
    data_dir = write_market(tmp_path / "input", universe=[("_B",)])
    files_dir = write_delivery_files(
        tmp_path / "files", {"_B_data.csv": "Date\n2024-01-01\n"}
    )

    ledger = stream_price_files(spark, data_dir, files_dir)

    assert collect_rows(ledger.select("file_name", "accepted")) == [("_B_data.csv", 1)]


@pytest.mark.parametrize(
    "job", [deliveries.required_columns_check, deliveries.stale_file_report]
)
def test_folder_check_matches_archive_check(spark, awkward_dir, files_dir, job):
    assert_same_rows(
        collect_rows(job(spark, awkward_dir, files_dir)),
        collect_rows(job(spark, awkward_dir)),
    )


def test_staged_folder_check_reports_first_matching_status(spark, tmp_path):
    labels = list(CSV_LABELS.values())[:-1]
    header = ",".join(labels)
    first = f"{day(0)}{',' * 12}"
    second = f"{day(1)}{',' * 12}"
    cases = {
        "OK": (f"{header}\n{second}", ("ok", [], 1, 0, 0, day(1), 0)),
        "STALE": (f"{header}\n{first}", ("stale", [], 1, 0, 0, day(0), 1)),
        "TWICE": (
            f"{header}\n{first}\n{first}",
            ("repeated_dates", [], 2, 0, 1, day(0), 1),
        ),
        "BAD": (f"{header}\n{first}\n{second}x", ("bad_lines", [], 1, 1, 0, day(0), 1)),
        "NARROW": ("Date\nnever", ("missing_columns", labels[1:], 0, 1, 0, None, 2)),
        "EMPTY": ("\r\n", ("empty", labels, 0, 0, 0, None, 2)),
    }
    bars = [
        make_bar(ticker, trade_date, 1, 1)
        for ticker in cases
        for trade_date in (day(0), day(1), day(349), None)
    ]
    universe = [(ticker,) for ticker in (*cases, "ABSENT")]
    data_dir = write_market(tmp_path / "input", universe=universe, price_bars=bars * 2)
    files = {f"{company}_data.csv": text for company, (text, _) in cases.items()} | {
        ".stray": ""
    }

    report = deliveries.staged_folder_check(
        spark, data_dir, write_delivery_files(tmp_path / "files", files)
    )

    expected = [(f"{company}_data.csv", *row) for company, (_, row) in cases.items()]
    expected += [
        ("ABSENT_data.csv", "no_file", *[None] * 6),
        (".stray", "unexpected", *[None] * 6),
    ]
    assert_same_rows(collect_rows(report), expected)


def test_file_split_across_tasks_uses_single_header(spark, tmp_path):
    lines = [*[""] * 1500, "Volume,Date", *(f"{n},{day(n)}" for n in range(1000))]
    files_dir = write_delivery_files(
        tmp_path / "files", {"ONE_data.csv": "\n".join(lines)}
    )

    files = delivery_folder.list_all_files(spark, files_dir).selectExpr(
        "*", "'' ticker", "'' company"
    )
    blocks = delivery_folder.read_blocks(files, files_dir, block_bytes=11)

    prices = get_accepted_rows(validate_records(blocks_to_records(blocks)))

    expected = [(n, day(n)) for n in range(1000)]
    assert_same_rows(collect_rows(prices.select("volume", "trade_date")), expected)


def test_loads_externally_enriched_files_into_bronze(spark, awkward_dir, tmp_path):
    header = ",".join(reversed(list(CSV_LABELS.values())[:-1]))
    text = f"{header}\n12,11,10,9,8.5,N/A,6,5,4,3,2,1.005,2024-03-01\n"
    files_dir = write_delivery_files(tmp_path / "files", {"007_data.csv": text})

    bronze = deliveries.load_staged_files(spark, awkward_dir, files_dir)

    expected = (
        MARCH_FIRST,
        Decimal("1.01"),
        2,
        3,
        4,
        5,
        6,
        None,
        9,
        9,
        10,
        11,
        12,
        "007",
    )
    assert collect_rows(bronze) == [expected]


def test_stream_loads_each_file_exactly_once_even_if_old_or_empty(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "stream_price_files"
    files = dict(DELIVERED_FILES)
    empty_files = {"FLAT_data.csv": files.pop("FLAT_data.csv")}
    old_files = {name: files.pop(name) for name in ("A&B_data.csv", "X_data.csv")}

    def run_stream():
        return stream_price_files(spark, awkward_dir, str(input_dir), str(tmp_path))

    write_delivery_files(input_dir, files)
    run_stream()
    write_delivery_files(input_dir, old_files, modified=10**8)
    with stopped_before_finishing(output_dir / "ledger" / "00000001-change"):
        run_stream()
    write_delivery_files(input_dir, empty_files)

    assert_same_rows(collect_rows(run_stream()), EXPECTED_LEDGER)
    assert_same_rows(
        collect_rows(spark.read.parquet(str(output_dir / "prices")).drop("batch")),
        EXPECTED_ACCEPTED_ROWS,
    )
    assert spark.read.parquet(str(output_dir / "quarantine")).count() == 9
