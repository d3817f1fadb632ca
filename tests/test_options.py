"""Test job parameters, result ordering and the CLI."""

from datetime import date
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from candlemill import cli, session
from candlemill.catalog import JOBS
from candlemill.period import Period
from tests.comparing import collect_rows


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("market_daily_avg", ["trade_date"]),
        ("market_daily_avg_year", ["trade_date"]),
        ("date_ordered_series", ["trade_date", "company"]),
        ("bronze_preview", ["company", "trade_date"]),
    ],
)
def test_series_are_sorted_by_key(spark, awkward_dir, name, key):
    result = JOBS[name](spark, awkward_dir).toPandas()

    keys = list(result[key].itertuples(index=False))

    assert keys == sorted(keys) != []


def test_band_series_are_sorted_per_company_and_match_filtered_run(spark, awkward_dir):
    rows = collect_rows(JOBS["company_band_series"](spark, awkward_dir))

    groups = [
        (company, list(group))
        for company, group in groupby(rows, key=lambda row: row[0])
    ]
    assert len(groups) == len(dict(groups))
    assert all(group == sorted(group) for _, group in groups)
    filtered_df = JOBS["company_band_series"](spark, awkward_dir, company="007")
    assert collect_rows(filtered_df) == dict(groups)["007"]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_shuffle_partitions_scale_with_input_unless_already_set(spark):
    conf_key = "spark.sql.shuffle.partitions"
    new_session = spark.newSession()
    new_session.conf.unset(conf_key)

    session.tune_parallelism(new_session, input_bytes=2**40)
    assert new_session.conf.get(conf_key) == "16384"

    session.tune_parallelism(new_session, input_bytes=0)
    assert new_session.conf.get(conf_key) == "16384"
    assert session.compute_parallelism(input_bytes=0, cores=8)[conf_key] == 8


def test_cli_passes_typed_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "report")
    options = [
        "--data-dir",
        awkward_dir,
        "--investment",
        "1000",
        "--start",
        "2024-01-04",
    ]

    cli.main(["investment_report", *options, "--save", output_path], spark)

    row = spark.read.parquet(output_path).where("company = 'ONE'").first()
    assert (row.percent_growth, row.present_value) == (
        Decimal("66.67"),
        Decimal("1666.70"),
    )


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_docs_list_every_job():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")

    assert [name for name in JOBS if f"| `{name}` |" not in docs] == []
