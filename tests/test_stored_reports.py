"""Report jobs read only the stored layers when given a warehouse directory."""

import inspect
from datetime import date

import pytest
from pyspark.sql import functions as F

from candlemill.catalog import JOBS
from candlemill.period import Period
from candlemill.plain_sql import get_job_sql
from candlemill.plans import layers, signals
from candlemill.plans.reports import stored_period_reports
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import part_files
from tests.markets import make_bar, day, write_market
from tests.parallel import run_in_parallel

STUDY_REPORTS = [
    name
    for name, job in JOBS.items()
    if "warehouse_dir" in inspect.signature(job).parameters
    and job is not stored_period_reports
]
MISSING_DATA_DIR = "nowhere"
NEW_YEAR_DATE = date(2025, 1, 2)


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    layers.bronze_table(spark, awkward_dir, output_dir)
    layers.silver_table(spark, awkward_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, warehouse_dir):
    def check_report(name: str) -> None:
        result_df = JOBS[name](spark, MISSING_DATA_DIR, warehouse_dir=warehouse_dir)
        assert_matches_sql(result_df, awkward_dir, get_job_sql(JOBS[name]))

    return run_in_parallel(request, check_report)


def test_quality_report_counts_nulls_injected_into_silver(
    spark, warehouse_dir, tmp_path
):
    silver_df = spark.read.parquet(f"{warehouse_dir}/silver")
    null_exprs = {
        c: F.expr(f"if(company = 'ONE', null, {c})")
        for c in ("trade_date", "upper_band")
    }
    silver_df.withColumns(null_exprs).write.parquet(str(tmp_path / "silver"))

    report_df = layers.silver_quality_report(
        spark, MISSING_DATA_DIR, warehouse_dir=str(tmp_path)
    )

    null_counts = dict(collect_rows(report_df.select("column_name", "null_count")))
    assert (
        null_counts["trade_date"],
        null_counts["upper_band"],
        null_counts["lower_band"],
    ) == (1, 1, 0)


def test_band_series_covers_requested_period(spark, tmp_path):
    data_dir = write_market(
        tmp_path, universe=[("A",)], price_bars=[make_bar("A", NEW_YEAR_DATE, 1, 2)]
    )

    series_df = signals.company_band_series(spark, data_dir, "A", period=Period(day(0)))

    assert collect_rows(series_df.select("trade_date")) == [(NEW_YEAR_DATE,)]


def test_fact_sheets_use_stored_rows_within_period(spark, tmp_path):
    july_date = date(2024, 7, 1)
    history = [
        make_bar("A.BO", day(0), 1, 2),
        make_bar("A.BO", july_date, 3, 4),
        make_bar("GONE.BO", day(0), 1, 2),
    ]
    data_dir = write_market(
        tmp_path / "input",
        universe=[("A.BO",), ("GONE.BO",)],
        price_bars=history,
        bar_updates=[
            (1, *make_bar("A.BO", NEW_YEAR_DATE, 5, 6)),
            (2, *make_bar("A.BO", date(2025, 2, 1), 1, 9)),
        ],
    )
    warehouse_path = tmp_path / "silver_incremental_refresh"
    stored_period_reports(spark, data_dir, str(tmp_path))
    files_before = part_files(warehouse_path)

    fact_sheets_df = stored_period_reports(
        spark, MISSING_DATA_DIR, str(tmp_path), warehouse_dir=str(warehouse_path)
    )

    text_df = fact_sheets_df.select(F.concat_ws(" ", *fact_sheets_df.columns))
    assert collect_rows(text_df) == [
        (
            "A 2 2024-07-01 2025-01-02 3.00 6.00 100.00 2.00 100.0 2024-07-01 33.33 4.000000 7.0 1.0",
        )
    ]
    series_df = spark.read.parquet(
        f"{tmp_path}/stored_period_reports/company_band_series"
    )
    assert_same_rows(
        collect_rows(series_df.select("trade_date", "band_sma")),
        [(july_date, 3), (NEW_YEAR_DATE, 4)],
    )
    assert part_files(warehouse_path) == files_before
