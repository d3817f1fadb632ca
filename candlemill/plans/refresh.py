"""The end-to-end pipeline, from raw downloads to stored reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.concurrency import run_together
from candlemill.datasets import Datasets
from candlemill.defaults import REPORT_YEAR, STUDY_PERIOD
from candlemill.functions.series import repartition_by_series
from candlemill.operators import layers, market, profiling, reports
from candlemill.operators.tables import stack_by_name
from candlemill.period import Period
from candlemill.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, conform_to_schema
from candlemill.sources.progress import ProgressTracker
from candlemill.warehouse import (
    COMBINED,
    QualityError,
    Warehouse,
    create_progress_tracker,
)

# Maps each stored report to the column summed for its control total.
_REPORT_TOTALS = {
    "investment_report": "present_value",
    "portfolio_total": "total_present_value",
    "portfolio_share": "present_value",
    "best_day": "daily_pct_change",
    "market_daily_avg": "avg_daily_change",
    "market_daily_avg_year": "avg_daily_change",
    "company_band_series": "close_price",
}

# Stages that must preserve the row count.
_LAYERS = (
    "extract_company_files",
    "combine_staged_files",
    "bronze_table",
    "silver_table",
)

_CONTENTS = "combined_contents"
_SUMMARIES = "company_summaries"
_TOTALS = "control_totals"


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Run staging, loading, cleaning and reporting; return row counts and control totals by stage.

    Each stage reads the previous stage's stored output. A rerun on the same output directory skips
    stages already completed for the same input and settings, and reruns the rest. The run fails if
    row counts differ at any stage between the company files and silver.
    """
    data = Datasets(spark, data_dir, period)
    warehouse = Warehouse(spark, output_dir)
    progress = create_progress_tracker(data)
    progress_for_year = create_progress_tracker(data, year)

    def reconcile() -> None:
        _verify_control_totals(
            warehouse.store(
                _TOTALS, _compute_control_totals(warehouse, warehouse.staged())
            )
        )

    warehouse.stage_once(data)
    progress.once(
        warehouse.path("bronze"), lambda: _load_bronze(warehouse, warehouse.staged())
    )
    run_together(
        spark,
        [
            partial(stage, warehouse, progress)
            for stage in (_run_combine_stage, _run_silver_stage)
        ],
    )
    _store_reports(warehouse, progress_for_year, year)
    progress_for_year.once(warehouse.path(_TOTALS), reconcile)
    return warehouse.read(_TOTALS)


def _load_bronze(warehouse: Warehouse, staged: DataFrame) -> None:
    warehouse.store_bronze(conform_to_schema(layers.to_bronze(staged), BRONZE_SCHEMA))


def _run_combine_stage(warehouse: Warehouse, progress: ProgressTracker) -> None:
    progress.once(
        warehouse.path(COMBINED), lambda: warehouse.combine(warehouse.staged())
    )
    _store_once(warehouse, progress, _CONTENTS, warehouse.combined_contents())


def _run_silver_stage(warehouse: Warehouse, progress: ProgressTracker) -> None:
    bronze = warehouse.read("bronze")
    bronze_count = bronze.count()
    silver = conform_to_schema(
        layers.to_silver(repartition_by_series(bronze, bronze_count)), SILVER_SCHEMA
    )
    progress.once(
        warehouse.path("silver"), lambda: warehouse.store_silver(silver, bronze_count)
    )
    summaries = reports.company_summaries(warehouse.read("silver"))
    _store_once(warehouse, progress, _SUMMARIES, summaries)


def _store_reports(warehouse: Warehouse, progress: ProgressTracker, year: int) -> None:
    silver = warehouse.read("silver")
    report_dfs = {
        "bronze_quality_report": profiling.value_report(warehouse.read("bronze")),
        "silver_quality_report": profiling.schema_report(silver),
        **reports.standard_reports(silver, warehouse.read(_SUMMARIES)),
        "market_daily_avg_year": market.daily_averages(
            silver.filter(Period.of_year(year).covers())
        ),
        "combined_report": warehouse.combined_report(warehouse.read(_CONTENTS)),
    }
    write_tasks = [
        partial(_store_once, warehouse, progress, *report)
        for report in report_dfs.items()
    ]
    run_together(warehouse.spark, write_tasks)


def _store_once(
    warehouse: Warehouse, progress: ProgressTracker, name: str, rows: DataFrame
) -> None:
    progress.once(warehouse.path(name), lambda: warehouse.store(name, rows))


def _compute_control_totals(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Compute the row count and control total of each stage's stored output."""

    def summarize_stage(
        stage: str, df: DataFrame, column: str, count_expr: str = "count(*)"
    ) -> DataFrame:
        total_expr = f"try_sum(try_cast({column} AS decimal(38,10))) AS control_total"
        return df.selectExpr(
            f"'{stage}' AS stage", f"zeroifnull({count_expr}) AS row_count", total_expr
        )

    combined = warehouse.read(_CONTENTS)
    stage_totals = [
        summarize_stage("extract_company_files", staged, "volume"),
        summarize_stage(
            "combine_staged_files", combined, "total_volume", "sum(row_count)"
        ),
        summarize_stage("bronze_table", warehouse.read("bronze"), "close_price"),
        summarize_stage("silver_table", warehouse.read("silver"), "adj_close"),
        *[
            summarize_stage(name, warehouse.read(name), column)
            for name, column in _REPORT_TOTALS.items()
        ],
    ]
    return stack_by_name(stage_totals)


def _verify_control_totals(totals: DataFrame) -> None:
    counts = {
        row.stage: row.row_count for row in totals.collect() if row.stage in _LAYERS
    }
    if len(set(counts.values())) > 1:
        raise QualityError(f"The stages disagree on the number of rows: {counts}")
