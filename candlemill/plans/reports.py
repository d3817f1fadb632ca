"""Reports built from an existing silver table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.concurrency import run_together
from candlemill.datasets import StoredDatasets
from candlemill.defaults import RECENT_PERIOD
from candlemill.operators import profiling, reports
from candlemill.period import Period
from candlemill.plans.updates import silver_incremental_refresh
from candlemill.sources.folders import job_folder
from candlemill.warehouse import Warehouse


def stored_period_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = RECENT_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write all reports for a period from stored silver, and return a fact sheet per company.

    Reads the ``silver`` table in ``warehouse_dir`` without modifying it. If ``warehouse_dir`` is
    omitted, silver is first refreshed incrementally from the feed. The quality report covers the
    whole table.
    """
    if warehouse_dir is None:
        silver = silver_incremental_refresh(spark, data_dir, output_dir)
    else:
        silver = StoredDatasets(spark, warehouse_dir, period).whole_layer("silver")
    output = Warehouse(spark, job_folder(spark, output_dir, "stored_period_reports"))

    period_silver = silver.filter(period.covers())
    summaries = output.store(
        "company_summaries", reports.company_summaries(period_silver)
    )
    report_dfs = {
        "silver_quality_report": profiling.schema_report(silver),
        **reports.standard_reports(period_silver, summaries),
        "fact_sheets": reports.fact_sheets(summaries),
    }
    run_together(
        spark, [partial(output.store, *report) for report in report_dfs.items()]
    )
    return output.read("fact_sheets")
