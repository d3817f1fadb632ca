"""Run every job that reads only input tables on sample, edge-case, empty and extreme data."""

from collections.abc import Callable

import pytest

from candlemill.catalog import JOBS
from candlemill.plain_sql import get_job_sql
from tests.comparing import assert_matches_sql, collect_rows
from tests.jobs import TABLE_JOBS
from tests.markets import make_extreme_market, write_market
from tests.parallel import run_in_parallel

SQL_JOBS = [name for name in TABLE_JOBS if get_job_sql(JOBS[name])]
MAIN_JOBS = [name for name in TABLE_JOBS if not JOBS[name].__module__.endswith("steps")]
SQL_MAIN_JOBS = [name for name in MAIN_JOBS if name in SQL_JOBS]

EMPTY_INPUT_ROW_COUNTS = {
    "full_refresh": 11,
    "bronze_quality_report": 14,
    "silver_quality_report": 22,
    "raw_bar_profile": 9,
    "portfolio_total": 1,
}


def make_sql_comparator(spark, data_dir: str) -> Callable[[str], None]:
    def compare(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_job_sql(JOBS[name])
        )

    return compare


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir):
    return run_in_parallel(request, make_sql_comparator(spark, sample_dir))


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    return run_in_parallel(request, make_sql_comparator(spark, awkward_dir))


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = write_market(tmp_path_factory.mktemp("empty"))
    return run_in_parallel(
        request, lambda name: collect_rows(JOBS[name](spark, data_dir))
    )


@pytest.fixture(scope="module")
def absurd_results(request, spark, tmp_path_factory):
    data_dir = write_market(tmp_path_factory.mktemp("absurd"), **make_extreme_market())
    return run_in_parallel(
        request, lambda name: collect_rows(JOBS[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", SQL_MAIN_JOBS)
def test_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql_on_edge_case_data(awkward_checks, name):
    awkward_checks[name].result()


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_handles_empty_tables(empty_results, name):
    assert len(empty_results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_handles_extreme_values(absurd_results, name):
    assert absurd_results[name].result()
