"""Reference DuckDB queries that define the jobs' expected results.

Each job that can be expressed in SQL has a file of the same name in the ``sql`` folder next to its
module. The queries favor clarity over speed, and the tests compare job output against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("datasets.sql")


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query over views named after the input tables, or None if absent."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the common table expressions shared by all reference queries."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
