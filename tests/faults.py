"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

_FAILING_FOLDERS: set[str] = set()


def with_fault_injection(write_marker: Callable) -> Callable:
    """Wrap the completion marker writer so that it raises for paths in ``_FAILING_FOLDERS``."""

    def write_marker_or_fail(spark, folder: str, marker: str) -> None:
        if folder in _FAILING_FOLDERS:
            raise InterruptedError("stopped for the test")
        write_marker(spark, folder, marker)

    return write_marker_or_fail


@contextmanager
def stopped_before_finishing(folder: Path) -> Iterator[None]:
    """Inject and expect a failure after ``folder`` is written but before it is marked complete."""
    _FAILING_FOLDERS.add(str(folder))
    try:
        with pytest.raises(Exception, match="stopped for the test"):
            yield
    finally:
        _FAILING_FOLDERS.remove(str(folder))


def part_files(folder: Path) -> set[Path]:
    """List part files recursively. Spark never reuses file names, so rewrites are detectable."""
    return set(folder.rglob("part-*"))
