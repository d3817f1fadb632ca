"""Ranges of trading dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive, or unbounded if None)."""

    start: date
    end: date | None = None

    def __post_init__(self) -> None:
        if self.end is not None and self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def of_year(cls, year: int) -> Period:
        """Return the period covering one calendar year."""
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    def covers(self, column: str = "trade_date") -> Column:
        """Build a date range predicate. Unlike ``year(d) = y``, it is pushed down to Parquet."""
        date_col = F.col(column)
        start_filter = date_col >= F.lit(self.start)
        return (
            start_filter
            if self.end is None
            else start_filter & (date_col < F.lit(self.end))
        )
