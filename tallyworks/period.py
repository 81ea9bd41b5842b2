"""Reporting periods."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sequence


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before it starts on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def week_of(cls, day: date) -> "Period":
        """Return the Monday-to-Sunday week containing ``day``."""
        monday = day - timedelta(day.weekday())
        return cls(monday, monday + timedelta(6))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def shifted(self, days: int) -> "Period":
        return Period(self.start + timedelta(days), self.end + timedelta(days))

    def spanning(self, other: "Period") -> "Period":
        """Return the shortest period covering both this period and ``other``."""
        return Period(min(self.start, other.start), max(self.end, other.end))

    def has_day(self, date_col: str) -> Column:
        """Return a predicate for dates within the period."""
        return col(date_col).between(self.start, self.end)

    def has_moment(self, timestamp_col: str) -> Column:
        """Return a predicate for timestamps within the period, as a range to allow predicate pushdown."""
        lower_bound, upper_bound = (
            lit(day).cast("timestamp_ntz")
            for day in (self.start, self.end + timedelta(1))
        )
        return (col(timestamp_col) >= lower_bound) & (col(timestamp_col) < upper_bound)

    def encloses(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for date intervals fully contained in the period."""
        return (col(start_col) >= self.start) & (col(end_col) <= self.end)

    def each_day(self) -> Column:
        """Return an array column of all dates in the period."""
        return sequence(lit(self.start), lit(self.end))

    def stamp(self, prefix: str = "period") -> dict[str, Column]:
        """Return the start and end dates as literal columns for ``withColumns``."""
        return {f"{prefix}_start": lit(self.start), f"{prefix}_end": lit(self.end)}
