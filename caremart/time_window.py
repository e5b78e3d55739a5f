"""Time windows that define the range covered by a load."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | date | str


@dataclass(frozen=True)
class TimeWindow:
    """A half-open interval ``[start, end)`` in local time; ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start >= self.end:
            raise ValueError(f"the window from {self.start} to {self.end} is empty")

    @classmethod
    def of(
        cls, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> TimeWindow:
        """Create a window from dates, timestamps or ISO strings; dates are treated as midnight."""
        return cls(_as_datetime(start), _as_datetime(end))

    @classmethod
    def months(
        cls, first: TimestampLike | None = None, last: TimestampLike | None = None
    ) -> TimeWindow:
        """Create a window of full calendar months from ``first`` through ``last``, inclusive."""
        start = _month_start(first) if first else None
        if not last or _month_start(last) == _month_start(datetime.max):
            return cls(start)
        return cls(start, _month_start(_month_start(last) + timedelta(days=31)))

    @classmethod
    def month(cls, day: TimestampLike | None) -> TimeWindow:
        """Return the calendar month containing ``day``, or all history if ``day`` is ``None``."""
        return cls.months(day, day)

    def widened(self, margin: timedelta) -> TimeWindow:
        """Return this window padded by ``margin``; a bound that would overflow is dropped."""
        return TimeWindow(
            (
                self.start - margin
                if self.start and self.start - datetime.min > margin
                else None
            ),
            (
                self.end + margin
                if self.end and datetime.max - self.end > margin
                else None
            ),
        )

    def holds(self, column: str) -> Column:
        """Return a predicate for whether the date or timestamp in ``column`` is in the window."""
        predicate = F.lit(True)
        if self.start:
            predicate &= F.col(column) >= _timestamp_literal(self.start)
        if self.end:
            predicate &= F.col(column) < _timestamp_literal(self.end)
        return predicate

    def as_parameters(self) -> dict[str, str | None]:
        """Return the ``:window_start`` and ``:window_end`` query parameters as ISO strings."""
        bounds = {"window_start": self.start, "window_end": self.end}
        return {name: bound and bound.isoformat() for name, bound in bounds.items()}

    def touches_month(self, month: str) -> bool:
        """Return whether the window overlaps ``month``, given as ``yyyy-MM``."""
        if self.start and month < self.start.isoformat()[:7]:
            return False
        return (
            not self.end or month <= (self.end - timedelta.resolution).isoformat()[:7]
        )


ALL_HISTORY = TimeWindow()


def merge_windows(windows: Iterable[TimeWindow]) -> list[TimeWindow]:
    """Merge overlapping or adjacent windows and return them sorted by start time."""
    merged: list[TimeWindow] = []
    for window in sorted(windows, key=lambda w: w.start or datetime.min):
        if merged and (window.start or datetime.min) <= (
            merged[-1].end or datetime.max
        ):
            ends = merged[-1].end, window.end
            window = TimeWindow(merged.pop().start, max(ends) if all(ends) else None)
        merged.append(window)
    return merged


def _as_datetime(timestamp: TimestampLike | None) -> datetime | None:
    return datetime.fromisoformat(str(timestamp)) if timestamp else None


def _month_start(timestamp: TimestampLike) -> datetime:
    return datetime.strptime(str(timestamp)[:7], "%Y-%m")


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
