"""Helpers for timezone-naive timestamps and periods. No expression here depends on a time zone."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftledger.functions.columns import constant, indicator
from liftledger.functions.ids import strip_white_space

TimestampLike = datetime | date | str

_DATE_WITH_OPTIONAL_TIME = r"^(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"


def as_datetime(moment: TimestampLike) -> datetime:
    """Convert an ISO string, date or datetime to a datetime. Dates map to midnight."""
    if isinstance(moment, str):
        return datetime.fromisoformat(moment)
    return (
        moment if isinstance(moment, datetime) else datetime.combine(moment, time.min)
    )


def timestamp_ntz_literal(moment: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return F.lit(as_datetime(moment).isoformat()).cast("timestamp_ntz")


def date_literal(moment: TimestampLike) -> Column:
    """Build a ``date`` literal."""
    return F.lit(as_datetime(moment).date().isoformat()).cast("date")


def start_of_day(day: Column) -> Column:
    """Convert a date to a ``timestamp_ntz`` at midnight."""
    return day.cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``end``. A bound of None leaves that side unbounded."""

    start: TimestampLike | None = None
    end: TimestampLike | None = None
    includes_end: bool = True

    def __post_init__(self) -> None:
        for bound in ("start", "end"):
            if getattr(self, bound) is not None:
                object.__setattr__(self, bound, as_datetime(getattr(self, bound)))

    @classmethod
    def half_open(
        cls, start: TimestampLike | None, end: TimestampLike | None
    ) -> "Period":
        """Create the half-open period ``[start, end)``."""
        return cls(start, end, includes_end=False)

    @classmethod
    def days_from(cls, start: TimestampLike, days: int) -> "Period":
        """Create the half-open period ``[start, start + days)``."""
        return cls.half_open(start, as_datetime(start) + timedelta(days))

    @classmethod
    def whole_days(cls, first: date | None, last: date) -> "Period":
        """Create a period from the start of day ``first`` to the end of day ``last``, inclusive."""
        return cls(first, datetime.combine(last, time.max))

    @classmethod
    def covering(cls, periods: Collection["Period"]) -> "Period":
        """Create a period from the earliest start to the latest end of ``periods``."""
        starts = [period.start for period in periods]
        ends = [period.end for period in periods]
        return cls(
            None if None in starts else min(starts), None if None in ends else max(ends)
        )

    @classmethod
    def empty(cls) -> "Period":
        """Create a period that contains no timestamps."""
        return cls.days_from("1970-01-01", 0)

    def shifted(self, days: int) -> "Period":
        """Return this period shifted forward by ``days``."""
        start, end = (
            bound and bound + timedelta(days) for bound in (self.start, self.end)
        )
        return Period(start, end, self.includes_end)

    def holds(self, col_name: str = "created_dttm") -> Column:
        """Return whether a timestamp column falls within the period. Null timestamps give false."""
        timestamp = F.col(col_name)
        in_range = timestamp.isNotNull()
        if self.start is not None:
            in_range &= timestamp >= timestamp_ntz_literal(self.start)
        if self.end is not None:
            in_range &= (
                timestamp <= timestamp_ntz_literal(self.end)
                if self.includes_end
                else timestamp < timestamp_ntz_literal(self.end)
            )
        return in_range

    def touches(self, col_name: str) -> Column:
        """Return whether a date column falls between the period's start and end dates, inclusive."""
        return F.col(col_name).between(
            date_literal(self.start or date.min), date_literal(self.end or date.max)
        )


ALL_TIME = Period()


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS``. Anything else gives null.

    The format is validated first because a plain cast would parse ``46079`` as a year and ``2026-03`` as a date.
    """
    stripped = strip_white_space(text)
    return F.when(
        stripped.rlike(_DATE_WITH_OPTIONAL_TIME), stripped.try_cast("timestamp_ntz")
    )


def cyclical_time(moment: Column) -> dict[str, Column]:
    """Encode month and weekday as sine and cosine features, so December is next to January, and add a weekend flag."""
    weekday = F.weekday(moment)
    features = {}
    for name, position, cycle_length in (
        ("month", F.month(moment), 12),
        ("day_of_week", weekday, 7),
    ):
        for trig_fn in (math.sin, math.cos):
            # Adding 0.0 turns a rounded -0.0 into 0.0.
            values = [
                round(trig_fn(2 * math.pi * step / cycle_length), 12) + 0.0
                for step in range(cycle_length + 1)
            ]
            features[f"{name}_{trig_fn.__name__}"] = constant(values, "array<double>")[
                position
            ]
    return {**features, "is_weekend": indicator(weekday >= 5)}
