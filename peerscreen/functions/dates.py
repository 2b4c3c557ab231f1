"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    date_diff,
    date_from_unix_date,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no UTC offset."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


class Editions:
    """Sorted publication dates of the company list. Size is bounded by the number of calendar days."""

    def __init__(self, days: Iterable[date]):
        self.days = sorted(days)
        self.array = lit([day.isoformat() for day in self.days]).cast("array<date>")

    def at(self, index: Column) -> Column:
        """Return the edition at a zero-based index, or null if out of range."""
        return get(self.array, index.cast("int"))

    def after(self, edition: Column) -> Column:
        """Return the next edition, or null if ``edition`` is the latest."""
        return self.at(array_position(self.array, edition))

    def count_before(self, day: Column) -> Column:
        """Count the editions before ``day``. This is also the index of the first edition on or after it."""
        first, last = (
            (self.days[0], self.days[-1]) if self.days else (date.min, date.min)
        )
        counts = [
            bisect_left(self.days, first + timedelta(offset))
            for offset in range((last - first).days + 1)
        ]
        offset = greatest(date_diff(day, lit(first.isoformat()).cast("date")), lit(0))
        return coalesce(
            get(from_json(lit(str(counts)), "array<int>"), offset), lit(len(self.days))
        )
