"""Elapsed-time helpers. All times are UTC instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A timestamp literal for ``as_of`` (ISO text read as UTC)."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of).cast("timestamp")
    return F.to_timestamp(F.lit(as_of))


def elapsed_days(start: Column, as_of: str | dt.datetime) -> Column:
    """Whole days elapsed from ``start`` to ``as_of``, rounded down.

    Elapsed time, not calendar midnights; negative when ``start`` is later.
    """
    diff = F.unix_micros(as_of_literal(as_of)) - F.unix_micros(start)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microseconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
