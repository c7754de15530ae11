"""Zone-free arithmetic on ``timestamp_ntz`` columns (UTC wall clock)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _name(col) -> str:
    return col if isinstance(col, str) else None


def epoch_micros(col) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), c)


def from_epoch_micros(col) -> Column:
    """timestamp_ntz from microseconds since the epoch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", c, F.expr(EPOCH))


def add_micros(col, micros) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    m = micros if isinstance(micros, Column) else F.lit(int(micros))
    return F.timestamp_add("MICROSECOND", m, c)


def bucket_start(col, size_micros: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_micros`` holding ``col``."""
    m = epoch_micros(col)
    return from_epoch_micros(m - F.pmod(m, F.lit(size_micros)))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond fraction."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / MICROS_PER_SECOND


def utc_date(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)
