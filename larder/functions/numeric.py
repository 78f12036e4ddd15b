"""Rounding and time arithmetic with stated conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_away(col: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero, as a double.

    The value is scaled in double arithmetic and floored, which gives the same answer on every
    engine that uses IEEE doubles (``round`` itself differs between engines for values such as
    1.005, whose binary form lies just below the half).
    """
    x = _c(col).cast("double")
    scale = float(10**digits)
    up = F.floor(x * scale + 0.5).cast("double") / scale
    down = -F.floor(-x * scale + 0.5).cast("double") / scale
    return F.when(x >= 0, up).otherwise(down)


def clock_seconds(col: Column | str) -> Column:
    """Seconds (with microseconds, exact) from 1970 to a zone-less time, whatever the session's time zone.

    Spark's own time differences read zone-less times in the session's zone, where an hour can be missing.
    """
    since = _c(col) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return since.cast("interval second").cast("decimal(20,6)")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, after truncating both to the second.

    This counts second boundaries crossed, so 00:00:00.9 to 00:00:01.1 is one second.
    """
    return (F.floor(clock_seconds(end)) - F.floor(clock_seconds(start))).cast("bigint")


def hour_start(col: Column | str) -> Column:
    """The start of a zone-less time's clock hour, zone-less as well."""
    t = _c(col)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))
