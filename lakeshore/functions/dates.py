"""Epoch-second conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds as a timestamp (the same instant in every time zone)."""
    return F.timestamp_seconds(_c(col))


def epoch_day_start(col: Column | str) -> Column:
    """The UTC midnight that starts the epoch second's day, as a timestamp.

    Computed arithmetically so the result is UTC midnight whatever the
    session time zone is; ``date_trunc`` would truncate in the session zone.
    """
    c = _c(col)
    return F.timestamp_seconds(c - F.pmod(c, F.lit(SECONDS_PER_DAY)))


def timestamp_day_start(col: Column | str) -> Column:
    """UTC midnight of a timestamp's day."""
    return epoch_day_start(F.unix_seconds(_c(col)))


def epoch_to_date(col: Column | str) -> Column:
    """The UTC calendar date of epoch seconds."""
    c = _c(col)
    return F.date_from_unix_date(F.floor(c / F.lit(SECONDS_PER_DAY)).cast("int"))
