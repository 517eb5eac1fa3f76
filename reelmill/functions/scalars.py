"""Scalar column expressions for arithmetic and dates."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def month_label(date: Column | str) -> Column:
    """Format a date as 'yyyy-MM', or 'unknown' if it is null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("unknown"))
