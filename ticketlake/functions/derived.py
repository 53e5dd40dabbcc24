"""Derived report columns: standard category, age in days, age bucket, month."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report age buckets: (label, lower bound exclusive, upper bound inclusive).
# The lowest bound is open, so an age of 0 days falls in no bucket.
AGE_BUCKETS = (
    ("0-2 days", 0, 2),
    ("3-7 days", 2, 7),
    ("8-14 days", 7, 14),
    ("15-30 days", 14, 30),
    ("30+ days", 30, None),
)

_MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_category(c: str | Column, unknown: str = "Unknown") -> Column:
    """First character upper-cased, the rest lower-cased, padding kept.

    Null becomes ``unknown``.  Unlike ``initcap`` only the very first character
    is raised, so ``' network '`` stays as it is and ``'NETWORK'`` becomes
    ``'Network'``.
    """
    c = _col(c)
    return F.coalesce(
        F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30))),
        F.lit(unknown),
    )


def as_of_micros(as_of: datetime) -> int:
    """Epoch microseconds of a clock value; naive datetimes are read as UTC."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def age_days(created: str | Column, as_of: datetime) -> Column:
    """Whole days elapsed from ``created`` to ``as_of``, floored, as INT.

    Null for a null creation time; negative when creation lies after the clock.
    Exact to the microsecond, unlike ``datediff`` (which counts midnights).
    """
    elapsed = F.lit(as_of_micros(as_of)) - F.unix_micros(_col(created))
    return F.floor(elapsed / F.lit(_MICROS_PER_DAY)).cast("int")


def age_bucket(age: str | Column, buckets=AGE_BUCKETS, include_zero: bool = False) -> Column:
    """Label of the bucket holding ``age``, null when it is in none.

    ``include_zero`` closes the lowest bucket so that same-day incidents count.
    """
    age = _col(age)
    expr = None
    for i, (label, low, high) in enumerate(buckets):
        above = age >= low if (i == 0 and include_zero) else age > low
        cond = above if high is None else above & (age <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def month_of(ts: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp in the session time zone (UTC)."""
    return F.date_format(_col(ts), "yyyy-MM")
