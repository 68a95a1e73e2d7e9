"""Date, hash and arithmetic column helpers.

Calendar keys are computed from epoch seconds with integer arithmetic, so the
day, hour and weekday of a comment are UTC whatever the session time zone,
and the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_seconds: str | Column = "created_utc") -> Column:
    """Calendar date (UTC) of an epoch-seconds column."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(epoch_seconds: str | Column = "created_utc") -> Column:
    """Hour of the UTC day, 0 to 23."""
    return (F.pmod(_col(epoch_seconds), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def iso_weekday(epoch_seconds: str | Column = "created_utc") -> Column:
    """ISO day of the week of the UTC date, 1 (Monday) to 7 (Sunday).

    Day 0 of the epoch, 1970-01-01, was a Thursday (ISO 4).
    """
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_hour_start(epoch_seconds: str | Column = "created_utc") -> Column:
    """Start of the UTC hour holding the instant, as a timestamp."""
    c = _col(epoch_seconds)
    return F.timestamp_seconds(c - F.pmod(c, F.lit(SECONDS_PER_HOUR)))


def keyed_uniform(salt: str, *key_cols: str | Column) -> Column:
    """A repeatable draw in [0, 1) from a hash of ``salt`` and the key columns.

    The same salt and key always give the same draw, whatever the partitioning
    or row order, so samples, splits and folds are reproducible.  Different
    salts give independent draws.
    """
    h = F.xxhash64(F.lit(salt), *[_col(c) for c in key_cols])
    # Keep 53 bits so the quotient is an exact double in [0, 1).
    bits = h.bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def keyed_bucket(salt: str, buckets: int, *key_cols: str | Column) -> Column:
    """A repeatable bucket number in ``[0, buckets)`` from a hash of the key."""
    return F.pmod(F.xxhash64(F.lit(salt), *[_col(c) for c in key_cols]), F.lit(buckets)).cast("int")


def scaled(value: str | Column, vmin: float, vmax: float) -> Column:
    """Fixed-range scaling ``(x - vmin) / (vmax - vmin)``, not clipped; NULL stays NULL."""
    return (_col(value) - F.lit(float(vmin))) / F.lit(float(vmax - vmin))
