"""Time helpers: every ``as_of`` is an explicit UTC instant passed as a literal.

Operators never read the clock; trailing windows are computed from ``as_of`` on
the driver and enter the plan as constants, so Catalyst folds them and pushes
``ts > as_of - W`` into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)

# Trailing windows used by the market metrics, as (suffix, length).
WINDOWS = (("1h", timedelta(hours=1)), ("4h", timedelta(hours=4)), ("12h", timedelta(hours=12)),
           ("24h", timedelta(hours=24)), ("7d", timedelta(days=7)))


def to_instant(value) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts(value) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(to_instant(value)).cast("timestamp")


def minus(value, delta: timedelta) -> Column:
    return ts(to_instant(value) - delta)


def plus(value, delta: timedelta) -> Column:
    return ts(to_instant(value) + delta)
