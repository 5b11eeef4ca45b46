"""Date and time helpers. None of these expressions depends on the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_date,
    when,
    window,
)

from closebell.settings import EXCHANGE_UTC_OFFSET

_EPOCH = datetime(1970, 1, 1)


def exchange_now() -> datetime:
    """Return the current local time at the exchange as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None) + EXCHANGE_UTC_OFFSET


def trailing_date_range(as_of: date, days: int) -> tuple[date, date]:
    """Return the start and end dates of the ``days``-day lookback window ending at ``as_of``."""
    return as_of - timedelta(days=days), as_of


def in_trailing_days(as_of: date, days: int) -> Column:
    """Return whether ``trade_date`` is between ``days`` days before ``as_of`` and ``as_of``, inclusive."""
    return col("trade_date").between(*trailing_date_range(as_of, days))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def trade_date(utc_timestamp: Column) -> Column:
    """Return the trade date of a feed timestamp, which is midnight at the exchange expressed in UTC.

    The exchange is ahead of UTC, so the trade date is the UTC date on which the local day ends. A tumbling window
    computes that end with integer arithmetic, at a third of the cost of adding an interval.
    """
    # Neither placeholder appears in the result. The first stops the window from dropping rows with a null timestamp;
    # the second makes the date non-nullable, so Spark can evaluate a null check without computing it.
    timestamp = coalesce(utc_timestamp, timestamp_ntz_literal(_EPOCH))
    day = window(
        timestamp, "1 day", startTime=f"-{EXCHANGE_UTC_OFFSET.seconds} seconds"
    )["end"].cast("date")
    return when(utc_timestamp.isNotNull(), coalesce(day, lit(_EPOCH.date())))


def trading_day_start_utc(day: date) -> Column:
    """Return the earliest UTC feed timestamp that belongs to a trading day."""
    return timestamp_ntz_literal(
        datetime.combine(day, datetime.min.time()) - EXCHANGE_UTC_OFFSET
    )


def to_event_time(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to the ``timestamp`` type that watermarks require."""
    return timestamp_seconds(
        (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    )


def date_to_event_time(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * (24 * 60 * 60))
