"""Date and time expressions that are independent of the session time zone.

Shop timestamps are timezone-naive and represent UTC. Several Spark functions (``date_trunc``,
``unix_timestamp``, ``timestampdiff``) implicitly convert them to the session time zone, which
shifts values around daylight-saving transitions. These expressions avoid those functions.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.clock import to_utc

SECONDS_PER_DAY = 86_400
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (to_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def timestamp_lit(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp`` literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return from_epoch_micros(F.lit(epoch_micros(dt)))


def utc_date_lit(dt: datetime) -> Column:
    """Return the UTC date of a datetime as a literal."""
    return F.lit(to_utc(dt).date().isoformat()).cast("date")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def utc_midnight(date: Column) -> Column:
    """Return the ``timestamp`` for midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two ``timestamp_ntz`` values, rounded down."""
    return F.floor((end - start).cast("decimal(24,6)")).cast("bigint")


def completed_years_sql(start: str, end: str) -> str:
    """Return SQL for the completed years between two dates, negative if ``start`` is later.

    Dates encoded as yyyymmdd integers differ by 10,000 per full year. With this encoding, a
    29 February anniversary falls on 1 March in non-leap years.
    """

    def date_to_int_sql(date_expr: str) -> str:
        return f"(year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr}))"

    return f"CAST(({date_to_int_sql(end)} - {date_to_int_sql(start)}) div 10000 AS int)"


def weekday_from_sunday_sql(date_expr: str) -> str:
    """Return SQL for the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"dayofweek({date_expr}) - 1"


def season_sql(date_expr: str) -> str:
    """Return SQL for a date's season name. Seasons span three months; winter starts in December."""
    return f"get(array{SEASONS}, CAST(month({date_expr}) % 12 div 3 AS int))"
