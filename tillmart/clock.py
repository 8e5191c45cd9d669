"""Helpers for the as-of timestamp that a job uses as "now".

Ages, audit columns and freshness depend on the run timestamp, so every job takes it as an
argument. This makes reruns and backfills reproducible.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Predefined queries report as of the ISO timestamp in this config key, or the default if unset.
REPORTING_TIME_SETTING = "spark.tillmart.reportingTime"
DEFAULT_REPORTING_TIME = datetime(2024, 1, 31, tzinfo=timezone.utc)


def get_reporting_time(spark: SparkSession) -> datetime:
    """Return the session's as-of timestamp for predefined queries."""
    configured_time = spark.conf.get(REPORTING_TIME_SETTING, None)
    return (
        to_utc(datetime.fromisoformat(configured_time))
        if configured_time
        else DEFAULT_REPORTING_TIME
    )


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)
