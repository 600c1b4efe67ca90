"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(date_col, "month")


def month_timestamp(date_col: Column | str) -> Column:
    """Return the start of the month as ``timestamp_ntz``, for the marts' ``month`` column."""
    return month_start(date_col).cast("timestamp_ntz")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates; 0 if both are in the same month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def audit_timestamp(run_time: datetime | None = None) -> Column:
    """Return one timestamp literal for all of a run's audit rows, defaulting to now in UTC."""
    run_time = run_time or datetime.now(timezone.utc)
    return F.lit(run_time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
