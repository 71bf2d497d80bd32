"""UTC date and time arithmetic on epoch seconds, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 86400
ONE_HOUR = timedelta(hours=1)
# An hourly window closes 15 minutes after it ends, by which time late snapshots have normally arrived.
HOUR_CLOSE_OFFSET_S = HOUR_S + 15 * 60


def epoch_period_index(timestamp: Column | str, period_s: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_s)


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(epoch_period_index(timestamp, HOUR_S) * HOUR_S)


def fetch_hour() -> Column:
    """Return ``fetch_time`` truncated to the hour, as the ``heure`` column of the hourly reports."""
    return hour_start("fetch_time").alias("heure")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_period_index(timestamp, DAY_S).cast("int"))


def traffic_date(timestamp: Column | str = "fetch_time") -> Column:
    """Return the UTC date as the ``traffic_date`` column of the daily reports."""
    return utc_date(timestamp).alias("traffic_date")


def enclosing_periods(timestamp: Column | str) -> Column:
    """Return an array of (period, period_start) structs for the hour, day and month containing ``timestamp``."""
    date = utc_date(timestamp)
    starts = {
        "hour": hour_start(timestamp),
        "day": _utc_day_start(date),
        "month": _utc_day_start(F.trunc(date, "month")),
    }
    return F.array(
        *(
            F.struct(F.lit(name).alias("period"), start.alias("period_start"))
            for name, start in starts.items()
        )
    )


def _utc_day_start(date: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY_S)


def partition_keys(timestamp: Column | str) -> list[Column]:
    """Return the year, month, day and hour partition columns for ``timestamp``."""
    date = utc_date(timestamp)
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.pmod(epoch_period_index(timestamp, HOUR_S), 24).cast("int").alias("hour"),
    ]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC, regardless of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.to_csv(F.struct(timestamp_ntz), {"timestampNTZFormat": pattern})


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def utc_timestamp_lit(dt: datetime) -> Column:
    return F.lit(as_utc(dt))


def truncate_to_hour(dt: datetime) -> datetime:
    return as_utc(dt).replace(minute=0, second=0, microsecond=0)


def hour_range(start: datetime, end: datetime) -> list[datetime]:
    """Return hourly timestamps from ``start`` to ``end`` inclusive, after truncating both to the hour."""
    start, end = truncate_to_hour(start), truncate_to_hour(end)
    if end < start:
        raise ValueError(f"The range of hours ends ({end}) before it starts ({start}).")
    return [
        start + offset * ONE_HOUR for offset in range((end - start) // ONE_HOUR + 1)
    ]
