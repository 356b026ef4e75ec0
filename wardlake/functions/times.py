"""Timestamp and date partition helpers. All calculations use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from wardlake.functions.basics import ColumnOrName, as_column
from wardlake.schemas import DAY_COLUMNS

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, returning null for any other input. Assume UTC if there is no offset.

    A plain cast would also accept '2025', '12:30' or a time zone name, and would apply the session time zone.
    """
    text = as_column(text)
    with_offset = when(text.rlike(rf"\A{_LOCAL_TIME}{_ZONE}\z"), text)
    return with_offset.when(
        text.rlike(rf"\A{_LOCAL_TIME}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp_ltz")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a 'YYYY-MM-DD' date, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE}\z"), text).try_cast("date")


def _floor_epoch_seconds(timestamp: ColumnOrName, interval_seconds: int) -> Column:
    epoch_seconds = unix_seconds(timestamp)
    return epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))


def window_start(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Return the start of the tumbling window of the given length that contains the timestamp."""
    return timestamp_seconds(_floor_epoch_seconds(timestamp, window_seconds))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        (_floor_epoch_seconds(timestamp, SECONDS_PER_DAY) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month as 'YYYY-MM'."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from start to end in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_one_month(timestamp: ColumnOrName) -> Column:
    """Add one calendar month, preserving the UTC time of day and clamping to the last day of a shorter month."""
    start_date = utc_date(timestamp)
    days_to_add = datediff(add_months(start_date, 1), start_date).cast("long")
    return timestamp_micros(
        unix_micros(timestamp) + days_to_add * SECONDS_PER_DAY * MICROS_PER_SECOND
    )


def date_partition_columns(date_col: ColumnOrName) -> dict[str, Column]:
    """Return a date's zero-padded year, month and day string columns, for use with ``withColumns``."""
    date_str = as_column(date_col).cast("string")
    return {
        "year": substring(date_str, 1, 4),
        "month": substring(date_str, 6, 2),
        "day": substring(date_str, 9, 2),
    }


def partition_path(
    partition: Column | None = None, partition_cols: tuple[str, ...] = DAY_COLUMNS
) -> Column:
    """Build a path such as 'year=Y/month=M/day=D' from the row's columns or from the fields of a struct."""
    values = {
        name: col(name) if partition is None else partition[name]
        for name in partition_cols
    }
    return concat_ws(
        "/", *(concat_ws("", lit(f"{name}="), value) for name, value in values.items())
    )


def timestamp_literal(dt: datetime) -> Column:
    return lit(as_utc(dt))


def utc_now() -> datetime:
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_iso_timestamp(dt: datetime) -> str:
    """Format a datetime as ISO 8601 in UTC without an offset, as used in request rows and audit logs."""
    return as_utc(dt).replace(tzinfo=None).isoformat()


def date_to_partition(partition_date: date) -> tuple[str, ...]:
    return tuple(partition_date.isoformat().split("-"))


def list_date_partitions(start_date: date, end_date: date) -> list[tuple[str, ...]]:
    """Return the daily partitions in an inclusive date range."""
    return [
        date_to_partition(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]


def date_of(partition: tuple[str | None, ...]) -> date | None:
    """Parse a (year, month, day) partition as a date, returning None if it is invalid or not zero-padded."""
    try:
        partition_date = date(*map(int, partition))
    except (TypeError, ValueError, OverflowError):
        return None
    return (
        partition_date
        if date_to_partition(partition_date) == tuple(partition)
        else None
    )
