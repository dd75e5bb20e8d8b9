"""Date and time expressions that are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:[0-5]\d"


def run_time(timestamp: datetime | None = None) -> datetime:
    """Return the timestamp in UTC, defaulting to the current time. A naive datetime is treated as UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return F.when(text.rlike(f"^{_DATE_PATTERN}"), parse_date_prefix_unchecked(text))


def parse_date_prefix_unchecked(text: Column) -> Column:
    """Like ``parse_date_prefix``, but assumes a valid prefix, so it also accepts forms such as ``2024-1``."""
    return F.substring(text, 1, 10).try_cast("date")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for any other format."""
    suffix = F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), " 00:00:00Z").when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"), "Z"
    )
    return F.concat(text, suffix).try_cast("timestamp")


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, 3_600) * 3_600)


def week_start(date: Column) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def day_block(date: Column | str) -> Column:
    """Return the bitmap bucket of a date. Each bucket covers one weekday over 64 consecutive weeks.

    Use with ``day_bit`` for an exact distinct count of dates: group by bucket, ``bit_or`` the masks and count set bits.
    Partial aggregation reduces a weekly series to one row per 64 weeks before the shuffle.
    """
    epoch_day = F.unix_date(date)
    return F.floor(epoch_day / (7 * 64)) * 7 + F.pmod(epoch_day, F.lit(7))


def day_bit(date: Column | str) -> Column:
    """Return a 64-bit mask with a single bit set at the date's position in its ``day_block``."""
    bit_position = F.pmod(F.floor(F.unix_date(date) / 7), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
