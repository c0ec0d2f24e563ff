"""Date and time parsing and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The only accepted feed formats: 2025-01-31 and 2025-01-31T21:30:00.000Z.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def parse_date(text: Column | str) -> Column:
    """Parse a date in the feed's format; return null for other formats or invalid dates."""
    text = _to_column(text)
    # A cast is much cheaper than format-based parsing but accepts many formats, hence the regex.
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp in the feed's format; return null for other formats or invalid times."""
    text = _to_column(text)
    # Fast path: nearly all timestamps are whole seconds. When these checks pass, the cast accepts
    # no other format, and they take a third as long as the regex.
    is_common_format = (
        text.endswith(".000Z")
        & (F.octet_length(text) == 24)
        & (F.instr(text, "-") == 5)
        & (F.instr(text, "T") == 11)
        & ~text.startswith("0000")
    )
    return F.when(
        is_common_format | text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, with both truncated to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by DST transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def to_local_timestamp(timestamp: Column | str, tz: str = "UTC") -> Column:
    """Convert a timestamp to wall-clock time in ``tz``, as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return (
        utc_ntz if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or Sunday."""
    return F.weekday(day) >= 5
