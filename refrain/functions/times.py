"""Timestamp parsing, formatting and epoch-aligned periods. Always UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# yyyy-MM-dd HH:mm:ss with optional fractional seconds. Spark's cast alone would accept many other formats.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` string, returning null for other formats or invalid timestamps."""
    return F.when(
        F.rlike(text, F.lit(_TIMESTAMP_PATTERN)),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_external_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string with up to nine fractional digits, or 13-digit epoch milliseconds.

    Timestamps without an offset are treated as UTC. Values without a complete time of day return null.
    """
    datetime_pattern = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
    return (
        F.when(
            text.rlike(rf"{datetime_pattern}\z"),
            F.concat(text, F.lit("Z")).try_cast("timestamp"),
        )
        .when(
            text.rlike(rf"{datetime_pattern}(?:Z|[+-]\d\d:\d\d)\z"),
            text.try_cast("timestamp"),
        )
        .when(text.rlike(r"\A\d{13}\z"), F.timestamp_millis(text.try_cast("bigint")))
    )


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, always with six fractional digits."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    whole_seconds = F.timestamp_add("SECOND", period_index(ts, 1), epoch).cast("string")
    fraction = F.lpad(
        F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return F.concat(whole_seconds, F.lit("."), fraction)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the ``[start, end)`` period of the given length that contains the timestamp."""
    return F.timestamp_micros(_floor_micros(ts, seconds))


def period_end(ts: Column | str, seconds: int) -> Column:
    """Return the end of the ``[start, end)`` period of the given length that contains the timestamp."""
    return F.timestamp_micros(_floor_micros(ts, seconds) + seconds * MICROS_PER_SECOND)


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the period that contains the timestamp, counted from the epoch."""
    return F.call_function(
        "div", _floor_micros(ts, seconds), F.lit(seconds * MICROS_PER_SECOND)
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def add_seconds(ts: Column | str, seconds: int | Column) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def _floor_micros(ts: Column | str, seconds: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
