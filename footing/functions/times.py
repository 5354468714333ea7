"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if the time of day or UTC offset is missing."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def time_bucket_index(time: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing ``time``, counted from the Unix epoch."""
    epoch_micros = unix_micros(time)
    bucket_micros = lit(to_micros(bucket_size))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket_index`."""
    return timestamp_micros(bucket_index * to_micros(bucket_size))


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_monday(time: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing ``time``."""
    return trunc(utc_date(time), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)
