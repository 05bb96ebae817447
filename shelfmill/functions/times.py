"""UTC date and timestamp functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    regexp_replace,
    schema_of_variant,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    when,
)

_HOUR = 3600
_DAY = 24 * _HOUR


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / _DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / _HOUR) * _HOUR)


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return trunc(utc_day(timestamp), "week")


def utc_midnight(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * _DAY)


def parse_timestamp(text: Column) -> Column:
    """Parse epoch milliseconds or an ISO 8601 string, assuming UTC if no offset is given.

    Any other non-null input raises an error.
    """
    with_time = regexp_replace(text, r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})\z", "$1T00:00")
    with_seconds = regexp_replace(with_time, r"([T ][0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    with_offset = regexp_replace(with_seconds, r"([T ][0-9:.]+)\z", "$1Z")
    return (
        when(text.isNull(), None)
        .when(text.rlike(r"\A-?[0-9]+\z"), timestamp_millis(text.cast("long")))
        .when(try_to_timestamp(with_offset).isNotNull(), try_to_timestamp(with_offset))
        .otherwise(_raise_invalid_timestamp(text))
    )


def parse_json_timestamp(value: Column) -> Column:
    """Apply :func:`parse_timestamp` to a variant holding a JSON integer, string or null."""
    text = value.cast("string")
    is_supported_type = text.isNull() | schema_of_variant(value).isin(
        "BIGINT", "STRING"
    )
    return when(is_supported_type, parse_timestamp(text)).otherwise(
        _raise_invalid_timestamp(text)
    )


def _raise_invalid_timestamp(text: Column) -> Column:
    return raise_error(concat(lit("Not a time: "), text))
