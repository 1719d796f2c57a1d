"""UTC timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01T00:00:00Z"
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# An ISO 8601 UTC timestamp with up to nine fractional digits.
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?Z\z"
)

# Other timestamp formats used by producers: space separator, UTC offset, no time zone, or epoch milliseconds.
_LENIENT_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?\z"
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"

# JSON read/write options that preserve microsecond precision. Spark's default format truncates to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO 8601 string with an explicit time zone."""
    return F.lit(text).cast("timestamp")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the period of length `duration` that contains `timestamp`. Period 0 starts at the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(duration_to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `duration`."""
    return F.timestamp_micros(
        period_index(timestamp, duration) * duration_to_micros(duration)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from `start` to `end`, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_instant(text: Column) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.f]Z` at millisecond precision. Return null for other formats and invalid dates."""
    truncated_timestamp = F.timestamp_millis(F.unix_millis(text.try_cast("timestamp")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), truncated_timestamp)


def parse_lenient_timestamp(text: Column) -> Column:
    """Parse like `parse_instant`, but also accept the other known producer formats. The time zone defaults to UTC."""
    zoned_text = F.when(text.rlike(r"(?:Z|[+-]\d\d:\d\d)\z"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    parsed_millis = F.when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN),
        F.unix_millis(zoned_text.try_cast("timestamp")),
    )
    return F.timestamp_millis(
        parsed_millis.when(text.rlike(_EPOCH_MILLIS_PATTERN), text.cast("bigint"))
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC with three fractional digits, omitted if they are all zero."""
    seconds = period_index(timestamp, timedelta(seconds=1))
    timestamp_ntz = F.expr(_EPOCH_NTZ_SQL) + F.expr("INTERVAL 1 SECOND") * seconds
    millis = F.pmod(F.unix_millis(timestamp), F.lit(1000))
    fraction = F.when(millis == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(millis.cast("string"), 3, "0"))
    )
    return F.concat(
        F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T")),
        fraction,
        F.lit("Z"),
    )
