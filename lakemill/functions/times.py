"""Timestamp helpers. All timestamps are TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

# The ERP system uses the epoch as a sentinel for unset timestamps.
EPOCH = datetime(1970, 1, 1)

# Fixed UTC offset of plant local time, with no daylight saving.
PLANT_OFFSET_HOURS = 3

_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{3})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)

# Matches a time of day followed by a UTC offset or time zone name.
_TIME_ZONE_PATTERN = r":\d\d(?:\.\d*)?\s*[-+A-Za-z]"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in the tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(value: datetime) -> Column:
    """Build a timestamp literal that scans can use for file skipping and partition pruning."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def is_unset(timestamp: Column) -> Column:
    """Return whether a timestamp equals the "unset" sentinel, or null if it is null."""
    return timestamp == time_literal(EPOCH)


def due_date(confirmed: Column, requested: Column) -> Column:
    """Return the confirmed date, or the requested date if it is the "unset" sentinel. Nulls are preserved."""
    return F.when(is_unset(confirmed), requested).otherwise(confirmed)


def clamp_to_earliest(timestamp: Column, earliest: datetime) -> Column:
    """Clamp a timestamp to be no earlier than `earliest`. Unlike `greatest`, this preserves nulls."""
    lower_bound = time_literal(earliest)
    return F.when(timestamp < lower_bound, lower_bound).otherwise(timestamp)


def to_plant_time(timestamp: Column) -> Column:
    """Convert a UTC timestamp to plant local time. The "unset" sentinel is shifted too."""
    return timestamp + F.expr(f"INTERVAL {PLANT_OFFSET_HOURS} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(19,6)")


def as_utc(column: Column, data_type: DataType) -> Column:
    """Convert a column to UTC TIMESTAMP_NTZ at full precision. Strings with no offset or zone are treated as UTC."""
    if data_type not in (StringType(), TimestampType()):
        return column.cast("timestamp_ntz")
    utc_timestamp = time_literal(EPOCH) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(column.cast("timestamp"))
    if data_type == TimestampType():
        return utc_timestamp
    return F.when(column.rlike(_TIME_ZONE_PATTERN), utc_timestamp).otherwise(
        column.cast("timestamp_ntz")
    )


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a UTC timestamp, returning null for other formats and invalid dates.

    Also accepts a `T` separator, optional milliseconds, and a trailing `Z` or an offset such as `+02:00`.
    """
    local_time = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    offset = F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, 2), F.lit(""))
    return local_time - F.coalesce(
        offset.cast("interval hour to minute"), F.expr("INTERVAL '0:00' HOUR TO MINUTE")
    )


def format_time(timestamp: Column) -> Column:
    """Write a time like `2024-01-16T01:30:00.000Z`, cut to milliseconds.

    `date_format` would pass through the session's zone and move times that fall in a daylight-saving gap.
    """
    text = timestamp.cast("string")
    seconds = F.translate(F.substring_index(text, ".", 1), " ", "T")
    milliseconds = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 3, "0")
    return F.concat(seconds, F.lit("."), milliseconds, F.lit("Z"))
