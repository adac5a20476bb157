"""Timestamp arithmetic on epoch microseconds, in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_YEAR_10000 = 253_402_300_800

_ZONE = r"(Z|[+-]\d\d(?::?\d\d)?)\z"
_COMMON_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}"
_NO_SECONDS_PATTERN = rf"(T\d\d:?\d\d){_ZONE}"
_ISO_TIMESTAMP_PATTERN = (
    rf"^(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?{_ZONE}"
)


def seconds_to_micros(seconds: Column | int) -> Column:
    """Convert whole seconds to microseconds."""
    return F.lit(seconds).cast("long") * MICROS_PER_SECOND


def floor_time(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``seconds``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, seconds_to_micros(seconds))
    )


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add whole seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds_to_micros(seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a whole-second timestamp, or null outside the years 1970 to 9999."""
    in_range = (seconds > -1) & (seconds < _YEAR_10000)
    return F.when(in_range, F.timestamp_seconds(seconds.cast("long")))


def from_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset. Return null for any other input."""
    with_seconds = F.regexp_replace(text, _NO_SECONDS_PATTERN, "$1:00$2")
    reformatted = F.regexp_replace(
        with_seconds, _ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    normalized = F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), reformatted
    )
    return normalized.try_cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + F.unix_seconds(timestamp) * F.expr("INTERVAL 1 SECOND")).cast(
        "string"
    )


def explode_time_buckets(timestamp: ColumnOrName) -> Column:
    """Explode a timestamp into ``(grain, bucket_start)`` rows for its minute, hour and day."""
    buckets = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time(timestamp, seconds).alias("bucket_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return F.inline(F.array(*buckets))
