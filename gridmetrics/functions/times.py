"""Parse, format and bucket timestamps. The session time zone must be UTC."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.functions.numeric import as_column

MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# UTC offset of the utility's local time.
LOCAL_OFFSET = timedelta(hours=12)

# Spark's cast also accepts bare years, dates, times and zone names, so validate the format first.
_ISO_TIMESTAMP_PATTERN = (
    r"^ *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)? *\z"
)
_UTC_OFFSET = "+00:00"
_CANONICAL_FORMAT = f"YYYY-MM-DDThh:mm:ss.ffffff{_UTC_OFFSET}"

# Epoch seconds of 0001-01-01 and 10000-01-01, the range representable with four-digit years.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), timezone.utc)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""
    text = as_column(text)
    raw = text.cast("binary")
    # The usual +00:00 offset matches the session time zone, so strip it to avoid a zone lookup per row.
    well_formed = F.when(
        _has_canonical_format(raw),
        F.substring(raw, 1, _CANONICAL_FORMAT.index("+")).cast("string"),
    ).when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.substring_index(text, _UTC_OFFSET, 1))
    return well_formed.try_cast("timestamp")


def _has_canonical_format(raw: Column) -> Column:
    """Check for the canonical format used by nearly all timestamps, at a fraction of the regex's cost.

    Once three separators and an all-digit fraction are verified, the cast rejects any other malformed input.
    """
    matches = (F.length(raw) == len(_CANONICAL_FORMAT)) & raw.cast("string").endswith(
        _UTC_OFFSET
    )
    for separator in "-T.":
        matches &= F.substring(raw, _CANONICAL_FORMAT.index(separator) + 1, 1) == F.lit(
            separator.encode()
        )
    # Pad the fraction with a digit on each side so that a sign or space fails the integer cast.
    fraction = F.concat(
        F.lit(b"1"),
        F.substring(
            raw, _CANONICAL_FORMAT.index("f") + 1, _CANONICAL_FORMAT.count("f")
        ),
        F.lit(b"1"),
    )
    return matches & fraction.cast("string").try_cast("int").isNotNull()


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert fractional epoch seconds to a timestamp at the nearest microsecond, or null outside years 1-9999."""
    seconds = as_column(seconds)
    whole_seconds = F.floor(seconds)
    micros = F.floor((seconds - whole_seconds) * 1e6 + 0.5)
    in_range = (seconds >= _FIRST_SECOND) & (seconds < _END_SECOND)
    return F.when(in_range, F.timestamp_micros(whole_seconds * 1_000_000 + micros))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with offset +00:00 and six fractional digits, omitted for whole seconds."""
    text = F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.replace(text, F.lit(".000000"), F.lit(""))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the inclusive start of the epoch-aligned, half-open bucket containing ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def bucket_end(timestamp: Column | str, width: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned, half-open bucket containing ``timestamp``."""
    return shift_timestamp(bucket_start(timestamp, width), width)


def to_local_time(timestamp: Column | str, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Shift a UTC timestamp by ``offset`` so that its date and time fields reflect local time."""
    return shift_timestamp(timestamp, offset)


def format_local_time(timestamp: Column | str, zone: str) -> Column:
    """Format a timestamp as local time in ``zone``, e.g. '2025-08-30 13:05:00'."""
    return F.date_format(F.from_utc_timestamp(timestamp, zone), "yyyy-MM-dd HH:mm:ss")


def is_weekend(local_time: Column | str) -> Column:
    """Check whether a local timestamp falls on a Saturday or Sunday."""
    return F.weekday(local_time) >= 5
