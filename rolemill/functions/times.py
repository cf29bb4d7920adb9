"""UTC timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset; null if invalid."""
    with_offset = (
        F.when(text.rlike(rf"{_DATE_TIME}{_OFFSET}\z"), text)
        .when(text.rlike(rf"{_DATE_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp_ltz")


def _to_utc_timestamp_ntz(time: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch)


def utc_date(time: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return _to_utc_timestamp_ntz(time).cast("date")


def utc_week_start(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing `time`."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))


def iso_text(time: Column | str) -> Column:
    """Format as ISO 8601, e.g. 2025-01-31T09:00:00+00:00, with six fractional digits if nonzero."""
    formatted = F.translate(_to_utc_timestamp_ntz(time).cast("string"), " ", "T")
    padded = F.rpad(formatted, F.instr(formatted, ".") + 6, "0")
    return F.concat(
        F.when(formatted.contains("."), padded).otherwise(formatted), F.lit("+00:00")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` precedes `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods, rather than calendar days, between two timestamps."""
    return F.call_function(
        "div", micros_between(start, end), F.lit(MICROS_PER_DAY)
    ).cast("int")


def add_days(time: Column | str, days: int) -> Column:
    """Add exact 24-hour periods, regardless of daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(time) + days * MICROS_PER_DAY)
