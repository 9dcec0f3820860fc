"""Zoneless timestamp parsing and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The API's hourly time format: zoneless ISO date and time to the minute, e.g. 2024-01-01T00:00.
ISO_MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def is_iso_minute(text: Column) -> Column:
    """True when the text is a valid 'YYYY-MM-DDTHH:MM' date and time."""
    return text.rlike(ISO_MINUTE_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def parse_iso_minute(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM' text to TIMESTAMP_NTZ; anything else is NULL."""
    return F.when(text.rlike(ISO_MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from start to end, for zoneless timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal built from the value's text, so no time zone is ever applied."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
