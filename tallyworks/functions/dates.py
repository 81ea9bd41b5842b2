"""Parse manually entered dates and service timestamps, and derive calendar buckets."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hour,
    lit,
    minute,
    regexp_replace,
    timestamp_add,
    trim,
    trunc,
    try_to_date,
    unix_micros,
    when,
)

# Date formats used in the manually maintained spreadsheets.
MANUAL_ENTRY_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy", "dd/MM/yy")

# ISO 8601 extended or basic format, with hour, minute, second or fractional-second precision.
ISO_INSTANT = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def parse_date(text: Column, formats: Sequence[str] = MANUAL_ENTRY_FORMATS) -> Column:
    """Parse trimmed text as a date in one of the numeric ``formats``, or return null.

    Each format is tried only on text that matches its regex. This prevents partial matches and avoids
    a failed parse per row and format. Two-digit years are read as 20yy.
    """
    trimmed = trim(text)
    return coalesce(
        *(
            when(trimmed.rlike(_format_to_regex(fmt)), try_to_date(trimmed, fmt))
            for fmt in formats
        )
    )


def _format_to_regex(date_format: str) -> str:
    without_year_zero = re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
    return r"\A" + re.sub("[yMdHms]", r"\\d", without_year_zero) + r"\z"


def utc_clock_time(text: Column) -> Column:
    """Parse an ISO 8601 instant as a UTC ``timestamp_ntz``, regardless of session time zone; null if invalid."""
    normalized = regexp_replace(
        regexp_replace(text, ISO_INSTANT, "$1-$2-$3T$4:$5:$6.$70$8"), ":(?=[:.])", ":00"
    )
    instant = when(text.rlike(ISO_INSTANT), normalized.try_cast("timestamp_ltz"))
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(timestamp) * 60 + minute(timestamp)
