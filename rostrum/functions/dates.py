"""Parsing of scraped dates, and UTC bucketing that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lower,
    split,
    split_part,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rostrum.functions.text import trim_whitespace

# January to December in English, French, Spanish and German.
MONTH_NAMES = (
    "january february march april may june july august september october november december",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    "januar februar märz april mai juni juli august september oktober november dezember",
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TEXTUAL_DATE = r"^[0-9]{1,2} [^ ]+ (?!0000)[0-9]{4}\z"


def parse_date(raw: Column | str) -> Column:
    """Parse dates such as ``2020-01-06`` or ``6 janvier 2020``, ignoring case and surrounding whitespace.

    Return null for unsupported formats and invalid dates.
    """
    text = trim_whitespace(raw)
    day, month_name, year = (
        split_part(text, lit(" "), lit(part)) for part in (1, 2, 3)
    )
    month_position = array_position(
        split(lit(" ".join(MONTH_NAMES)), " "), lower(month_name)
    )
    # An unknown month name has position 0 and maps to month 0, so the cast returns null.
    month = (month_position - 1) % 12 + 1
    iso = when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_TEXTUAL_DATE), concat_ws("-", year, month, day)
    )
    return iso.try_cast("date")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)
