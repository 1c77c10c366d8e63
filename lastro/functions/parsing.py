"""Strict parsers for string columns. Each returns null for invalid input and never raises.

Spark's casts are more permissive than these formats (`NaN`, `1d`, `2024-1-5`, trailing text), so a
regex guards every cast. None of the parsers depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    regexp_replace,
    substring,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"^{_YEAR}-\d\d-\d\d\z"
_TIMESTAMP = rf"^{_YEAR}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_DAY_FIRST_DATE = rf"^(\d\d?)/(\d\d?)/({_YEAR})\z"

_EPOCH = date(1970, 1, 1)
_FIRST_TWO_DIGIT_YEAR_OF_1900S = "69"


def present(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def number(text: Column) -> Column:
    """Parse a finite number, allowing a decimal point, an exponent and surrounding spaces."""
    value = when(text.rlike(_NUMBER), text).try_cast("double")
    # Zero times infinity is NaN. Avoiding a branch lets Spark evaluate `value` only once.
    return nanvl(value + 0 * value, lit(None))


def whole_number(text: Column) -> Column:
    """Parse a number with no fractional part as a long."""
    value = number(text)
    return when(value % 1 == 0, value.try_cast("long"))


def iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def leading_iso_date(text: Column) -> Column:
    """Parse the date prefix of a timestamp, returning its local date regardless of UTC offset."""
    return iso_date(substring(text, 1, 10))


def day_first_date(text: Column) -> Column:
    """Parse a day-first date such as `5/1/2024` or `05/01/2024`."""
    reordered = regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST_DATE), reordered.try_cast("date"))


def month_of(text: Column) -> Column:
    """Parse `yyyy-MM`, an ISO date or a day-first date, truncating to the start of the month."""
    day = coalesce(
        iso_date(concat(text, lit("-01"))), iso_date(text), day_first_date(text)
    )
    return trunc(day, "month")


def day_of_time(text: Column) -> Column:
    """Extract the date from a timestamp in strict `yyyy-MM-dd HH:mm:ss` format."""
    return when(text.rlike(_TIMESTAMP), substring(text, 1, 10).try_cast("date"))


def with_century(text: Column) -> Column:
    """Expand a timestamp's two-digit year: 69 to 99 become 19xx and the rest 20xx."""
    century = when(text >= _FIRST_TWO_DIGIT_YEAR_OF_1900S, "19").otherwise("20")
    return concat(century, text)


def epoch_seconds(text: Column) -> Column:
    """Convert a UTC timestamp accepted by `day_of_time` to Unix epoch seconds."""
    return unix_seconds(concat(text, lit("Z")).try_cast("timestamp"))


def day_of_epoch(text: Column, ticks_per_second: int = 1) -> Column:
    """Convert integer ticks since the Unix epoch to a UTC date within the years 1 to 9999."""
    ticks = text.try_cast("double")
    per_day = SECONDS_PER_DAY * ticks_per_second
    lower = (date.min - _EPOCH).days * per_day
    upper = ((date.max - _EPOCH).days + 1) * per_day - 1
    is_valid = text.rlike(_NUMBER) & (ticks % 1 == 0) & ticks.between(lower, upper)
    return when(is_valid, date_from_unix_date(floor(ticks / per_day).cast("int")))
