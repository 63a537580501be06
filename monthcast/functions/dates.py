"""Date parsing, bucketing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, month and year separated by / or -. The second alternative matches any other text and leaves
# the three capture groups empty. Spark's built-in parsers are too lenient, e.g. about padding.
_DAY_FIRST_PATTERN = (
    r"(?s)\A(?:([0-9]{1,2})[/-]([0-9]{1,2})[/-](?!0000)([0-9]{4})|.*)\z"
)
_MONTH_KEY_PATTERN = r"\A[0-9]{4}(?:0[1-9]|1[0-2])\z"


def parse_day_first(text: Column | str) -> Column:
    """Parse a day-first date, e.g. ``5/3/2023`` or ``05-03-2023`` as 5 March; null if invalid."""
    year_first = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.nullif(year_first, F.lit("--")).try_cast("date")


def null_if_too_long_for_date(text: Column) -> Column:
    """Return the text, or null if it is too long for ``parse_day_first`` to parse."""
    return F.when(F.octet_length(text) <= len("dd/MM/yyyy"), text)


def week_of_month(day: Column | str) -> Column:
    """Return ``S1`` (days 1-7) through ``S4`` (days 22-28), or ``S5`` for later days and nulls."""
    week = F.ceil(F.dayofmonth(day) / 7)
    return F.concat(F.lit("S"), F.coalesce(week, F.lit(5)).cast("string"))


def weekday_number(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def days_to_month_end(day: Column | str) -> Column:
    """Return the number of days until the last day of the month (0 to 30)."""
    return F.datediff(F.last_day(day), day)


def month_key(day: Column | str) -> Column:
    """Format a date as a ``yyyyMM`` month key."""
    return F.date_format(day, "yyyyMM")


def is_month_key(text: Column) -> Column:
    """Check whether the text is a valid ``yyyyMM`` key; false for null."""
    return F.coalesce(text.rlike(_MONTH_KEY_PATTERN), F.lit(False))


def month_number(key: Column) -> Column:
    """Convert a ``yyyyMM`` key to a month index that is consecutive across year boundaries."""
    return key.substr(1, 4).cast("int") * 12 + key.substr(5, 2).cast("int")


def month_partition(key: Column) -> Column:
    """Return the partition value for a month key.

    Malformed and null keys go to the ``other`` partition. This bounds the partition count by the
    number of months and avoids empty strings, which a partition directory name cannot represent.
    """
    return F.when(is_month_key(key), key).otherwise("other")


def hour_start(moment: Column) -> Column:
    """Truncate a wall-clock timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a DST gap.
    """
    midnight = moment.cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(moment), midnight)


def format_timestamp(moment: Column) -> Column:
    """Format a wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(moment.cast("timestamp_ntz").cast("string"), ".", 1)


def calendar_columns(run_date: Column) -> dict[str, Column]:
    """Return the dates and date keys derived from ``run_date``, keyed by column name."""
    last_closed_day = F.date_sub(run_date, 1)
    return {
        "reference_date": last_closed_day,
        "month_end": F.last_day(last_closed_day),
        "days_remaining": days_to_month_end(last_closed_day),
        "run_key": F.date_format(run_date, "yyyyMMdd"),
        "run_label": F.date_format(run_date, "dd/MM/yyyy"),
        "month_key": month_key(run_date),
        "previous_month_key": month_key(F.add_months(run_date, -1)),
        "reference_text": F.date_format(last_closed_day, "yyyy-MM-dd"),
    }
