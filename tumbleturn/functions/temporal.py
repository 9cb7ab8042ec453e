"""Parse manually entered dates and times, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tumbleturn.functions.text import trimmed

# Accepted formats. Spark's built-in parsers are too lenient: they accept "2025" as a date.
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_AFTER_HOUR = r":[0-5][0-9](?::[0-5][0-9])?"
_DATE = rf"\A{_DAY}(?:[ T]{_CLOCK})?\z"
_TIME_24_HOUR = rf"\A(?:[01]?[0-9]|2[0-3]){_AFTER_HOUR}\z"
_TIME_12_HOUR = rf"\A(?:0?[1-9]|1[0-2]){_AFTER_HOUR} [AaPp][Mm]\z"
_TIME_WITH_DAY = rf"\A{_DAY} {_CLOCK}\z"


def parsed_date(text: Column | str) -> Column:
    """Parse a date from ``yyyy-MM-dd`` with an optional time of day; return null if invalid."""
    value = trimmed(text)
    return F.when(value.rlike(_DATE), value.try_cast("date"))


def iso_date(text: Column | str) -> Column:
    """Return the result of :func:`parsed_date` as a ``yyyy-MM-dd`` string."""
    return parsed_date(text).cast("string")


def clock_time(text: Column | str) -> Column:
    """Normalise a time of day to a sortable ``HH:mm:ss`` string; return null if invalid.

    Accepts ``17:45``, ``17:45:00``, ``5:45 PM``, ``5:45:00 pm`` and ``1900-01-01 17:45:00``.
    """
    value = trimmed(text)
    hour = F.substring_index(value, ":", 1).try_cast("int")
    pm_offset = F.when(F.upper(value).endswith("PM"), 12).otherwise(0)
    minutes_seconds = F.rpad(
        F.regexp_extract(value, _AFTER_HOUR, 0), len(":mm:ss"), ":00"
    )

    def format_time(hour_of_day: Column) -> Column:
        return F.concat(F.lpad(hour_of_day.cast("string"), 2, "0"), minutes_seconds)

    return (
        F.when(value.rlike(_TIME_24_HOUR), format_time(hour))
        .when(value.rlike(_TIME_12_HOUR), format_time(hour % 12 + pm_offset))
        .when(
            value.rlike(_TIME_WITH_DAY) & parsed_date(text).isNotNull(),
            F.substring_index(value, " ", -1),
        )
    )
