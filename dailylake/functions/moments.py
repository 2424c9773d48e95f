"""Parsers for creation timestamps, which arrive in several formats, and date helpers.

A value is parseable if, after trimming spaces, it is a valid date and time formatted as

* `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm:ss[.ffffff]`, or
* `M/d/yyyy`, optionally followed by `H:mm:ss` or `h:mm:ss AM|PM`.

The patterns validate the format and time of day, and Spark's cast validates the date, so invalid
input incurs no exception and results do not depend on the session's time zone or locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailylake.functions.sql import identifier

_YEAR_PATTERN = r"(?!0000)\d{4}"
_MINUTES_SECONDS_PATTERN = r":[0-5]\d:[0-5]\d"
_ISO_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]){_MINUTES_SECONDS_PATTERN}(?:\.\d{{1,6}})?)?\z"
_TIME_12H_PATTERN = rf"(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AP]M"
_TIME_24H_PATTERN = rf"(?:[01]?\d|2[0-3]){_MINUTES_SECONDS_PATTERN}"
_MONTH_FIRST_PATTERN = (
    rf"^\d\d?/\d\d?/{_YEAR_PATTERN}(?: {_TIME_12H_PATTERN}| {_TIME_24H_PATTERN})?\z"
)


def _month_first_to_iso_date(text: str) -> str:
    date_part = f"substring_index({text}, ' ', 1)"
    return f"concat(substr({date_part}, -4), '-', replace(substring_index({text}, '/', 2), '/', '-'))"


def parse_date(column: str) -> Column:
    """Parse the date from a date or timestamp string; return null if it is unparseable."""
    text = f"trim({identifier(column)})"
    return F.expr(
        f"""
        try_cast(CASE WHEN {text} RLIKE r'{_MONTH_FIRST_PATTERN}' THEN {_month_first_to_iso_date(text)}
                      WHEN {text} RLIKE r'{_ISO_PATTERN}' THEN substr({text}, 1, 10) END AS date)"""
    )


def parse_timestamp(column: str) -> Column:
    """Parse a string as a timestamp without time zone; return null if it is unparseable."""
    text = f"trim({identifier(column)})"
    time_part = f"split_part({text}, ' ', 2)"
    hour = f"""try_cast(substring_index({time_part}, ':', 1) AS int) % 12
               + if(endswith({text}, 'PM'), 12, 0)"""
    time_24h = f"if(endswith({text}, 'M'), concat(string({hour}), substr({time_part}, -6)), {time_part})"
    return F.expr(
        f"""
        try_cast(CASE WHEN {text} RLIKE r'{_MONTH_FIRST_PATTERN}'
                      THEN concat({_month_first_to_iso_date(text)}, ' ', {time_24h})
                      WHEN {text} RLIKE r'{_ISO_PATTERN}' THEN {text} END AS timestamp_ntz)"""
    )


def day_folder(column: str) -> Column:
    """Format a date as the zero-padded folder path `YYYY/MM/DD`."""
    return F.expr(f"replace(string({identifier(column)}), '-', '/')")


def date_range(start_column: str, end_column: str) -> Column:
    """Return all dates from `start_column` to `end_column` inclusive, or null if the start is after the end."""
    start_column = identifier(start_column)
    end_column = identifier(end_column)
    return F.expr(
        f"CASE WHEN {start_column} <= {end_column} THEN sequence({start_column}, {end_column}) END"
    )
