"""Calendar expressions. Reports group on month numbers and format only the aggregated rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    substring_index,
    to_date,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_label(date_col: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2024-03``."""
    return substring_index(to_date(date_col).cast("string"), "-", 2)


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a ``month_number`` value."""
    return add_months(make_date(lit(0), lit(1), lit(1)), month_index)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
