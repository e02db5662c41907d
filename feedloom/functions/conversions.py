"""Strict string conversions. Invalid values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr

# Accepted formats for integers, year-month-day dates and email addresses.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def to_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Values that overflow ``integer_type`` become null."""
    return regexp_substr(text, lit(INTEGER_PATTERN)).try_cast(integer_type)


def to_date(text: Column) -> Column:
    """Parse a valid calendar date with a four-digit year. Zero-padding of month and day is optional."""
    return regexp_substr(text, lit(DATE_PATTERN)).try_cast("date")


def is_email(text: Column) -> Column:
    """Check that the text has exactly one ``@``, a dot inside the domain and no Unicode whitespace."""
    return text.rlike(EMAIL_PATTERN)
