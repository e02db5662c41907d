"""Rating scale, rating-based sentiment, and ratios and percentages with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Rating bounds, sentiment thresholds and display labels.
LOWEST_RATING, HIGHEST_RATING = 1, 5
POSITIVE_FROM = 4
NEUTRAL_RATING = 3
NEGATIVE_UP_TO = 2
RATING_LABELS = {1: "Very Bad", 2: "Bad", 3: "Average", 4: "Good", 5: "Excellent"}


def is_valid_rating(rating: Column) -> Column:
    """Return whether the rating is between 1 and 5 inclusive, or null for a null rating."""
    return rating.between(LOWEST_RATING, HIGHEST_RATING)


def clamp(
    value: Column, lowest: int = LOWEST_RATING, highest: int = HIGHEST_RATING
) -> Column:
    """Clamp a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < lowest, lowest).when(value > highest, highest).otherwise(value)


def sentiment(rating: Column) -> Column:
    """Map ratings of 4 or more to ``Positive``, 3 to ``Neutral`` and the rest, including null, to ``Negative``."""
    return (
        when(rating >= POSITIVE_FROM, "Positive")
        .when(rating == NEUTRAL_RATING, "Neutral")
        .otherwise("Negative")
    )


def rating_label(rating: Column) -> Column:
    """Return the label for a rating, or ``?`` if it is null or out of range."""
    label_exprs = (
        when(rating == value, label) for value, label in RATING_LABELS.items()
    )
    return coalesce(*label_exprs, lit("?"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is 0.

    Uses decimal division because binary floating point rounds ties such as 201 / 200 incorrectly.
    """
    quotient = try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(quotient, scale).cast("double")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(part * 100, total, 1)
