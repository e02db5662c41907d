"""Validate feed records. Every rule runs on every record, so a reject lists all of its reasons.

All three feeds share one output schema, ``VALIDATED_COLUMN_TYPES``: one row per record, plus a
placeholder row with a null ``record_number`` for each skipped or empty file.
"""

from collections.abc import Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, nullif, when

from feedloom.execution import fits_broadcast, materialize, evaluate_once, union_all
from feedloom.functions.conversions import is_email, to_date, to_integer
from feedloom.functions.ratings import is_valid_rating
from feedloom.functions.text import null_to_empty, strip
from feedloom.operators.joins import flag_unknown_keys
from feedloom.schemas import EXTERNAL, SOURCES, SURVEY, WEB
from feedloom.sources.external_xml import parse_external_files
from feedloom.sources.survey_csv import SURVEY_FIELDS, parse_survey_files
from feedloom.sources.web_json import parse_web_files

RECORD_ID_COLUMNS = ("file_id", "record_number")

# Rule names. A reject message that quotes a value is prefixed with its rule name.
MISSING_FIELD = "missing field"
INVALID_EMAIL = "invalid email"
RATING_OUT_OF_RANGE = "rating out of range"
INVALID_DATE = "invalid date"
NON_INTEGER_ID = "non-integer customer_id"
UNKNOWN_CUSTOMER = "unknown customer"
RULE_NAMES = (
    MISSING_FIELD,
    INVALID_EMAIL,
    RATING_OUT_OF_RANGE,
    INVALID_DATE,
    NON_INTEGER_ID,
    UNKNOWN_CUSTOMER,
)

VALIDATED_COLUMN_TYPES = {
    "source": "string",
    "file_id": "bigint",
    "file_name": "string",
    "written_at": "timestamp",
    "skip_reason": "string",
    "skip_detail": "string",
    "missing_columns": "string",
    "record_number": "bigint",
    "customer_id": "bigint",
    # Shown in reject messages instead of the customer id, when set.
    "customer_label": "string",
    "name": "string",
    "email": "string",
    "region": "string",
    "rating": "bigint",
    "comments": "string",
    "review_date": "date",
    # The raw customer id (survey) or the full JSON element (web).
    "context": "string",
    "reasons": "string",
    "broken_rules": "string",
}


class Rule(NamedTuple):
    """A row-level validation rule with a name, failure condition and error message."""

    name: str
    broken: Column
    message: Column


def _build_value_rule(
    name: str, applies: Column, passes: Column, raw_value: Column
) -> Rule:
    message = concat(lit(f"{name} '"), raw_value, lit("'"))
    return Rule(name, applies & ~coalesce(passes, lit(False)), message)


def check_required(stripped: Column, message: str) -> Rule:
    """Require the stripped value to be non-null and non-empty."""
    return Rule(MISSING_FIELD, null_to_empty(stripped) == "", lit(message))


def check_email(stripped: Column, raw_value: Column) -> Rule:
    """Require the email, if present, to have a valid format."""
    return _build_value_rule(
        INVALID_EMAIL, raw_value != "", is_email(stripped), raw_value
    )


def check_rating(rating: Column, raw_value: Column, given: Column) -> Rule:
    """Require the rating, if present, to parse as an integer in the valid range."""
    return _build_value_rule(
        RATING_OUT_OF_RANGE, given, is_valid_rating(rating), raw_value
    )


def check_date(parsed_date: Column, raw_value: Column) -> Rule:
    """Require the date, if present, to parse successfully."""
    return _build_value_rule(
        INVALID_DATE, raw_value != "", parsed_date.isNotNull(), raw_value
    )


def check_integer_id(customer_id: Column, raw_value: Column, given: Column) -> Rule:
    """Require the customer id, if present, to parse as an integer."""
    return _build_value_rule(NON_INTEGER_ID, given, customer_id.isNotNull(), raw_value)


def validate_records(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the messages (``reasons``) and names (``broken_rules``) of the rules that each record fails.

    Both columns are semicolon-delimited and are empty for a valid record.
    """
    rules_by_flag = {f"breaks_{index}": rule for index, rule in enumerate(rules)}
    names = (when(col(flag), rule.name) for flag, rule in rules_by_flag.items())
    messages = (when(col(flag), rule.message) for flag, rule in rules_by_flag.items())
    return records.withColumns(
        {flag: rule.broken for flag, rule in rules_by_flag.items()}
    ).select(
        *records.columns,
        concat_ws("; ", *names).alias("broken_rules"),
        evaluate_once(concat_ws("; ", *messages)).alias("reasons"),
    )


@cache
def _build_survey_expressions(
    strict: bool,
) -> tuple[dict[str, Column], dict[str, Column], list[Rule]]:
    """Return the stripped columns, converted columns and rules. Cached to avoid rebuilding them per batch."""
    raw = {field: col(f"{field}_text") for field in SURVEY_FIELDS}
    stripped = {field: col(f"{field}_stripped") for field in SURVEY_FIELDS}
    converted = {
        **{
            field: (stripped if strict else raw)[field]
            for field in ("name", "email", "region")
        },
        "customer_id": to_integer(stripped["customer_id"]),
        "rating": to_integer(stripped["rating"]),
        "comments": stripped["comments"],
        "review_date": to_date(stripped["review_date"]),
        "context": raw["customer_id"],
    }
    required_fields = (
        SURVEY_FIELDS if strict else ("customer_id", "rating", "review_date")
    )
    rules = [
        check_required(stripped[field], f"empty field '{field}'")
        for field in required_fields
    ]
    if strict:
        rules.append(check_email(stripped["email"], raw["email"]))
    rules += [
        check_rating(col("rating"), raw["rating"], given=raw["rating"] != ""),
        check_date(col("review_date"), raw["review_date"]),
        check_integer_id(
            col("customer_id"), raw["customer_id"], given=raw["customer_id"] != ""
        ),
    ]
    return (
        {f"{field}_stripped": strip(raw[field]) for field in SURVEY_FIELDS},
        converted,
        rules,
    )


def _validate_survey(files: DataFrame, strict: bool) -> DataFrame:
    stripped, converted, rules = _build_survey_expressions(strict)
    records = parse_survey_files(files).withColumnsRenamed(
        {field: f"{field}_text" for field in SURVEY_FIELDS}
    )
    return validate_records(records.withColumns(stripped).withColumns(converted), rules)


def _validate_web(files: DataFrame, strict: bool) -> DataFrame:
    raw_id = col("customer_id_text")
    raw_rating = col("rating_text")
    comments = when(col("comments").isNotNull(), col("comments_stripped"))
    records = parse_web_files(files).withColumns(
        {"comments": comments, "customer_label": raw_id, "context": col("payload")}
    )
    id_rule = check_required(
        col("customer_id_stripped"), "missing/empty key 'customer_id'"
    )
    comments_rule = check_required(col("comments"), "missing/empty key 'comments'")
    rules = [
        id_rule,
        check_required(col("rating_stripped"), "missing/empty key 'rating'"),
        (
            comments_rule
            if strict
            else comments_rule._replace(broken=col("comments").isNull())
        ),
        check_rating(col("rating"), raw_rating, given=raw_rating.isNotNull()),
        check_integer_id(col("customer_id"), raw_id, given=~id_rule.broken),
    ]
    return validate_records(records, rules)


def _validate_external(files: DataFrame) -> DataFrame:
    raw_id = col("customer_id_text")
    raw_rating = col("rating_text")
    records = (
        parse_external_files(files)
        .withColumnsRenamed(
            {"customer_id": "customer_id_text", "rating": "rating_text"}
        )
        .withColumns(
            {"customer_id": to_integer(raw_id), "rating": to_integer(raw_rating)}
        )
    )
    rules = [
        check_required(raw_id, "missing <customer_id>"),
        check_required(raw_rating, "missing <rating>"),
        check_rating(col("rating"), raw_rating, given=raw_rating != ""),
        check_integer_id(col("customer_id"), raw_id, given=raw_id != ""),
    ]
    return validate_records(records, rules)


def validate_feed(source: str, files: DataFrame, strict: bool = True) -> DataFrame:
    """Parse one source's files and apply the rules that do not depend on other tables.

    Without ``strict``, only values the tables cannot store are rejected: an invalid id, rating or date,
    and non-string web comments. Customer attributes are then left untrimmed.
    """
    if source == SURVEY:
        validated = _validate_survey(files, strict)
    elif source == WEB:
        validated = _validate_web(files, strict)
    elif source == EXTERNAL:
        validated = _validate_external(files)
    else:
        raise ValueError(
            f"Unknown source {source!r}; expected one of {', '.join(SOURCES)}"
        )
    present = set(validated.columns)
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in VALIDATED_COLUMN_TYPES.items()
        if name not in present
    }
    return validated.withColumns({**missing, "source": lit(source)}).select(
        *VALIDATED_COLUMN_TYPES
    )


def validate_feeds(feeds: Mapping[str, DataFrame], strict: bool = True) -> DataFrame:
    """Validate each source's file table and union the results."""
    return union_all(
        validate_feed(source, files, strict) for source, files in feeds.items()
    )


def is_record() -> Column:
    """False for placeholder rows that represent a skipped or empty file."""
    return col("record_number").isNotNull()


def is_valid() -> Column:
    """True for a record that passes every rule."""
    return is_record() & (col("reasons") == "")


def is_rejected() -> Column:
    """True for a record that fails at least one rule."""
    return is_record() & (col("reasons") != "")


def reject_unknown_customers(records: DataFrame, is_unknown: Column) -> DataFrame:
    """Add the reason "not in customers table" to the records for which ``unknown`` holds."""
    label = coalesce("customer_label", col("customer_id").cast("string"))
    suffixes = {
        "reasons": concat(lit("customer_id "), label, lit(" not in customers table")),
        "broken_rules": lit(UNKNOWN_CUSTOMER),
    }
    return records.withColumns(
        {
            column: concat_ws("; ", nullif(column, lit("")), when(is_unknown, suffix))
            for column, suffix in suffixes.items()
        }
    )


def check_customer_exists(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Reject web and external records of unknown customers; a survey record brings its own.

    The result holds the verdicts, without the records' values.
    """
    results = records.drop(
        "name", "email", "region", "rating", "comments", "review_date"
    )
    if not fits_broadcast(customers.select("customer_id")):
        # Without a broadcast, the check reads the records twice. Materialize to avoid reparsing the files.
        results = materialize(results)
    flagged = flag_unknown_keys(
        results, customers, "customer_id", "unknown", row_id=RECORD_ID_COLUMNS
    )
    return reject_unknown_customers(
        flagged, col("unknown") & (col("source") != SURVEY)
    ).drop("unknown")


def _build_log_entries(
    df: DataFrame, level: Column, reasons: Column, context: Column
) -> DataFrame:
    return df.select(
        level.alias("level"),
        "source",
        "file_id",
        "file_name",
        "record_number",
        reasons.alias("reasons"),
        context.alias("context"),
        col("skip_detail").alias("detail"),
    )


def skipped_files(records: DataFrame) -> DataFrame:
    """Return ``ERROR``-level reject log entries for skipped files.

    ``context`` lists the missing columns, and ``detail`` holds the parser's error message and position.
    """
    skipped = records.filter(col("skip_reason").isNotNull())
    return _build_log_entries(
        skipped, lit("ERROR"), col("skip_reason"), col("missing_columns")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Build the full reject log: skipped files at level ``ERROR`` and rejected records at ``WARNING``.

    A record's context is its raw customer id (survey) or the full JSON element (web).
    """
    is_skipped = col("skip_reason").isNotNull()
    return _build_log_entries(
        records.filter(is_skipped | is_rejected()),
        when(is_skipped, "ERROR").otherwise("WARNING"),
        coalesce("skip_reason", "reasons"),
        when(is_skipped, col("missing_columns")).otherwise(col("context")),
    )
