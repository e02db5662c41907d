"""Parse the survey feed: CSV files that each have their own header.

Spark's CSV source assumes one header for all files, does not number records and cannot parse a
document stored in a column. Files are therefore split into records and fields with JVM-side regexes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from feedloom.execution import evaluate_once
from feedloom.functions.conversions import to_date, to_integer
from feedloom.functions.text import null_to_empty, strip
from feedloom.sources.files import (
    Files,
    as_file_table,
    records_before,
    drop_placeholder_rows,
    repartition_files,
)

SURVEY_FIELDS = (
    "customer_id",
    "name",
    "email",
    "region",
    "rating",
    "comments",
    "review_date",
)

# A field is an optional quoted section, terminated by a quote or EOF, followed by unquoted text.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]+|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"(?!{_BYTE_ORDER_MARK}|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'


def _unquote(field: Column) -> Column:
    quoted, suffix = (regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2))
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _explode_data_records(files: DataFrame, is_valid_file: Column) -> DataFrame:
    """Explode files into one row of ``fields`` per data record, or a null placeholder row if a file yields none."""
    records = regexp_extract_all("file_text", lit(_RECORD), 0)
    data_records = when(is_valid_file, F.slice(records, 2, octet_length("file_text")))
    return (
        files.select("*", posexplode_outer(data_records).alias("index", "record"))
        .withColumn("record_number", records_before(files) + col("index") + 2)
        .withColumn("fields", split_fields(col("record")))
        .drop("file_text", "index", "record")
    )


def check_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, and set ``skip_reason`` and ``missing_columns`` if a required column is missing."""
    header = split_fields(regexp_extract(null_to_empty("file_text"), _RECORD, 0))
    missing_columns = concat_ws(
        ",", *(when(~array_contains("header", name), name) for name in SURVEY_FIELDS)
    )
    return (
        files.withColumn("header", evaluate_once(header))
        .withColumn("missing_columns", nullif(missing_columns, lit("")))
        .withColumn(
            "skip_reason", when(col("missing_columns").isNotNull(), "missing columns")
        )
    )


def parse_survey_files(files: DataFrame) -> DataFrame:
    """Parse each record into seven string columns. A file with no records yields a placeholder row."""
    # For duplicate column names, use the last occurrence.
    index_columns = {
        f"{name}_place": size("header")
        - array_position(reverse("header"), name).cast("int")
        for name in SURVEY_FIELDS
    }
    with_header_df = check_header(repartition_files(files)).withColumns(index_columns)
    fields = {
        name: null_to_empty(get("fields", f"{name}_place")) for name in SURVEY_FIELDS
    }
    is_valid_file = col("skip_reason").isNull()
    # Report a skipped file only once, even if it was split into chunks.
    records_df = _explode_data_records(
        with_header_df.filter(is_valid_file | (records_before(files) == 0)),
        is_valid_file,
    )
    return records_df.withColumns(fields).drop("header", "fields", *index_columns)


def read_survey_csv(spark: SparkSession, files: Files) -> DataFrame:
    """Read numbered records as strings, mapping columns by each file's header. The header is record 1."""
    parsed_df = parse_survey_files(as_file_table(spark, files))
    return drop_placeholder_rows(parsed_df).select(
        "file_id", "record_number", *SURVEY_FIELDS
    )


def cast_fields(fields: Column) -> list[Column]:
    """Extract the seven fields by position and cast ID, rating and date. Invalid values become null."""
    columns = {name: get(fields, index) for index, name in enumerate(SURVEY_FIELDS)}
    columns["customer_id"] = to_integer(strip(columns["customer_id"]))
    columns["rating"] = to_integer(strip(columns["rating"]), "tinyint")
    columns["review_date"] = to_date(strip(columns["review_date"]))
    return [column.alias(name) for name, column in columns.items()]


def bulk_load_csv(spark: SparkSession, files: Files) -> DataFrame:
    """Load typed records, mapping columns by position. Headers are ignored and no records are dropped."""
    records_df = _explode_data_records(
        repartition_files(as_file_table(spark, files)), lit(True)
    )
    return drop_placeholder_rows(records_df).select(
        "file_id", "record_number", *cast_fields(col("fields"))
    )
