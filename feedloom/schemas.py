"""The data model: table schemas, declared constraints and the three feedback sources."""

from datetime import date

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SURVEY = "survey"
WEB = "web"
EXTERNAL = "external"

# The feeds in load order. The survey comes first because it introduces new customers.
SOURCES = (SURVEY, WEB, EXTERNAL)

# The feeds have no product field, so each source's reviews are assigned a fixed product ID.
SOURCE_PRODUCTS = {SURVEY: 1, WEB: 2, EXTERNAL: 3}

FILE_TABLES = {SURVEY: "survey_files", WEB: "web_files", EXTERNAL: "external_files"}
STAGING_TABLES = {
    SURVEY: "temp_survey",
    WEB: "raw_web_feedback",
    EXTERNAL: "raw_xml_reviews",
}
CORE_TABLES = ("customers", "products", "reviews")

# Default load date that the built-in queries use when applying pending batches.
DEFAULT_LOAD_DATE = date(2024, 6, 15)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID, _TEXT = LongType(), StringType()

FILE_SCHEMA = _schema(
    file_id=_ID, file_name=_TEXT, written_at=TimestampType(), file_text=_TEXT
)

TABLE_SCHEMAS = {
    "customers": _schema(customer_id=_ID, name=_TEXT, email=_TEXT, region=_TEXT),
    "products": _schema(
        product_id=_ID, name=_TEXT, category=_TEXT, price=DecimalType(10, 2)
    ),
    "reviews": _schema(
        review_id=_ID,
        customer_id=_ID,
        product_id=_ID,
        rating=ByteType(),
        comments=_TEXT,
        review_date=DateType(),
        source=_TEXT,
    ),
    "temp_survey": _schema(
        id=_ID,
        customer_id=_ID,
        name=_TEXT,
        email=_TEXT,
        region=_TEXT,
        rating=ByteType(),
        comments=_TEXT,
        review_date=DateType(),
    ),
    "raw_web_feedback": _schema(id=_ID, payload=_TEXT),
    "raw_xml_reviews": _schema(
        id=_ID, customer_id=_ID, rating=IntegerType(), comments=_TEXT
    ),
    "survey_files": FILE_SCHEMA,
    "web_files": FILE_SCHEMA,
    "external_files": FILE_SCHEMA,
    "customer_requests": _schema(
        request_id=_ID,
        request_kind=_TEXT,
        customer_id=_ID,
        new_customer_id=_ID,
        requested_at=TimestampType(),
    ),
    "product_requests": _schema(
        request_id=_ID,
        request_kind=_TEXT,
        product_id=_ID,
        new_product_id=_ID,
        requested_at=TimestampType(),
    ),
}

# Web and external records held until their customer exists; ``held_in`` is the import's sequence number.
HELD_RECORDS_TABLE = "held_records"

# Tables with a fixed schema in the store. They read as empty until first written.
STORE_SCHEMAS = TABLE_SCHEMAS | {
    HELD_RECORDS_TABLE: _schema(
        source=_TEXT,
        held_in=_ID,
        file_id=_ID,
        record_number=_ID,
        customer_id=_ID,
        rating=ByteType(),
        comments=_TEXT,
        payload=_TEXT,
    )
}

# Default values for columns omitted on write.
COLUMN_DEFAULTS = {"reviews": {"source": SURVEY}}

# Parquet enforces no constraints, so these are checked by an audit instead.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "reviews": "review_id",
}
REQUIRED_COLUMNS = {
    "customers": ("customer_id", "name", "email"),
    "products": ("product_id", "name"),
    "reviews": ("review_id", "customer_id"),
}
MAX_LENGTHS = {
    "customers": {"name": 100, "email": 150, "region": 50},
    "products": {"name": 150, "category": 100},
    "reviews": {"source": 50},
}
