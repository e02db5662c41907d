"""Load input files as a table: one row per file, with ``file_id`` giving the arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from feedloom.execution import repartition_if_small, union_all
from feedloom.functions.text import fingerprint
from feedloom.operators.numbering import assign_ids
from feedloom.schemas import FILE_SCHEMA

# A file table, or a directory, file path or glob to load one from.
Files = DataFrame | str

# A file table has so few rows that its Parquet row groups, which cannot be split, grow to full size.
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Broadcast the IDs (24 bytes each) of up to this many files to avoid shuffling file contents.
_MAX_BROADCAST_FILES = 10_000_000


def file_location(uri: Column) -> Column:
    """Strip the URI scheme, which Spark formats differently in file listings and scans."""
    return regexp_replace(uri, "^[^:/]+:/*", "")


def _extract_file_name(location: Column) -> Column:
    # Escape "+" first: it is literal in a path, but url_decode would turn it into a space.
    return url_decode(replace(substring_index(location, "/", -1), lit("+"), lit("%2B")))


def list_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_id``, ``file_name`` and ``location`` of a scan's files, numbered from 1 by path.

    Reuses the file listing Spark built to plan the scan. The listing stays in the JVM and is sorted
    and numbered on the executors.
    """
    spark = scan.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    locations = DataFrame(uris.toDF(), spark).select(
        file_location(col("value")).alias("location")
    )
    return assign_ids(locations, "file_id", ["location"]).withColumn(
        "file_name", _extract_file_name(col("location"))
    )


def with_file_ids(scan: DataFrame, listing: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` from a scan and add each row's ``file_id`` and ``file_name`` as assigned by ``list_files``."""
    join_keys = dict(
        zip(("location_hash", "location_check"), fingerprint(col("location")))
    )
    ids = listing.withColumns(join_keys).select("file_id", *join_keys)
    df = scan.select(
        file_location(col("_metadata.file_path")).alias("location"), *columns
    ).withColumns(join_keys)
    joined = df.join(
        broadcast(ids) if ids.count() <= _MAX_BROADCAST_FILES else ids, list(join_keys)
    )
    return joined.withColumn("file_name", _extract_file_name(col("location"))).drop(
        "location", *join_keys
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` into a file table, numbered in path order. Contents are read on the executors.

    Spark does not scan zero-byte files, so these are taken from the listing and have a null ``written_at``.
    """
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    listing = list_files(scan)
    contents = with_file_ids(
        scan,
        listing,
        col("modificationTime").alias("written_at"),
        col("content").cast("string").alias("file_text"),
    )
    empty_files = listing.join(contents, "file_id", "left_anti").withColumn(
        "file_text", lit("")
    )
    return union_all([contents, empty_files]).select(*FILE_SCHEMA.names)


def as_file_table(spark: SparkSession, files: Files) -> DataFrame:
    """Return ``files`` unchanged if it is a DataFrame; otherwise read a file table from that path."""
    return files if isinstance(files, DataFrame) else read_folder(spark, str(files))


def records_before(files: DataFrame) -> Column:
    """Return each row's record offset within its file: 0 unless the row is a chunk of a large file."""
    return (
        col("records_before") if "records_before" in files.columns else lit(0)
    ).cast("bigint")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a small file table so parsing uses every core. Large tables already have enough partitions."""
    return repartition_if_small(
        files, xxhash64("file_id", records_before(files)), _ROW_GROUP_BYTES
    )


def drop_placeholder_rows(parsed: DataFrame) -> DataFrame:
    """Drop the placeholder rows that a parser emits for skipped files and files without records."""
    return parsed.filter(col("record_number").isNotNull())
