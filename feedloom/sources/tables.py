"""Read Parquet tables from a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import FILE_TABLES, SOURCES, STAGING_TABLES, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_feeds(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read the raw file table for each given source, defaulting to all three."""
    return {
        source: read_table(spark, data_dir, FILE_TABLES[source])
        for source in sources or SOURCES
    }


def read_staging(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read the staging table for each given source, defaulting to all three."""
    return {
        source: read_table(spark, data_dir, STAGING_TABLES[source])
        for source in sources or SOURCES
    }
