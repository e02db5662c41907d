"""Entry points that run the feed readers on the file tables in a Parquet data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources import external_xml, survey_csv, web_json
from feedloom.sources.tables import read_table


def read_survey_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey files as numbered records of strings, mapping columns by header name."""
    return survey_csv.read_survey_csv(
        spark, read_table(spark, data_dir, "survey_files")
    )


def read_web_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web feedback files as numbered, typed records."""
    return web_json.read_web_json(spark, read_table(spark, data_dir, "web_files"))


def read_external_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external review files as numbered records of strings."""
    return external_xml.read_external_xml(
        spark, read_table(spark, data_dir, "external_files")
    )
