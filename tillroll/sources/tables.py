"""Readers for input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import FEED_SCHEMA, RAW_SCHEMA
from tillroll.sources.filesystem import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed but uncleaned sales records."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/raw_sales.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new, corrected and voided sales delivered after the raw sales snapshot."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/sales_feed.parquet")


def get_feed_glob(data_dir: str) -> str:
    """Return the feed path as a glob, so a stream can read either a single file or a directory."""
    return f"{escape_glob(data_dir)}/{{sales_feed.parquet}}"


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales exported from another point-of-sale system, using that system's schema."""
    return read_table(spark, data_dir, "sales_export")
