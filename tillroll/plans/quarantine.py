"""Quarantine invalid input with a rejection reason so it can be traced and resubmitted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tillroll.concurrency import run_concurrently
from tillroll.operators.diagnostics import find_rejected_rows
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.csv_files import inspect_lines


def quarantine_rejected_rows(raw_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine with the raw rows rejected by cleaning and return those rows."""
    rejected_df = find_rejected_rows(raw_df)
    rejected_df.write.parquet(quarantine_path, mode="overwrite")
    return raw_df.sparkSession.read.schema(rejected_df.schema).parquet(quarantine_path)


def quarantine_malformed_lines(
    spark: SparkSession,
    input_path: str,
    accepted_path: str,
    quarantine_path: str,
    file_name: Column | None = None,
) -> DataFrame:
    """Split CSV files into typed raw sales and verbatim malformed lines; return the latter.

    Reading a malformed line directly would produce nulls that cleaning then masks with defaults.
    `accepted_path` can be used as the batch job's Parquet input.
    """
    lines_df = inspect_lines(spark, input_path, file_name)
    malformed_df = lines_df.filter(isnotnull("reason")).select(
        "file_name", "line_text", "reason"
    )
    outputs = {
        accepted_path: lines_df.filter(isnull("reason")).select(*SALE_COLUMNS),
        quarantine_path: malformed_df,
    }
    run_concurrently(
        spark, outputs, lambda path: outputs[path].write.parquet(path, mode="overwrite")
    )
    return spark.read.schema(malformed_df.schema).parquet(quarantine_path)
