"""Ingest CSV files into a raw Parquet table as they arrive, processing each file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.streaming.runner import start


def start_raw_ingest(
    csv_stream: DataFrame, table_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append uncleaned rows from `csv_files.stream_sales_csv` to a table.

    The checkpoint tracks processed files and the sink's metadata log tracks committed batches,
    so Spark readers never see partial output from a failed batch.
    """
    writer = csv_stream.writeStream.format("parquet").option("path", table_path)
    return start(writer, checkpoint, every)
