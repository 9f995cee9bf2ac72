"""Hourly data quality monitoring for the streaming feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.quality import count_hourly_issues
from tillroll.sources.versions import SnapshotTable
from tillroll.streaming.runner import start


def start_quality_monitor(
    feed: DataFrame, table: SnapshotTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes `quality.count_hourly_issues` for the whole feed to `table`.

    The state holds only one row per hour, so no watermark is needed and no late rows are dropped.
    """
    writer = (
        count_hourly_issues(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(table.write)
    )
    return start(writer, checkpoint, every)
