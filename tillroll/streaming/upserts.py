"""Streaming upserts that keep the latest record per transaction, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.summaries import Summary
from tillroll.plans.merge import merge_feed
from tillroll.sources.lake import Lake
from tillroll.streaming.runner import start


def start_upserts(
    feed: DataFrame,
    lake: Lake,
    summaries: Sequence[Summary],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge new, corrected and voided sales into the lake's fact table and the given summaries.

    Each micro-batch runs `merge_feed`, which is idempotent and ignores records older than the
    version already merged by this stream or any other job. The lake may initially be empty.
    """
    lake.prepare_for_changes()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_feed(batch_df, lake, summaries)

    return start(feed.writeStream.foreachBatch(merge_batch), checkpoint, every)
