"""Streams that deduplicate by transaction ID, keeping the first record.

No watermark is set because duplicates can arrive arbitrarily late, so every ID stays in state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, current_timestamp, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import DEDUP_ORDER_COLUMNS, standardize
from tillroll.operators.enrichment import enrich
from tillroll.operators.joins import join_null_safe
from tillroll.operators.summaries import with_totals
from tillroll.schema import TRANSACTION_ID
from tillroll.sources.lake import FactTable, in_months, collect_months
from tillroll.sources.scratch import scratch_scope, stage
from tillroll.streaming.runner import start_stateful_update_query
from tillroll.streaming.totals import RunningSummary


def flag_new_ids(feed: DataFrame) -> DataFrame:
    """Emit each batch's records plus one `is_new` flag row per ID. Requires update output mode.

    Only IDs are tracked in state, and partial aggregation reduces hot keys before the shuffle.
    """
    # The current timestamp is fixed per micro-batch and stays the same when a batch is replayed.
    grouped_ids = feed.select(
        TRANSACTION_ID, current_timestamp().alias("seen")
    ).groupBy(TRANSACTION_ID)
    flags_df = grouped_ids.agg((F.min("seen") == F.max("seen")).alias("is_new"))
    return flags_df.unionByName(feed, allowMissingColumns=True)


def extract_new_sales(batch_df: DataFrame) -> DataFrame:
    """Return valid, enriched sales for the IDs first seen in a micro-batch from `flag_new_ids`.

    Keeps the lowest `feed_id` per ID in the batch; `dropDuplicates` would keep an arbitrary row.
    """
    deduplicated_df = batch_df.groupBy(TRANSACTION_ID).agg(
        min_by(struct(*DEDUP_ORDER_COLUMNS), "feed_id").alias("record"),
        bool_or("is_new").alias("is_new"),
    )
    return enrich(
        standardize(deduplicated_df.filter("is_new").select(TRANSACTION_ID, "record.*"))
    )


def start_fact_appends(
    feed: DataFrame, fact: FactTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each transaction to the fact table at most once, from a feed in `feed_id` order."""
    # Only the first batch after a start can be a replay of a partially written batch.
    may_be_replay = fact.exists()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            _append_missing_sales(extract_new_sales(batch_df), fact)
        else:
            fact.append(extract_new_sales(batch_df))
        may_be_replay = False

    return start_stateful_update_query(
        flag_new_ids(feed), append_batch, checkpoint, every
    )


def start_running_summary(
    feed: DataFrame, table: RunningSummary, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a running summary of `extract_new_sales` output for a feed in `feed_id` order."""

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        table.add(with_totals(extract_new_sales(batch_df)), batch_id)

    return start_stateful_update_query(
        flag_new_ids(feed), update_summary, checkpoint, every
    )


def _append_missing_sales(sales: DataFrame, fact: FactTable) -> None:
    with scratch_scope(fact.spark):
        sales = stage(sales)
        existing_ids = (
            fact.read().filter(in_months(collect_months(sales))).select(TRANSACTION_ID)
        )
        fact.append(join_null_safe(sales, existing_ids, [TRANSACTION_ID], "anti"))
