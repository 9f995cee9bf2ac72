"""Streaming summary that handles late, corrected and voided sales without a fact table.

Each micro-batch writes its records to a ledger and reads back only the affected ID blocks.
When a record supersedes an earlier version, the earlier sale is retracted from the summary and the
new one is added. There is no cutoff for late records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.rows import explode_structs, build_struct
from tillroll.operators.changes import VERSION_COLUMNS, latest_versions
from tillroll.operators.cleaning import standardize
from tillroll.operators.enrichment import enrich
from tillroll.operators.summaries import negate_totals, with_totals
from tillroll.schema import SALE_COLUMNS, TRANSACTION_ID
from tillroll.sources.id_blocks import block_writer, build_id_block_filter
from tillroll.sources.scratch import scratch_scope, stage
from tillroll.sources.versions import SegmentedTable
from tillroll.streaming.runner import start
from tillroll.streaming.totals import RunningSummary


def start_revised_summary(
    feed: DataFrame, table: RunningSummary, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a summary of the latest record per transaction, regardless of arrival order."""
    if table.summary.shows_dates:
        raise ValueError(
            "First and last dates cannot be subtracted; use start_upserts for them"
        )

    # Null out columns that the summary does not need to keep the ledger small.
    required_columns = {
        TRANSACTION_ID,
        "quantity",
        "unit_price",
        "transaction_date",
        *table.summary.keys,
    }
    null_columns = {
        name: lit(None).cast("string")
        for name in SALE_COLUMNS
        if name not in required_columns
    }

    ledger = SegmentedTable(
        table.spark, f"{table.root}/ledger", _get_latest_range_partitioned, block_writer
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            versions = stage(latest_versions(batch_df.withColumns(null_columns)))
            records = _with_earlier_versions(versions, ledger.read_before(batch_id))
            sales = with_totals(enrich(standardize(_build_changelog(records))))
            table.add(negate_totals(sales, where=col("sign") < 0), batch_id)
            ledger.write(versions, batch_id)

    return start(feed.writeStream.foreachBatch(process_batch), checkpoint, every)


def _get_latest_range_partitioned(versions: DataFrame) -> DataFrame:
    """Range-partition by transaction ID and apply `latest_versions`. Assumes few rows per ID."""
    return latest_versions(versions.repartitionByRange(TRANSACTION_ID))


def _with_earlier_versions(versions: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Union a staged batch with the ledger records for its transactions, flagged as `earlier`."""
    records = versions.withColumn("earlier", lit(False))
    if ledger is None:
        return records
    earlier_versions = ledger.filter(build_id_block_filter(versions)).join(
        versions, TRANSACTION_ID, "semi"
    )
    return records.unionByName(
        earlier_versions.select(*versions.columns, lit(True).alias("earlier"))
    )


def _build_changelog(records: DataFrame) -> DataFrame:
    """Return each transaction's previous (`sign` -1, if any) and current (`sign` 1) record."""
    sale = struct(*SALE_COLUMNS)
    version = struct(*VERSION_COLUMNS)
    changes = records.groupBy(TRANSACTION_ID).agg(
        max_by(sale, when(col("earlier"), version)).alias("before"),
        max_by(sale, version).alias("after"),
    )
    signed_rows = explode_structs(
        [
            build_struct(sale=col("before"), sign=-1),
            build_struct(sale=col("after"), sign=1),
        ]
    )
    return (
        changes.select(signed_rows).filter(isnotnull("sale")).select("sale.*", "sign")
    )
