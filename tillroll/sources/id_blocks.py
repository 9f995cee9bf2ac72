"""Data skipping for lookups by transaction ID.

Transaction IDs are sequential, so IDs that share a prefix arrive at about the same time. Each
prefix defines a block. A batch touches few blocks, even when outliers widen its ID range.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, left, length, lit

from tillroll.schema import TRANSACTION_ID

ID_BLOCK = "id_block"

_ID_SUFFIX_LENGTH = 4
_ROWS_PER_GROUP = 100_000
_MAX_LISTED_BLOCKS = 1000


def id_block() -> Column:
    """Return the transaction ID prefix that identifies a row's block."""
    return left(TRANSACTION_ID, length(TRANSACTION_ID) - _ID_SUFFIX_LENGTH)


def with_id_block(rows: DataFrame) -> DataFrame:
    """Add the `ID_BLOCK` column."""
    return rows.withColumn(ID_BLOCK, id_block())


def block_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer of small, block-sorted row groups that `build_id_block_filter` can prune."""
    sorted_df = with_id_block(rows).sortWithinPartitions(ID_BLOCK)
    return sorted_df.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP)


def build_id_block_filter(df: DataFrame) -> Column:
    """Build a Parquet pushdown filter for the ID blocks in `df`; match all rows if too many."""
    blocks = with_id_block(df).select(ID_BLOCK).distinct().take(_MAX_LISTED_BLOCKS + 1)
    if len(blocks) > _MAX_LISTED_BLOCKS:
        return lit(True)
    return col(ID_BLOCK).isin([block for (block,) in blocks])
