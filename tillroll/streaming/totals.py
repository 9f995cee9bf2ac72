"""Streaming summaries maintained incrementally by storing per-batch deltas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.summaries import TOTAL_COLUMNS, Summary, roll_up
from tillroll.sources.versions import SegmentedTable


@dataclass(frozen=True)
class RunningSummary:
    """Exact summary totals stored under `root`. Each batch writes only the groups it changes."""

    spark: SparkSession
    root: str
    summary: Summary

    def read(self) -> DataFrame:
        """Return the summary as of the last completed batch."""
        groups = self._combine(self._segments.read()).filter(col("sale_count") > 0)
        return groups.select(*self.summary.keys, *self.summary.measure_columns())

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Add a batch's totals, which may be negative. Idempotent if a batch is replayed."""
        self._segments.write(
            totals.select(*self.summary.keys, *TOTAL_COLUMNS), batch_id
        )

    @property
    def _segments(self) -> SegmentedTable:
        return SegmentedTable(self.spark, self.root, self._combine)

    def _combine(self, totals: DataFrame) -> DataFrame:
        return roll_up(totals, *self.summary.keys)
