"""Published Parquet outputs: a fact table partitioned by month and one directory per summary."""

import json
import logging
import math
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64, zeroifnull

from tillroll.functions.money import validate_amount
from tillroll.operators.dealing import (
    get_advisory_partition_bytes,
    repartition_by_index,
)
from tillroll.operators.joins import get_shuffle_partitions
from tillroll.operators.summaries import Summary
from tillroll.schema import FACT_COLUMNS, FACT_SCHEMA, TRANSACTION_ID
from tillroll.sources import filesystem
from tillroll.sources.id_blocks import id_block
from tillroll.sources.versions import list_versions

log = logging.getLogger(__name__)

FACT_NAME = "transformed_sales"
SUMMARIES_FOLDER = "aggregations"
MONTH_COLUMNS = ("year", "month")

# Row limit for a plain row-level rebalance, and the estimated shuffle size of one row.
SMALL_WRITE_ROWS = 400_000
_SHUFFLED_SALE_BYTES = 100

# Fact table partition key: (year, month), or (None, None) for sales with a null date.
Month = tuple[int | None, int | None]

# Bloom filters let ID lookups skip row groups. Adaptive sizing shrinks them to fit the data.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.enabled#transaction_id": True,
    "parquet.bloom.filter.enabled#customer_id": True,
    "parquet.bloom.filter.enabled#product_id": True,
}
COMPRESSION = "zstd"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_FILE = "_FACT_VERSION"

# Batch run statuses.
RUNNING = "running"
FAILED = "failed"
SUCCESS = "success"


def collect_months(sales: DataFrame) -> set[Month]:
    """Collect the distinct partition keys in `sales`, bounded by the number of calendar months."""
    return {tuple(row) for row in sales.select(*MONTH_COLUMNS).distinct().collect()}


def month_code() -> Column:
    """Return the partition key as a yyyyMM integer. Filters on it support partition pruning."""
    return col("year") * 100 + col("month")


def in_months(months: Collection[Month]) -> Column:
    """Return a null-safe predicate that matches sales in the given partitions."""
    return coalesce(month_code(), lit(0)).isin(sorted(map(_encode_month, months)))


@dataclass(frozen=True)
class FactTable:
    """Enriched sales as plain Parquet, partitioned by year and month. No concurrent writers."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        return (
            self.spark.read.schema(FACT_SCHEMA).parquet(self.path).select(*FACT_COLUMNS)
        )

    def files(self) -> DataFrame:
        """Return the year, month, `file_path` and `file_size` of each data file."""
        fact_df = self.spark.read.schema(FACT_SCHEMA).parquet(self.path)
        columns = [*MONTH_COLUMNS, "_metadata.file_path", "_metadata.file_size"]
        return fact_df.select(*columns).distinct()

    def overwrite(self, sales: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows passed to the writer."""
        observation = Observation()
        # Count in the write stage, where Spark records each task's metrics once despite retries.
        observed_df = _rebalance_by_month(_validate_fact(sales)).observe(
            observation, F.count("*").alias("rows")
        )
        writer = create_partitioned_writer(observed_df, partitionOverwriteMode="static")
        writer.parquet(self.path, mode="overwrite", compression=COMPRESSION)
        self._advance()
        return observation.get["rows"]

    def version(self) -> str:
        """Return a version token that changes whenever the table's data changes."""
        return (
            filesystem.read_text(self.spark, f"{self.path}/{_VERSION_FILE}")
            or "never loaded"
        )

    def vouch_for(self, directory: str) -> None:
        """Write the current table version to `directory` to mark its contents as up to date."""
        filesystem.write_text(
            self.spark, f"{directory}/{_VERSION_FILE}", self.version()
        )

    def vouches_for(self, directory: str) -> bool:
        """Return whether the version that `vouch_for` wrote to `directory` is still current."""
        return (
            filesystem.read_text(self.spark, f"{directory}/{_VERSION_FILE}")
            == self.version()
        )

    def append(self, sales: DataFrame) -> None:
        """Append sales without modifying existing data files."""
        self._advance()
        writer = create_partitioned_writer(
            _rebalance_by_month(_validate_fact(sales)),
            **filesystem.unique_attempt_options(),
        )
        writer.parquet(self.path, mode="append", compression=COMPRESSION)

    def replace_months(self, sales: DataFrame, months: Collection[Month]) -> None:
        """Overwrite the `months` partitions from `sales`, which may be derived from this table."""
        self._advance()
        self._replace(_validate_fact(sales), months)

    def repack(self, file_counts: Mapping[Month, int]) -> None:
        """Compact each month into at most the given number of files without changing its data."""
        num_files = _lookup_by_month(file_counts)
        df = self.read().withColumn("file", pmod(xxhash64(TRANSACTION_ID), num_files))
        self._replace(df, file_counts, writers=sum(file_counts.values()))

    def leftovers(self) -> list[str]:
        """List staging directories of interrupted overwrites, safe to delete after `recover`."""
        return filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.path)}/_pending/*/rows"
        )

    def recover(self) -> None:
        """Prepare for a merge: create the table if missing and finish any interrupted overwrite."""
        manifest_json = filesystem.read_text(self.spark, self._note_path)
        if manifest_json is None:
            self._write_note({})
            return
        try:
            manifest = json.loads(manifest_json)
        except json.JSONDecodeError:
            # The manifest is only written before and after a swap, so the table is consistent.
            return
        if manifest:
            log.warning(
                "Finishing an interrupted replacement of months in %s", self.path
            )
            months = set(map(tuple, manifest["months"]))
            self._swap_in(self.path + manifest["rows"], months, manifest.get("writers"))

    def _advance(self) -> None:
        filesystem.write_text(
            self.spark, f"{self.path}/{_VERSION_FILE}", uuid.uuid4().hex
        )

    def _replace(
        self, sales: DataFrame, months: Collection[Month], writers: int | None = None
    ) -> None:
        """Overwrite partitions through a staging directory.

        Spark swaps partitions one at a time, so a crash could lose a month. Staging the new rows
        and recording them in a manifest first lets `recover` finish the overwrite.
        """
        with filesystem.temporary_folder(
            self.spark, f"{self.path}/_pending"
        ) as temp_dir:
            staging_path = f"{temp_dir}/rows"
            sales.filter(in_months(months)).write.parquet(
                staging_path, compression=COMPRESSION
            )
            relative_path = staging_path.removeprefix(self.path)
            self._write_note(
                {"rows": relative_path, "months": list(months), "writers": writers}
            )
            self._swap_in(staging_path, months, writers)

    def _swap_in(
        self, staging_path: str, months: Collection[Month], writers: int | None
    ) -> None:
        staged_df = self.spark.read.parquet(staging_path)
        repartitioned_df = (
            staged_df.repartition(writers, *MONTH_COLUMNS, "file")
            if writers
            else _rebalance_by_month(staged_df)
        )
        writer = create_partitioned_writer(
            repartitioned_df.drop("file"), partitionOverwriteMode="dynamic"
        )
        writer.parquet(self.path, mode="overwrite", compression=COMPRESSION)
        # Dynamic overwrite skips months with no rows. Overwrite those with an empty DataFrame to
        # remove their data files, which drops the partitions.
        for empty_month in set(months) - collect_months(staged_df):
            year, month = (
                _NULL_PARTITION if part is None else int(part) for part in empty_month
            )
            writer = create_partitioned_writer(
                staged_df.limit(0), partitionOverwriteMode="static"
            )
            writer.parquet(f"{self.path}/year={year}/month={month}", mode="overwrite")
        self._write_note({})

    @property
    def _note_path(self) -> str:
        return f"{self.path}/_pending/note.json"

    def _write_note(self, note: dict[str, object]) -> None:
        filesystem.write_text(self.spark, self._note_path, json.dumps(note))


@dataclass(frozen=True)
class Lake:
    """Storage for one job's fact table, summaries and last run status."""

    spark: SparkSession
    root: str
    fact_path: str
    summaries_path: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        fact_path: str | None = None,
        summaries_path: str | None = None,
    ) -> Self:
        """Return the lake at `root`, optionally overriding the fact table and summary paths."""
        return cls(
            spark,
            root,
            fact_path or f"{root}/{FACT_NAME}",
            summaries_path or f"{root}/{SUMMARIES_FOLDER}",
        )

    @property
    def fact(self) -> FactTable:
        """The fact table of enriched sales."""
        return FactTable(self.spark, self.fact_path)

    def read(self, summary: Summary | None) -> DataFrame:
        """Read a stored summary, or the fact table if `summary` is None."""
        if summary is None:
            return self.fact.read()
        return self.spark.read.schema(summary.schema).parquet(self._path_of(summary))

    def read_current(self, summary: Summary | None) -> DataFrame:
        """Like `read`, but recompute a stale summary from the fact table."""
        if summary and self.was_written(summary) and not self.is_current(summary):
            log.warning(
                "The stored %s is stale; answering from the fact instead", summary.name
            )
            return summary.unordered(self.fact.read())
        return self.read(summary)

    def write_summary(self, summary: Summary, rows: DataFrame) -> None:
        """Overwrite a summary. Reading its files in name order yields the summary's sort order."""
        rows.orderBy(*summary.order()).write.parquet(
            self._path_of(summary), mode="overwrite"
        )
        self.confirm(summary)

    def confirm(self, summary: Summary) -> None:
        """Mark a stored summary as up to date with the current fact table version."""
        self.fact.vouch_for(self._path_of(summary))

    def was_written(self, summary: Summary) -> bool:
        """Return whether the summary's output path exists."""
        return filesystem.exists(self.spark, self._path_of(summary))

    def is_current(self, summary: Summary) -> bool:
        """Return whether a summary is fully written and up to date with the fact table."""
        return self.fact.vouches_for(self._path_of(summary))

    def current_totals(self, summary: Summary) -> DataFrame | None:
        """Read a summary's exact totals, or return None if they are missing or stale."""
        path = self._totals_path(summary)
        return self.spark.read.parquet(path) if self.fact.vouches_for(path) else None

    def write_totals(self, summary: Summary, totals: DataFrame) -> None:
        """Overwrite a summary and store its exact totals for incremental merges."""
        totals.write.parquet(self._totals_path(summary), mode="overwrite")
        self.fact.vouch_for(self._totals_path(summary))
        summary_df = self.current_totals(summary).select(
            *summary.keys, *summary.measure_columns()
        )
        self.write_summary(summary, summary_df)

    def require_whole(self) -> None:
        """Raise if the last batch run has not completed, as the lake may be partially written."""
        if self.status() not in (None, SUCCESS):
            raise RuntimeError(
                f"The last run into {self.root} has not completed; start it again"
            )

    def prepare_for_changes(self) -> None:
        """Check that the lake can be modified in place and recover any interrupted overwrite.

        A root with versioned releases is rejected because readers would not see the changes.
        """
        if list_versions(self.spark, self.root):
            raise RuntimeError(
                f"{self.root} holds releases, which never change; publish a new one"
            )
        self.require_whole()
        self.fact.recover()

    def status(self) -> str | None:
        """Return the last batch run's status: `running`, `failed`, `success` or None if no runs."""
        return filesystem.read_text(self.spark, f"{self.root}/_STATUS")

    def set_status(self, status: str) -> None:
        """Record the status of the current batch run."""
        filesystem.write_text(self.spark, f"{self.root}/_STATUS", status)

    def _path_of(self, summary: Summary) -> str:
        return f"{self.summaries_path}/{summary.name}"

    def _totals_path(self, summary: Summary) -> str:
        return f"{self.fact_path}/_merges/totals/{summary.name}"


def by_month(sales: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files while letting Spark split skewed months."""
    return sales.hint("rebalance", *MONTH_COLUMNS)


def create_partitioned_writer(sales: DataFrame, **options: object) -> DataFrameWriter:
    """Return a partitioned writer that sorts by date so date filters can skip row groups."""
    sorted_df = sales.sortWithinPartitions(*MONTH_COLUMNS, "transaction_date")
    return sorted_df.write.partitionBy(*MONTH_COLUMNS).options(
        **_BLOOM_FILTER_OPTIONS, **options
    )


def _rebalance_by_month(sales: DataFrame) -> DataFrame:
    """Like `by_month`, but shuffle large inputs in batches and allocate tasks by month size.

    Spark cannot split a shuffle block, which holds a whole month if the input is sorted by date.
    Splitting by ID block keeps adjacent sales together, which improves compression.
    """
    # Safe to collect: there is at most one row per calendar month.
    row_counts = {
        (year, month): n
        for year, month, n in sales.groupBy(*MONTH_COLUMNS).count().collect()
    }
    total_rows = sum(row_counts.values())
    if total_rows <= SMALL_WRITE_ROWS:
        return by_month(sales)
    rows_per_split = get_advisory_partition_bytes(sales) / _SHUFFLED_SALE_BYTES
    split_counts = {
        month: math.ceil(count / rows_per_split) for month, count in row_counts.items()
    }
    offsets = dict(zip(split_counts, accumulate(split_counts.values(), initial=0)))
    # Outlier dates can produce many small months, so cap the task count and let them share tasks.
    num_tasks = min(
        sum(split_counts.values()),
        math.ceil(2 * total_rows / rows_per_split) + get_shuffle_partitions(sales),
    )
    return repartition_by_index(
        sales,
        num_tasks,
        _lookup_by_month(offsets)
        + pmod(xxhash64(id_block()), _lookup_by_month(split_counts)),
    )


def _lookup_by_month(values: Mapping[Month, int]) -> Column:
    """Look up each row's month in `values`, returning null if it is missing."""
    entries = ", ".join(
        f"{_encode_month(month)}, {value}" for month, value in values.items()
    )
    return expr(f"map({entries})")[zeroifnull(month_code())]


def _validate_fact(sales: DataFrame) -> DataFrame:
    """Select the fact columns and validate amounts pre-shuffle, before any file is deleted."""
    return sales.select(*FACT_COLUMNS).withColumn(
        "total_amount", validate_amount(col("total_amount"))
    )


def _encode_month(month: Month) -> int:
    year, month_number = month
    return 0 if year is None else year * 100 + month_number
