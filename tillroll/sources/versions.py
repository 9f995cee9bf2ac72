"""Versioned outputs with atomic commits.

A version is a subdirectory, committed by writing an empty marker file named with its number.
Creating an empty file is atomic on every file system, including object stores, so readers never
see a partial version. Concurrent writers are not supported.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillroll.sources import filesystem

_VERSION_MARKER_PREFIX = "_VERSION_"


class Version(NamedTuple):
    """The number and directory of a fully written version."""

    number: int
    folder: str


def list_versions(spark: SparkSession, root: str) -> list[Version]:
    """List the committed versions under `root`, oldest first."""
    markers = filesystem.glob(
        spark, f"{filesystem.escape_glob(root)}/*/{_VERSION_MARKER_PREFIX}*"
    )
    parts = (marker.rpartition(f"/{_VERSION_MARKER_PREFIX}") for marker in markers)
    return sorted(Version(int(number), path) for path, _, number in parts)


def commit_version(spark: SparkSession, version: Version) -> None:
    """Write the commit marker that makes a fully written version visible to readers."""
    filesystem.write_text(
        spark, f"{version.folder}/{_VERSION_MARKER_PREFIX}{version.number}", ""
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A table that a stream rewrites in full after each micro-batch.

    Snapshots rotate through `slots` directories, which bounds storage and gives readers
    `slots - 1` batches to finish.
    """

    spark: SparkSession
    root: str
    slots: int = 3

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self.spark.read.parquet(
            _get_latest_version(self.spark, self.root).folder
        )

    def write(self, snapshot: DataFrame, batch_id: int) -> None:
        """Write and commit the snapshot for a batch. Retrying a batch is idempotent."""
        _validate_no_later_batches(self.spark, self.root, batch_id)
        path = f"{self.root}/slot-{batch_id % self.slots}"
        snapshot.write.parquet(path, mode="overwrite")
        commit_version(self.spark, Version(batch_id, path))


@dataclass(frozen=True)
class SegmentedTable:
    """A table that a stream appends to, stored as segments that are compacted with `combine`.

    Segments cover 1, 2, 4, ... batches and merge like carries in a binary counter. After n batches,
    both the segment count and the writes per row are at most log2(n) + 1. Each segment size
    alternates between two directories, giving readers at least one batch to finish.
    """

    spark: SparkSession
    root: str
    combine: Callable[[DataFrame], DataFrame]
    writer: Callable[[DataFrame], DataFrameWriter] = attrgetter("write")

    def read(self) -> DataFrame:
        """Read all committed batches. Rows are combined within segments but not across them."""
        return self.read_before(_get_latest_version(self.spark, self.root).number + 1)

    def read_before(self, batch_id: int, first: int = 0) -> DataFrame | None:
        """Read batches in `[first, batch_id)`, if any. `first` must be the start of a segment."""
        paths_by_batch = dict(list_versions(self.spark, self.root))
        segment_paths = []
        while batch_id > first:
            if batch_id - 1 not in paths_by_batch:
                raise FileNotFoundError(
                    f"{self.root} lacks the segment of batch {batch_id - 1}"
                )
            segment_paths.append(paths_by_batch[batch_id - 1])
            batch_id -= _lowest_set_bit(batch_id)
        return self.spark.read.parquet(*segment_paths) if segment_paths else None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, compacting earlier segments as needed. Retrying a batch is idempotent."""
        _validate_no_later_batches(self.spark, self.root, batch_id)
        segment_size = _lowest_set_bit(batch_id + 1)
        if (
            previous_df := self.read_before(batch_id, first=batch_id + 1 - segment_size)
        ) is not None:
            rows = rows.unionByName(previous_df.select(*rows.columns))
        path = f"{self.root}/batches-{segment_size}-slot-{batch_id // (2 * segment_size) % 2}"
        self.writer(self.combine(rows)).parquet(path, mode="overwrite")
        commit_version(self.spark, Version(batch_id, path))


def _get_latest_version(spark: SparkSession, root: str) -> Version:
    if not (versions := list_versions(spark, root)):
        raise FileNotFoundError(f"No batch has been written to {root}")
    return versions[-1]


def _validate_no_later_batches(spark: SparkSession, root: str, batch_id: int) -> None:
    if any(version.number > batch_id for version in list_versions(spark, root)):
        raise ValueError(f"{root} belongs to a stream with another checkpoint")


def _lowest_set_bit(number: int) -> int:
    return number & -number
