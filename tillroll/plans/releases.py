"""Publish runs as versioned releases that give readers snapshot isolation.

Each run writes all its outputs to a new directory, which is atomically committed as the current
release. A reader stays pinned to the release it opened, even if newer ones are published.
Releases are immutable and never deleted, so earlier ones can be read by version number.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import batch
from tillroll.plans.settings import RunOptions
from tillroll.sources.lake import Lake
from tillroll.sources.versions import Version, commit_version, list_versions


def publish_release(
    raw_df: DataFrame, root: str, options: RunOptions = RunOptions()
) -> tuple[int, batch.RunResult]:
    """Publish a batch run as a new release under `root`; return its version number and result."""
    if options.database:
        raise ValueError("Database tables cannot switch together with a release")
    spark = raw_df.sparkSession
    run_dir = new_run_folder(root)
    result = batch.publish(raw_df, Lake.at(spark, run_dir), options)
    version_number = 1 + max(
        (version.number for version in list_versions(spark, root)), default=0
    )
    commit_version(spark, Version(version_number, run_dir))
    return version_number, result


def new_run_folder(root: str) -> str:
    """Return a unique run directory path, which readers ignore until it is committed."""
    return f"{root}/run-{uuid.uuid4().hex}"


def open_release(
    spark: SparkSession, root: str, version_number: int | None = None
) -> Lake:
    """Open the release with the given version number, defaulting to the latest."""
    releases = [
        version
        for version in list_versions(spark, root)
        if version_number in (None, version.number)
    ]
    if not releases:
        raise FileNotFoundError(f"There is no such release under {root}")
    return Lake.at(spark, releases[-1].folder)
