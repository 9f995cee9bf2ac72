"""Stage intermediate tables in the shared directory set by `spark.checkpoint.dir`.

A reused result is materialized once and read back. Unlike a cache, it survives executor loss,
supports column pruning and gives Spark accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.filesystem import temporary_folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be set outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, inside the current `scratch_scope` if there is one."""
    return f"{_scope.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet and read it back, truncating its lineage.

    `compression` defaults to the session's Parquet codec.
    """
    return _materialize_as_parquet(
        df, new_scratch_path(df.sparkSession, "stage"), compression
    )


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Like `stage(compute())`, but delete any intermediate tables that `compute` stages."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _materialize_as_parquet(compute(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on successful exit; write or collect results first.

    Like Spark's own checkpoints, tables staged outside any scope are not cleaned up.
    """
    with temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _materialize_as_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
