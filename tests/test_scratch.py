"""Tests that tables are staged in the shared directory and cleanup removes only its own files."""

from types import SimpleNamespace

import pytest

from tests.samples import get_parquet_mtimes
from tillroll.concurrency import run_concurrently
from tillroll.sources.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    scratch_scope,
    get_scratch_root,
    stage,
)


@pytest.fixture
def session(spark, tmp_path):
    """Return a new session that uses `tmp_path` as its checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_CONFIG_KEY, str(tmp_path))
    return session


def test_scratch_scope_deletes_only_tables_staged_inside_it(session, tmp_path):
    outer_df = stage(session.range(3))
    mtimes_before = get_parquet_mtimes(tmp_path)
    with scratch_scope(session):
        run_concurrently(session, [4, 5], lambda count: stage(session.range(count)))
        assert len(get_parquet_mtimes(tmp_path)) > len(mtimes_before) > 0
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [0, 1, 2], lambda divisor: results.append(2 // divisor))
    assert sorted(results) == [1, 2]
