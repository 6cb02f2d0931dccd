"""Tests for stored tables and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tastekin.sources import store
from tastekin.sources.scratch import scratch_path, stage_measured
from tastekin.sources.store import StoredTable
from tests.support import assert_same_rows, make_df

SCHEMA = "k string, v int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def reopen_table(table):
    return StoredTable(table.spark, table.path)


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, table):
    assert not table.exists()
    assert StoredTable(spark, table.path, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_read_from_same_table(table, rows):
    first_snapshot = table.replace(rows(("a", 1)))
    table.replace(table.read().selectExpr("k", "v + 1 AS v"))

    assert_same_rows(reopen_table(table).read(), [("a", 2)])
    assert_same_rows(first_snapshot, [("a", 1)])
    assert_same_rows(table.read(as_of=0), [("a", 1)])


def test_failed_or_uncommitted_write_preserves_existing_rows(table, rows):
    table.replace(rows(("a", 1)))
    table.replace(rows(("unfinished", 2)))
    Path(table.folders()[0], "_SUCCESS").unlink()
    with pytest.raises(SparkRuntimeException, match="stopped midway"):
        table.replace(
            rows(("failed", 3)).filter("raise_error('stopped midway') IS NULL")
        )

    assert_same_rows(reopen_table(table).read(), [("a", 1)])
    table.append(rows(("b", 4)))
    assert_same_rows(reopen_table(table).read(), [("a", 1), ("b", 4)])


def test_upsert_replaces_or_deletes_all_rows_for_key(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.upsert(
        rows(("a", 3), ("e", 1), ("e", 2)), ["k"], clear=rows(("a", 0), ("b", 0))
    )
    table.upsert(rows(("b", 5)), ["k"], clear=rows(("c", 0)))

    assert_same_rows(
        reopen_table(table).read(), [("a", 3), ("b", 5), ("d", 1), ("e", 1), ("e", 2)]
    )


def test_versioned_write_is_idempotent(table, rows):
    table.append(rows(("a", 1)), version=7)
    retry_result = reopen_table(table).append(rows(("a", 2)), version=7)

    assert_same_rows(retry_result, [("a", 1)])
    assert_same_rows(table.read(), [("a", 1)])


def test_pending_upserts_are_compacted_into_snapshot(table, rows, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    for version in range(4):
        table.upsert(
            rows(("same", version), (f"own{version}", 0)), ["k"], version=version
        )

    assert len(table.folders()) == 2
    assert_same_rows(table.read(), [("same", 3), *[(f"own{n}", 0) for n in range(4)]])
    assert_same_rows(table.read(as_of=1), [("same", 1), ("own0", 0), ("own1", 0)])


def test_load_or_build_rebuilds_only_on_refresh(table, rows):
    table.load_or_build(lambda: rows(("a", 1)))

    assert_same_rows(
        table.load_or_build(lambda: pytest.fail("built again")), [("a", 1)]
    )
    assert_same_rows(
        table.load_or_build(lambda: rows(("a", 2)), refresh=True), [("a", 2)]
    )


def test_staging_collects_metrics_even_for_empty_input(rows):
    staged_df, metrics = stage_measured(rows(("a", 1), ("b", 5)), top="max(v)")
    assert metrics == {"top": 5}
    assert stage_measured(staged_df.filter("false"), n="count(*)")[1] == {"n": 0}


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    assert scratch_path(fake_session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/t"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(fake_session("yarn", None))
