from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import collect_sorted_rows
from wakeline.session import run_concurrently
from wakeline.sources import scratch
from wakeline.sources.files import Location
from wakeline.sources.scratch import materialize, scratch_folder, scratch_scope
from wakeline.sources.table import MergeTable, Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def create_failing_df(spark):
    return spark.range(8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7, "disk full").isNull()
    )


def test_read_raises_on_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_resolves_columns_by_name(spark, table):
    table.create(StructType.fromDDL("id bigint, name string, note string"))
    table.append(spark.sql("SELECT 'one' AS name, 1 AS id"))
    table.create(StructType.fromDDL("other int"))
    assert collect_sorted_rows(table.read()) == [(1, "one", None)]
    with pytest.raises(ValueError, match="has no column extra"):
        table.append(spark.sql("SELECT 1 AS extra"))


def test_replace_changes_schema_and_preserves_reader_snapshot(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.sql("SELECT 'new' AS name"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [("new",)],
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace, Table.rewrite])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        write(table, create_failing_df(spark))
    table.append(spark.range(2, 3))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_tagged_append_is_idempotent_and_retryable_after_failure(spark, table):
    with pytest.raises(Exception, match="disk full"):
        table.append(create_failing_df(spark), "batch-0")
    for tag in ("batch-0", "batch-0", "batch-1"):
        table.append(spark.range(1), tag)
    assert table.read().count() == 2


def test_partition_columns_preserve_type_and_nulls(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["part"])
    df = spark.range(3).selectExpr("nullif(id, 1) AS part", "id")
    for batch_df in (df.limit(0), df, df):
        table.append(batch_df)
    assert table.read().dtypes == df.dtypes
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df.union(df))
    assert len(list(tmp_path.glob("*/part=2"))) == 2


def test_compaction_preserves_merged_rows_and_tags(spark, table):
    totals_table = MergeTable(
        table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), compact_after=3
    )
    for tag in "abccd":
        totals_table.merge(spark.range(2).withColumn("n", F.lit(1)), tag)
    assert collect_sorted_rows(totals_table.read()) == [(0, 4), (1, 4)]
    assert len(table.live_folders()) == 2


def test_small_merge_does_not_trigger_compaction_of_large_table(spark, table):
    keys_table = MergeTable(table, lambda df: df.distinct(), compact_after=2)
    keys_table.merge(spark.range(100_000))
    keys_table.merge(spark.range(1))
    assert len(table.live_folders()) == 2


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark,
            lambda: scratch_folder(spark, "a"),
            lambda: scratch_folder(spark, "b"),
        )
        assert all(Location(spark, path).exists() for path in scoped_dirs)
    assert not any(Location(spark, path).exists() for path in scoped_dirs)
    assert unscoped_df.count() == 3


def test_scratch_folder_is_created_under_session_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert Path(scratch_folder(spark, "step")).parent == tmp_path


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "is_single_process", lambda session: False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "step")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
