"""Tests for versioned tables, surrogate keys, watermark logs and scratch storage."""

import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from tests.comparing import assert_same_rows
from tiffin.operators import surrogates
from tiffin.operators.batch_keys import BatchKeys
from tiffin.sources.mark_logs import collect_watermarks
from tiffin.storage.changes import unseen_changes
from tiffin.storage.layout import Layout
from tiffin.storage.marks import WatermarkLog
from tiffin.storage.scratch import materialize, scratch_scope
from tiffin.storage.table import Dimension, Table

DDL = "key string, name string, size int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a folder, oddly=named" / "things"), DDL, ("key",)
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), DDL)


def test_merge_writes_only_changed_rows_and_matches_null_keys(table, rows, either_size):
    assert table.read().count() == 0
    table.merge(rows(("a", "x", 1), ("b", "x", 1), (None, "x", 1)))
    assert table.merge(rows(("a", "x", 1), (None, None, 2), ("c", "y", 3))) == 2
    assert_same_rows(
        table.read(), [("a", "x", 1), ("b", "x", 1), (None, None, 2), ("c", "y", 3)]
    )
    assert table.merge(table.read()) == 0
    assert table.version() == 2


def test_merge_preserves_keep_columns_even_when_null(table, rows):
    table.merge(rows(("a", None, 1), ("b", "old", 1)))
    table.merge(
        rows(("a", "new", 2), ("b", "new", None), ("c", "new", 2)), keep=["name"]
    )
    assert_same_rows(
        table.read(), [("a", None, 2), ("b", "old", None), ("c", "new", 2)]
    )


def test_merge_ignores_stale_updates(table, rows):
    table.merge(rows(("a", "m", 5), ("b", "m", 5), ("c", "m", 5)))
    table.merge(
        rows(("a", "z", 4), ("b", "z", 5), ("c", None, 5)), newest_by=["size", "name"]
    )
    assert_same_rows(table.read(), [("a", "m", 5), ("b", "z", 5), ("c", "m", 5)])


def test_deleted_key_can_be_reinserted(table, rows, either_size):
    table.insert_missing(rows(("a", "x", 1), ("b", "x", 1), ("c", "y", 1)))
    table.merge(rows(("b", "x", 2)), replacing=table.read().filter("name = 'x'"))
    table.delete(rows(("c", None, None)))
    assert_same_rows(table.read(), [("b", "x", 2)])
    assert table.insert_missing(rows(("a", "back", 3), ("b", "ignored", 3))) == 1
    assert_same_rows(table.read(), [("a", "back", 3), ("b", "x", 2)])
    assert table.read(version=1).count() == 3


def test_small_batch_merges_into_large_table(spark, table, rows, as_if_large):
    table.merge(
        spark.range(20_000).selectExpr(
            "string(id) key", "md5(string(id)) name", "1 size"
        )
    )
    table.merge(rows(("7", "changed", 101), ("new", "added", 1)))
    table.insert_missing(rows(("8", "ignored", 5), ("newer", "added", 1)))
    assert tuple(table.read().agg(count("*"), F.sum("size")).first()) == (
        20_002,
        20_102,
    )


def test_failed_merge_leaves_table_unchanged(table, rows):
    table.merge(rows(("a", "x", 1)))
    failing_expr = when(col("key") == "b", raise_error("lost source")).otherwise(2)
    with pytest.raises(Exception, match="lost source"):
        table.merge(rows(("a", "y", 2), ("b", "y", 2)).withColumn("size", failing_expr))
    assert_same_rows(table.read(), [("a", "x", 1)])
    table.merge(rows(("a", "z", 3)))
    assert_same_rows(table.read(), [("a", "z", 3)])


def test_compaction_preserves_rows_change_history_and_obsolete_dirs(table, rows):
    partitioned = replace(table, layout=Layout(day_column="name"))
    partitioned.merge(rows(("a", "monday", 1), ("b", "tuesday", 1)))
    partitioned.merge(rows(("a", "tuesday", 2)))
    partitioned.compact()
    assert_same_rows(partitioned.read(), [("a", "tuesday", 2), ("b", "tuesday", 1)])
    assert_same_rows(partitioned.changes_since(1), [("a", "tuesday", 2)])
    assert all("name=tuesday" in file for file in partitioned.read().inputFiles())
    assert [Path(path).exists() for path in partitioned.obsolete_paths()] == [
        True,
        True,
    ]
    assert (partitioned.version(), partitioned.obsolete_paths(version=1)) == (2, [])


def test_compaction_rewrites_only_files_with_superseded_rows(table, rows):
    partitioned = replace(table, layout=Layout(day_column="name"))
    partitioned.merge(
        rows(
            ("a", "day 1/2", 1), ("b", "day 2", 1), ("c", "day 3", 1), ("d", "day 4", 1)
        )
    )
    unchanged_files = {
        file for file in partitioned.read().inputFiles() if "day%201" in file
    }
    for operation, row in [
        (partitioned.merge, ("b", "day 2", 2)),
        (partitioned.delete, ("c", None, None)),
    ]:
        operation(rows(row))
        partitioned.compact()
        for path in map(Path, partitioned.obsolete_paths()):
            shutil.rmtree(path) if path.is_dir() else path.unlink()
    expected = [("a", "day 1/2", 1), ("b", "day 2", 2), ("d", "day 4", 1)]
    assert_same_rows(partitioned.stored_rows(), expected)
    files = set(partitioned.read().inputFiles())
    assert len(files) == 3 and len(unchanged_files & files) == 1
    partitioned.compact()
    assert set(partitioned.read().inputFiles()) == files


@pytest.mark.parametrize("listed_rows", [100, 2])
def test_batch_key_filter_keeps_matching_rows_and_prunes_others(
    spark, rows, settings, listed_rows
):
    keys = [None, "", "it's {a}", "k0000", "k9998", "k9999", "🍜"]
    stored_df = spark.range(10_000).select(format_string("k%04d", "id").alias("key"))
    batch_df = rows(*[(key, None, None) for key in keys]).select("key")
    with settings({"spark.tiffin.listedRows": listed_rows}):
        filtered_df = (
            stored_df.union(batch_df)
            .distinct()
            .filter(BatchKeys(batch_df, "key").admit("key"))
        )
    assert_same_rows(filtered_df, batch_df)


def test_surrogate_keys_stay_unique_and_stable_on_hash_collision(
    spark, tmp_path, rows, monkeypatch
):
    def weak_hash(key, attempt):
        return pmod(xxhash64(*key, lit(attempt)), lit(3 * 8**attempt))

    monkeypatch.setattr(surrogates, "hashed_id", weak_hash)
    dimension = Dimension(spark, str(tmp_path), f"id bigint, {DDL}", ("key",))
    dimension.merge(rows(*[(key, "first", 1) for key in "mnopqr"]))
    before = dict(dimension.read().select("key", "id").collect())
    dimension.merge(rows(*[(key, "second", 2) for key in "abcdepqr"]))
    after = dict(dimension.read().select("key", "id").collect())
    assert len(set(after.values())) == dimension.read().count() == 11
    assert before.items() <= after.items()


def test_watermarks_are_typed_and_use_latest_entry(spark, tmp_path):
    watermarks = WatermarkLog(spark, str(tmp_path / "marks"))
    noon = datetime(2024, 1, 1, 12)
    assert watermarks.entries().count() == 0
    for watermark in (9, 10, 4):
        watermarks.log("outbox", watermark)
    watermarks.log("orders", noon)
    assert (
        watermarks.current("outbox", 0),
        watermarks.current("orders", datetime.min),
    ) == (4, noon)
    assert watermarks.current("users", datetime.min) == datetime.min
    assert collect_watermarks(watermarks.entries(), "staging").items() >= {
        ("outbox", 4),
        ("orders", noon),
    }


def test_changes_are_marked_consumed_only_on_success(spark, tmp_path, table, rows):
    watermarks = WatermarkLog(spark, str(tmp_path / "marks"))
    table.merge(rows(("a", "x", 1)))
    with pytest.raises(InterruptedError), unseen_changes(watermarks, "reader", table):
        raise InterruptedError
    with unseen_changes(watermarks, "reader", table) as changes:
        assert changes.count() == 1
    with unseen_changes(watermarks, "reader", table) as changes:
        assert changes is None


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert inner_path.is_relative_to(urlparse(checkpoint_dir).path)
    assert not inner_path.parent.exists()
    assert outer_df.count() == 3
