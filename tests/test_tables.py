"""Test table storage, merge operations and scratch space."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railhouse.operators.merge import (
    append_new_rows,
    find_rows_with_new_keys,
    update_where,
    upsert,
)
from railhouse.schemas import LONG, STRING, struct
from railhouse.sources.local_rows import local_frame
from railhouse.sources.scratch import Scratch, get_shared_folder
from railhouse.sources.table import Partitioning
from railhouse.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.faults import crash_before, list_data_files

ITEM_SCHEMA = struct(key=LONG, version=LONG, value=STRING)
TENS_PARTITIONING = Partitioning(
    "tens", LONG, lambda: F.floor(F.col("key") / 10), regroup=True
)


def items(spark, *rows):
    return local_frame(spark, rows, ITEM_SCHEMA)


def insert_missing(table, source_df, key_columns, turn=None):
    with Scratch(table.spark, "test") as scratch:
        table.append(
            find_rows_with_new_keys(table, source_df, key_columns, scratch, turn)
        )


@pytest.fixture
def table(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "odd [name] *")).table(
        "items", ITEM_SCHEMA, TENS_PARTITIONING
    )
    table.append(items(spark, (1, 1, "a"), (2, 1, "b"), (11, 1, "c"), (None, 1, "d")))
    return table


def test_unwritten_table_is_empty(warehouse):
    table = warehouse.table("items", ITEM_SCHEMA, TENS_PARTITIONING)
    assert (table.exists(), table.read().count(), table.greatest("key")) == (
        False,
        0,
        None,
    )


def test_reads_only_requested_partitions_including_null(table):
    assert collect_tuples(table.read([1, None]), "value") == [("c",), ("d",)]
    assert table.read([]).count() == 0


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([None, 1, 2, 11, 21]),
            st.integers(0, 99),
            st.none() | st.just("x"),
        ),
        min_size=9,
        unique_by=lambda row: row[1],
    )
)
def test_upsert_keeps_latest_version_regardless_of_order(spark, rows):
    table = Warehouse.temporary(spark).table("items", ITEM_SCHEMA, TENS_PARTITIONING)
    for batch in (rows[:3], rows[3:6], rows[2:]):
        upsert(table, items(spark, *batch), ["key"], "version")
    latest_by_key = {row[0]: row for row in sorted(rows, key=lambda row: row[1])}
    assert collect_tuples(table.read()) == collect_tuples(
        items(spark, *latest_by_key.values())
    )


def test_upsert_preserves_other_partitions_and_removes_staged_files(spark, table):
    unaffected_files = list_data_files(f"{table.path}/tens=1")
    upsert(table, items(spark, (1, 2, None)), ["key"], "version")
    assert (
        unaffected_files and list_data_files(f"{table.path}/tens=1") == unaffected_files
    )
    assert list_data_files(table.root) == list_data_files(table.path)


def test_upsert_matches_existing_keys_in_large_batch(spark, warehouse):
    modulo_partitioning = Partitioning(
        "rest", LONG, lambda: F.nullif(F.col("key") % 3, F.lit(0))
    )
    table = warehouse.table("items", ITEM_SCHEMA, modulo_partitioning)
    table.append(items(spark, (0, 1, "old"), (1, 1, "old"), (9002, 1, "kept")))
    insert_only_partition_files = list_data_files(f"{table.path}/rest=2")
    batch = [(key, 2, "new") for key in range(9000)]
    upsert(table, items(spark, *batch), ["key"], "version")
    assert sorted(collect_tuples(table.read())) == [*batch, (9002, 1, "kept")]
    assert (
        insert_only_partition_files
        and insert_only_partition_files < list_data_files(f"{table.path}/rest=2")
    )


def test_rewrite_failing_during_evaluation_leaves_table_unchanged(spark, table):
    rows_before = collect_tuples(table.read())
    with pytest.raises(Exception, match="broken"):
        table.rewrite(
            table.read().withColumn("value", F.raise_error("broken").cast("string"))
        )
    assert collect_tuples(table.read()) == rows_before


def test_upsert_recovers_from_crash_during_partition_swap(spark, table):
    with crash_before("_publish", "items"):
        upsert(table, items(spark, (1, 2, "new")), ["key"], "version")
    # Simulate the worst case: the old partition is deleted but the new one is not yet published.
    for path in list_data_files(f"{table.path}/tens=0"):
        path.unlink()

    merged_rows = [(None, 1, "d"), (1, 2, "new"), (2, 1, "b"), (11, 1, "c")]
    assert collect_tuples(table.read()) == merged_rows
    upsert(table, items(spark, (3, 1, "e"), (12, 1, "f")), ["key"], "version")
    upsert(table, items(spark, (12, 2, "g")), ["key"], "version")
    assert set(collect_tuples(table.read())) == {
        *merged_rows,
        (3, 1, "e"),
        (12, 2, "g"),
    }


def test_insert_missing_keeps_batch_duplicates_and_skips_existing_keys(spark, table):
    batch_df = items(spark, (1, 9, "late"), (None, 9, "late"), (3, 1, "e"), (3, 1, "e"))
    for _ in range(2):
        insert_missing(table, batch_df, ["key"])
        assert [value for (value,) in collect_tuples(table.read(), "value")] == list(
            "abcdee"
        )


def test_insert_missing_keeps_earliest_version_of_each_new_key(spark, table):
    batch_df = items(
        spark, (1, 5, "late"), (3, 5, "e"), (3, 5, "f"), (3, 6, "late"), (4, 6, "g")
    )
    insert_missing(table, batch_df, ["key"], turn="version")
    assert [value for (value,) in collect_tuples(table.read(), "value")] == list(
        "abcdefg"
    )


def test_append_new_rows_compares_all_columns(spark, table):
    append_new_rows(table, items(spark, (None, 1, "d"), (1, 1, None), (1, 1, None)))
    assert table.read().count() == 5


def test_update_where_evaluates_all_assignments_against_original_row(table):
    unaffected_files = list_data_files(f"{table.path}/tens=1")
    update_where(
        table, F.col("value") == "a", {"value": F.lit("z"), "version": F.lit(7)}
    )
    assert collect_tuples(table.read()) == [
        (None, 1, "d"),
        (1, 7, "z"),
        (2, 1, "b"),
        (11, 1, "c"),
    ]
    assert list_data_files(f"{table.path}/tens=1") == unaffected_files


def test_scratch_uses_shared_folder_and_removes_only_its_own_files(spark):
    shared_folder = Path(get_shared_folder(spark))
    paths_before = set(shared_folder.iterdir())
    with Scratch(spark, "test") as scratch:
        materialized = scratch.pin(spark.range(5), total=F.sum("id"))
        assert (
            materialized.rows,
            materialized.figures,
            materialized.frame.count(),
        ) == (5, {"total": 10}, 5)
        assert set(shared_folder.iterdir()) - paths_before == {Path(scratch.folder)}
    assert set(shared_folder.iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
