"""Test that failed rebuilds are retryable and leave the old state, the new state or a clear error."""

import pytest
from pyspark.sql import functions as F

from railhouse.errors import IncompleteRebuild
from railhouse.plans.audits.integrity import INTEGRITY_CHECKS, count_key_violations
from railhouse.plans.gold.aggregates import rebuild_gold
from railhouse.plans.gold.report_page import read_star_view
from railhouse.plans.silver.loads import backfill, load_new_days
from railhouse.plans.star.loads import build_complete_star
from railhouse.plans.star.repair import copy_stored_star, repair_star
from railhouse.sources.feed import Feed
from railhouse.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.faults import crash_before, list_data_files
from tests.feeds import bronze, register, row


def make_bronze_for_stations(spark, station_codes):
    return bronze(
        spark, *(row(ord(code), stationShortCode=code) for code in station_codes)
    )


def test_overwrite_failure_during_compute_preserves_old_rows(spark, warehouse):
    warehouse.bronze.overwrite(make_bronze_for_stations(spark, "AB"))
    failing_df = make_bronze_for_stations(spark, "C").withColumn(
        "type", F.raise_error("broken").cast("string")
    )
    with pytest.raises(Exception, match="broken"):
        warehouse.bronze.overwrite(failing_df)
    assert collect_tuples(warehouse.bronze.read(), "stationShortCode") == [
        ("A",),
        ("B",),
    ]


def test_overwrite_failure_during_publish_exposes_only_new_rows(spark, warehouse):
    warehouse.bronze.overwrite(bronze(spark, row(1, file_path="old")))
    with crash_before("_publish", "bronze"):
        warehouse.bronze.overwrite(bronze(spark, row(2, file_path="new")))
    assert collect_tuples(warehouse.bronze.read(), "row_id") == [(2,)]
    warehouse.bronze.append(bronze(spark, row(3)))
    assert collect_tuples(spark.read.parquet(warehouse.bronze.path), "row_id") == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("table", ["silver", "silver_log"])
def test_failed_backfill_blocks_incremental_load(spark, warehouse, table):
    tables = warehouse.silver, warehouse.silver_log
    backfill(make_bronze_for_stations(spark, "AB"), *tables)
    with crash_before("_save", table):
        backfill(make_bronze_for_stations(spark, "ABC"), *tables)
    with pytest.raises(IncompleteRebuild):
        load_new_days(make_bronze_for_stations(spark, "ABC"), *tables)
    backfill(make_bronze_for_stations(spark, "ABC"), *tables)
    assert (
        warehouse.silver.read().count(),
        warehouse.silver_log.greatest("row_count"),
    ) == (3, 3)


def test_stale_facts_never_reference_reassigned_surrogate_keys(spark, warehouse):
    build_complete_star(
        make_bronze_for_stations(spark, "B"), register(spark), warehouse
    )
    for failing_table in warehouse.star():
        with crash_before("_save", failing_table.name):
            build_complete_star(
                make_bronze_for_stations(spark, "AB"), register(spark), warehouse
            )
        for table in warehouse.star():
            pytest.raises(IncompleteRebuild, table.read)
    build_complete_star(
        make_bronze_for_stations(spark, "AB"), register(spark), warehouse
    )
    assert collect_tuples(
        read_star_view(warehouse), "row_id", "station_short_code"
    ) == [(65, "A"), (66, "B")]


def test_gold_rebuild_is_atomic_per_table(spark, warehouse):
    count_columns = {
        "gold_daily": "events",
        "gold_cube": "events",
        "gold_station_year": "row_count",
    }
    rebuild_gold(bronze(spark, row(1)), register(spark), warehouse)
    for num_rebuilt, failing_table in enumerate(count_columns):
        with crash_before("_save", failing_table):
            rebuild_gold(
                bronze(spark, row(1), row(2, trainNumber=2)), register(spark), warehouse
            )
        counts = [
            getattr(warehouse, table).greatest(column)
            for table, column in count_columns.items()
        ]
        assert counts == [2] * num_rebuilt + [1] * (len(count_columns) - num_rebuilt)


def test_repeatedly_interrupted_star_repair_matches_clean_run(
    spark, odd_feed, tmp_path
):
    feed = Feed(spark, odd_feed)
    baseline_star, interrupted_star = (
        copy_stored_star(feed, Warehouse(spark, str(tmp_path / n))) for n in "ab"
    )
    repair_star(*baseline_star, feed.stations())
    fact_table, dimensions, quarantine = interrupted_star
    for name in ("stored_fact", "stored_stations"):
        with crash_before("_save", name):
            repair_star(*interrupted_star, feed.stations())
        pytest.raises(IncompleteRebuild, fact_table.read)
    repair_star(*interrupted_star, feed.stations())

    def collect_star_rows(fact_table, dimensions, quarantine):
        return [
            collect_tuples(table.read())
            for table in (fact_table, quarantine, *dimensions.values())
        ]

    assert collect_star_rows(*interrupted_star) == collect_star_rows(*baseline_star)
    dimension_dfs = {name: table.read() for name, table in dimensions.items()}
    assert (
        collect_tuples(
            count_key_violations(fact_table.read(), dimension_dfs), *INTEGRITY_CHECKS
        )
        == [(0, 0, 0)] * 4
    )
    orphans_df = quarantine.read().filter("train_id = 9")
    assert {
        "train" in failed_dims
        for (failed_dims,) in collect_tuples(orphans_df, "failed_dimensions")
    } == {True}

    files_before = list_data_files(fact_table.root)
    assert set(
        collect_tuples(repair_star(*interrupted_star, feed.stations()), "action")
    ) == {("kept",)}
    assert list_data_files(fact_table.root) == files_before
