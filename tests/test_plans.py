"""Check physical plans for regressions that would only surface at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from railhouse.analyses import ANALYSES
from railhouse.operators import numbering
from railhouse.plans.audits.keys import dim_id_drift
from railhouse.plans.documents.versions import delay_cause_ranking
from railhouse.plans.events import read_events
from railhouse.plans.reports.lookups import station_day_lookup
from railhouse.plans.silver.watermarks import get_rows_after
from railhouse.plans.specs import load_spec_sql
from railhouse.plans.star.dimensions import dim_trains_stable_ids
from railhouse.plans.star.loads import star_null_safe_load, star_weekly_merge
from railhouse.settings import AS_OF
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch
from tests.compare import assert_same_rows, run_sql

# These may use a single partition: they end in one row, a top 10, or a sort over calendar days.
SINGLE_PARTITION_QUERIES = {
    "approx_delay_hotspots",
    "missing_day_gaps",
    "newest_events",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_watermark_filter_is_pushed_down(spark, odd_feed, plan_of):
    plan = plan_of(get_rows_after(Feed(spark, odd_feed).rows(), AS_OF))
    assert f"GreaterThan(departureDate,{AS_OF})" in plan


def test_lookup_filters_are_pushed_down(spark, odd_feed, plan_of):
    plan = plan_of(station_day_lookup(spark, odd_feed))
    assert (
        "EqualTo(stationShortCode,OND)" in plan
        and "LessThanOrEqual(scheduledTime," in plan
    )


def test_events_are_partially_deduplicated_before_shuffle(spark, odd_feed, plan_of):
    plan = plan_of(read_events(spark, odd_feed), "simple")
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_events_are_parsed_once_and_unused_columns_are_pruned(spark, odd_feed, plan_of):
    plan = plan_of(read_events(spark, odd_feed).select("cancelled"))
    assert plan.count("RLIKE") == 1 and "actualTime" not in plan


def test_unused_nested_fields_are_pruned(spark, odd_feed, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: .*", plan_of(delay_cause_ranking(spark, odd_feed))
    )
    assert "causes" in read_schema and "scheduledTime" not in read_schema


def test_partition_read_lists_only_requested_partition(spark, odd_feed, warehouse):
    warehouse.bronze.append(Feed(spark, odd_feed).rows())
    single_file_df = warehouse.bronze.read().where(F.col("file_path") == "stray")
    (partition_key,) = warehouse.bronze.partitions_of(single_file_df)
    input_files = warehouse.bronze.read([partition_key]).inputFiles()
    assert input_files and all(partition_key in path for path in input_files)


@pytest.mark.parametrize("name", ANALYSES)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, odd_feed, plan_of, name
):
    feed = Feed(spark, odd_feed)
    with patch.object(
        Scratch, "pin", autospec=True, side_effect=Scratch.pin
    ) as pin_spy:
        result_df = ANALYSES[name](feed.rows(), feed.stations())
    step_dfs = [*(call.args[1] for call in pin_spy.call_args_list), result_df]
    plan = "".join(plan_of(df, "simple") for df in step_dfs)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|InArrow|InPandas", plan
    )
    assert name in SINGLE_PARTITION_QUERIES or "Exchange SinglePartition" not in plan


@pytest.mark.parametrize(
    "query",
    [dim_id_drift, dim_trains_stable_ids, star_null_safe_load, star_weekly_merge],
)
def test_results_match_with_small_data_optimizations_disabled(
    spark, odd_feed, with_settings, monkeypatch, query
):
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", 0)
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(query(spark, odd_feed), run_sql(odd_feed, load_spec_sql(query)))
