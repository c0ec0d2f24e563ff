"""Tests that the audits detect injected data quality issues. All faults are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from railhouse.errors import StarIntegrityError
from railhouse.plans.audits.funnel import row_funnel
from railhouse.plans.audits.integrity import (
    INTEGRITY_CHECKS,
    require_star_integrity,
    star_integrity,
)
from railhouse.plans.audits.keys import shared_keys
from railhouse.plans.audits.station_codes import unknown_codes
from railhouse.plans.landing.coverage import daily_coverage
from railhouse.plans.star.loads import build_complete_star
from railhouse.schemas import RESPONSE, STATION_LOOKUP
from railhouse.sources.local_rows import local_frame
from tests.compare import collect_tuples
from tests.feeds import bronze, register, row


def test_integrity_check_detects_each_violation_type(spark, warehouse):
    build_complete_star(
        bronze(spark, row(1), row(2, trainNumber=2)), register(spark), warehouse
    )
    require_star_integrity(warehouse)

    stations = warehouse.dim_stations
    operators = warehouse.dim_operators
    stations.append(stations.read().withColumn("station_short_code", F.lit("BBB")))
    operators.append(operators.read().withColumn("operator_id", F.lit(2)))
    warehouse.dim_trains.rewrite(warehouse.dim_trains.read().filter("train_number = 1"))
    assert collect_tuples(
        star_integrity(warehouse), "dimension", *INTEGRITY_CHECKS
    ) == [
        ("date", 0, 0, 0),
        ("operator", 0, 1, 0),
        ("station", 1, 0, 0),
        ("train", 0, 0, 1),
    ]
    with pytest.raises(StarIntegrityError, match="train: 1 orphan_facts"):
        require_star_integrity(warehouse)


def test_classifies_duplicate_keys_as_copies_revisions_or_collisions(spark):
    bronze_df = bronze(
        spark,
        *(row(n, file_path=str(n)) for n in (1, 2)),
        *(row(n, trainNumber=2, differenceInMinutes=n) for n in (3, 4, 5)),
        *(row(n, trainNumber=3, scheduledTime=f"error {n}") for n in (6, 7)),
        row(8, trainNumber=4),
    )
    assert collect_tuples(
        shared_keys(bronze_df), "kind", "row_count", "files", "variants"
    ) == [
        ("collision", 2, 1, 2),
        ("copy", 2, 2, 1),
        ("revision", 3, 1, 3),
    ]


def test_funnel_counts_remaining_rows_at_each_step(spark):
    bronze_df = bronze(
        spark, row(1, type=None), row(2), row(3), row(4, trainNumber=2, trainType=None)
    )
    (counts,) = collect_tuples(
        row_funnel(bronze_df, date(2025, 1, 1), date(2025, 12, 31))
    )
    assert counts[3:] == (4, 3, 2, 1)


def test_suggests_registered_code_for_misspelled_station_codes(spark):
    composed, decomposed = "ÄB", "ÄB"
    codes = [composed, decomposed, f"{composed.lower()} ", "AB", None]
    bronze_df = bronze(
        spark, *(row(n, stationShortCode=code) for n, code in enumerate(codes))
    )
    unknown_df = unknown_codes(
        bronze_df, local_frame(spark, [("Name", composed)], STATION_LOOKUP)
    )
    suggestions = dict(
        collect_tuples(unknown_df, "station_short_code", "suggested_code")
    )
    assert suggestions == {codes[1]: composed, codes[2]: composed, "AB": None}


def test_coverage_reports_refetch_reason_per_day(spark):
    running, finished = (
        {"trainNumber": 1, "runningCurrently": flag} for flag in (True, False)
    )
    bodies = [
        (1, [running]),
        (1, [finished]),
        (3, [running]),
        (4, []),
        (5, [finished]),
        (5, "cut off"),
    ]
    fetched_at = datetime(2025, 2, 9, tzinfo=UTC)
    responses = [
        (n, date(2025, 2, day), fetched_at, json.dumps(body))
        for n, (day, body) in enumerate(bodies)
    ]
    coverage_df = daily_coverage(local_frame(spark, responses, RESPONSE))
    reasons = [
        reason
        for _, reason in collect_tuples(coverage_df, "request_date", "refetch_reason")
    ]
    assert reasons == [None, "never_fetched", "unfinished", "no_trains", "rejected"]


def test_only_complete_refetch_supersedes_rejected_response(spark):
    one_train = [{"trainNumber": 1}]
    both_trains = [{"trainNumber": 1}, {"trainNumber": 2}]
    # One list of (fetch hour, response body) pairs per day.
    responses_by_day = [
        [(0, "cut off"), (5, both_trains)],
        [(0, "cut off"), (1, both_trains)],
        [(0, "cut off"), (0, both_trains), (5, one_train)],
        [(0, both_trains), (5, "cut off")],
        [(0, "cut off"), (5, [])],
    ]
    responses = [
        (
            0,
            date(2025, 2, day),
            datetime(2025, 2, 9, hour, tzinfo=UTC),
            json.dumps(body),
        )
        for day, day_responses in enumerate(responses_by_day, 1)
        for hour, body in day_responses
    ]
    coverage_df = daily_coverage(local_frame(spark, responses, RESPONSE))
    reasons = [
        reason
        for _, reason in collect_tuples(coverage_df, "request_date", "refetch_reason")
    ]
    assert reasons == [None, "rejected", "rejected", "rejected", "rejected"]


def test_integrity_check_fails_when_star_schema_is_missing(warehouse):
    with pytest.raises(StarIntegrityError, match="has no fact_trains"):
        require_star_integrity(warehouse)
