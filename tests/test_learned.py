"""Test model accuracy on held-out data and check for data leakage."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from railhouse.plans.events import read_events
from railhouse.plans.learned.imputation import (
    impute_delays,
    impute_held_out,
    learned_delay_imputation,
    with_features,
)
from railhouse.plans.learned.late_arrival import (
    learned_late_arrival,
    predict_late_arrivals,
)
from railhouse.plans.learned.scores import model_scores
from railhouse.plans.learned.station_rhythms import learned_station_clusters
from railhouse.plans.learned.traffic_forecast import (
    forecast_traffic,
    learned_traffic_forecast,
)
from tests.compare import assert_same_rows, expected_rows, collect_tuples
from tests.feeds import row, write_feed

DELAY_COLUMN = "difference_in_minutes"
SPLIT_DATE = date(2025, 3, 1)
LAST_DAY = date(2025, 3, 23)


def run_reference_query(feed, sql):
    return [tuple(row.values()) for row in expected_rows(feed, sql)]


def read_model_scores(warehouse):
    return dict(collect_tuples(model_scores(warehouse).read(), "metric", "value"))


def test_imputation_covers_held_out_and_missing_delays(spark, any_feed):
    actual = collect_tuples(learned_delay_imputation(spark, any_feed))
    assert [row[:2] for row in actual] == run_reference_query(
        any_feed,
        """SELECT row_id, difference_in_minutes FROM latest_events WHERE cancelled IS NOT TRUE
        AND (difference_in_minutes IS NULL OR row_id % 10 = 0) ORDER BY row_id""",
    )
    assert all(math.isfinite(row[2]) for row in actual)


def test_imputation_beats_mean_baseline_without_leakage(
    spark, recorded_feed, warehouse
):
    events_df = read_events(spark, recorded_feed)
    model_dir = f"{warehouse.root}/models"
    predictions_df = impute_held_out(events_df, warehouse, f"{model_dir}/honest")
    y_true, y_pred = np.array(
        [row[1:] for row in collect_tuples(predictions_df) if row[1] is not None]
    ).T
    ((mean_delay,),) = run_reference_query(
        recorded_feed,
        f"SELECT avg({DELAY_COLUMN}) FROM latest_events WHERE cancelled IS NOT TRUE AND row_id % 10 <> 0",
    )
    expected_scores = {
        "model_mae": abs(y_true - y_pred).mean(),
        "mean_mae": abs(y_true - mean_delay).mean(),
    }
    assert read_model_scores(warehouse) == pytest.approx(expected_scores)
    assert expected_scores["model_mae"] < 0.3 * expected_scores["mean_mae"]
    assert LinearRegressionModel.load(f"{model_dir}/honest").coefficients.norm(1) > 0

    imputed_df = impute_delays(events_df, f"{model_dir}/honest")
    assert (
        imputed_df.filter(F.col(DELAY_COLUMN).isNotNull()).count() == events_df.count()
    )
    observed_df = events_df.filter(F.col(DELAY_COLUMN).isNotNull())
    assert observed_df.exceptAll(
        imputed_df.filter("NOT estimated").drop("estimated")
    ).isEmpty()

    is_held_out = (F.col("row_id") % 10 == 0) & F.col(DELAY_COLUMN).isNotNull()
    perturbed_df = events_df.withColumns(
        {
            DELAY_COLUMN: F.when(is_held_out, 500).otherwise(F.col(DELAY_COLUMN)),
            "actual_time": F.when(~is_held_out, F.col("actual_time")),
        }
    )
    perturbed_predictions_df = impute_held_out(
        perturbed_df, warehouse, f"{model_dir}/altered"
    )
    assert_same_rows(
        perturbed_predictions_df.drop("true_minutes"),
        predictions_df.drop("true_minutes"),
    )


def test_anchor_feature_uses_adjacent_delay_across_time_buckets(spark, tmp_path):
    departure = row(1, scheduledTime="2025-02-03T11:58:00.000Z", differenceInMinutes=40)
    arrival = row(2, scheduledTime="2025-02-03T12:01:00.000Z", differenceInMinutes=None)
    arrival["type"] = "ARRIVAL"
    events_df = read_events(
        spark, write_feed(tmp_path, train_events=[departure, arrival])
    )
    assert collect_tuples(with_features(events_df), "row_id", "anchor") == [
        (1, 0.0),
        (2, 40.0),
    ]


@pytest.mark.parametrize("seconds", [1, 3600])
def test_features_are_independent_of_bucket_size(spark, odd_feed, seconds):
    events_df = read_events(spark, odd_feed)
    assert_same_rows(
        with_features(events_df, seconds), with_features(events_df, 10**12)
    )


def test_late_arrival_scores_every_held_out_run(spark, any_feed):
    actual = collect_tuples(learned_late_arrival(spark, any_feed))
    assert [row[:3] for row in actual] == run_reference_query(
        any_feed,
        f"""SELECT train_number, departure_date, z.{DELAY_COLUMN} > 5
        FROM run_events a JOIN run_events z USING (train_number, departure_date)
        WHERE a.place = 1 AND z.place = z.run_length AND departure_date >= '{SPLIT_DATE}'
            AND a.event_type = 'DEPARTURE' AND z.event_type = 'ARRIVAL'
            AND a.{DELAY_COLUMN} IS NOT NULL AND z.{DELAY_COLUMN} IS NOT NULL ORDER BY ALL""",
    )
    assert all(0 <= row[3] <= 1 for row in actual)


def test_late_arrival_meets_auc_threshold_without_leakage(
    spark, recorded_feed, warehouse
):
    events_df = read_events(spark, recorded_feed)
    model_dir = f"{warehouse.root}/models"
    predictions_df = predict_late_arrivals(
        events_df, warehouse, f"{model_dir}/honest", SPLIT_DATE
    )
    predictions = collect_tuples(predictions_df, "is_late", "probability")
    late_probs, on_time_probs = (
        [p for is_late, p in predictions if is_late == label] for label in (True, False)
    )
    auc = np.mean((np.sign(np.subtract.outer(late_probs, on_time_probs)) + 1) / 2)
    assert auc > 0.8
    assert read_model_scores(warehouse)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    is_held_out = (F.col("departure_date") >= SPLIT_DATE) & (
        F.col("event_type") == "ARRIVAL"
    )
    perturbed_df = events_df.withColumn(
        DELAY_COLUMN,
        F.when(is_held_out, 9 - F.col(DELAY_COLUMN)).otherwise(F.col(DELAY_COLUMN)),
    )
    perturbed_predictions_df = predict_late_arrivals(
        perturbed_df, warehouse, f"{model_dir}/altered", SPLIT_DATE
    )
    assert_same_rows(
        perturbed_predictions_df.drop("is_late"), predictions_df.drop("is_late")
    )


def check_clusters(spark, feed):
    counts = defaultdict(lambda: np.zeros(24))
    hourly_counts_sql = (
        "SELECT station_short_code, hour(scheduled_time), count(*) FROM latest_events"
    )
    for station, hour, count in run_reference_query(
        feed, f"{hourly_counts_sql} GROUP BY ALL"
    ):
        counts[station][hour] = count
    actual = collect_tuples(learned_station_clusters(spark, feed))
    assert [row[:2] for row in actual] == sorted(
        (station, hourly_counts.sum())
        for station, hourly_counts in counts.items()
        if hourly_counts.sum() >= 20
    )
    if not actual:
        return
    profiles = np.array(
        [counts[station] / event_count for station, event_count, _, _ in actual]
    )
    labels, distances = np.array([row[2:] for row in actual]).T
    assert set(labels) <= set(range(6))
    assert len(set(labels)) == min(6, len(np.unique(profiles, axis=0)))
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assigned_distances = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    nearest_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clusters_are_compact_and_non_empty(spark, any_feed):
    check_clusters(spark, any_feed)


@pytest.mark.parametrize("profiles", [3, 6])
def test_clustering_handles_few_distinct_profiles(spark, tmp_path, profiles):
    hours = [*range(profiles), *[0] * 30]
    rows = [
        row(
            station * 20 + train,
            trainNumber=train,
            stationShortCode=f"S{station}",
            scheduledTime=f"2025-02-03T{hour if train == 0 else 0:02}:00:00.000Z",
        )
        for station, hour in enumerate(hours)
        for train in range(20)
    ]
    check_clusters(spark, write_feed(tmp_path, train_events=rows))


def daily_counts(feed):
    sql = "SELECT station_short_code, departure_date, count(*) FROM run_events GROUP BY ALL"
    return {
        (station, day): count for station, day, count in run_reference_query(feed, sql)
    }


def test_forecast_covers_every_known_station_and_day(spark, any_feed):
    counts = daily_counts(any_feed)
    stations = sorted({station for station, day in counts if day <= LAST_DAY})
    forecast_days = [LAST_DAY + timedelta(days=offset) for offset in range(1, 15)]
    actual = collect_tuples(learned_traffic_forecast(spark, any_feed))
    expected = [
        (s, day, counts.get((s, day), 0)) for s in stations for day in forecast_days
    ]
    assert [row[:3] for row in actual] == expected
    assert all(0 <= row[3] < math.inf for row in actual)


def test_forecast_is_comparable_to_weekday_baseline_without_leakage(
    spark, recorded_feed, warehouse
):
    events_df = read_events(spark, recorded_feed)
    counts = daily_counts(recorded_feed)
    forecast_df = forecast_traffic(events_df, warehouse, LAST_DAY, 14)
    first_day = min(day for _, day in counts)
    training_days = [
        first_day + timedelta(days=offset)
        for offset in range((LAST_DAY - first_day).days + 1)
    ]
    errors = []
    for station, day, actual, predicted in collect_tuples(forecast_df):
        same_weekday_counts = [
            counts.get((station, d), 0)
            for d in training_days
            if d.weekday() == day.weekday()
        ]
        errors.append((predicted - actual, np.mean(same_weekday_counts) - actual))
    forecast_rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
    scores = read_model_scores(warehouse)
    assert scores["forecast_rmse"] == pytest.approx(forecast_rmse)
    assert scores["baseline_rmse"] == pytest.approx(baseline_rmse)
    assert forecast_rmse <= 1.1 * baseline_rmse

    history_df = events_df.filter(F.col("departure_date") <= LAST_DAY)
    history_only_forecast_df = forecast_traffic(history_df, warehouse, LAST_DAY, 14)
    assert_same_rows(
        history_only_forecast_df.drop("actual_events"),
        forecast_df.drop("actual_events"),
    )
