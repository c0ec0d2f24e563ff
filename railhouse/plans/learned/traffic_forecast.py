"""Forecast daily event counts per station.

The baseline is the station's mean for that weekday. Two adjustments may improve it: excluding days
missing from the entire feed (if those are failed fetches rather than days without traffic), and
using only the last few weeks. Their blend weights are fitted by least squares on a backtest that
forecasts the last training days from the preceding ones.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.plans.events import STATION, drop_nulls, read_events
from railhouse.plans.learned.scores import report_scores
from railhouse.sources.scratch import Scratch, pin
from railhouse.sources.warehouse import Warehouse

RECENT_DAYS = 21


def forecast_traffic(
    events: DataFrame, warehouse: Warehouse, cutoff_date: date, horizon: int
) -> DataFrame:
    """Train on data through ``cutoff_date`` and forecast the next ``horizon`` days.

    Reports the RMSE of both the forecast and the weekday mean baseline.
    """
    grouped_events = drop_nulls(events, "departure_date").groupBy(
        STATION, F.col("departure_date").alias("day")
    )
    with Scratch(warehouse.spark, "traffic") as scratch:
        daily_counts = scratch.pin(
            grouped_events.agg(F.count("*").alias("events")), days=F.collect_set("day")
        )
        feed_days = sorted(daily_counts.figures["days"])

        backtest_df = _build_forecast_features(
            daily_counts.frame,
            feed_days,
            cutoff_date - timedelta(days=horizon),
            horizon,
        )
        weights = backtest_df.agg(
            _fit_blend_weight("usual", over="baseline").alias("usual_weight"),
            _fit_blend_weight("recent", over="usual").alias("recent_weight"),
        ).first()

        adjusted_baseline = _blend(
            F.col("baseline"), F.col("usual"), weights.usual_weight
        )
        forecast = _blend(adjusted_baseline, F.col("recent"), weights.recent_weight)
        result = pin(
            _build_forecast_features(
                daily_counts.frame, feed_days, cutoff_date, horizon
            ).withColumn("forecast", forecast),
            forecast_rmse=_rmse("forecast"),
            baseline_rmse=_rmse("baseline"),
        )
    report_scores(warehouse, "traffic_forecast", result.figures | weights.asDict())
    return result.frame.select(STATION, "day", "actual_events", "forecast")


def _fit_blend_weight(prediction_col: str, over: str) -> Column:
    """Fit the least-squares weight of ``prediction_col`` blended with ``over``, clipped to [0, 1]."""
    delta = F.col(prediction_col) - F.col(over)
    residual = F.col("actual_events") - F.col(over)
    weight = F.try_divide(F.sum(delta * residual), F.sum(delta * delta))
    return F.least(F.greatest(weight, F.lit(0.0)), F.lit(1.0))


def _blend(first: Column, second: Column, weight: float) -> Column:
    return (1 - weight) * first + weight * second


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual_events"), 2)))


def _build_forecast_features(
    daily_counts: DataFrame, feed_days: list[date], cutoff_date: date, horizon: int
) -> DataFrame:
    """Return weekday means through ``cutoff_date`` and actual counts, per station and forecast day.

    ``usual`` and ``recent`` exclude days missing from the entire feed; ``baseline`` does not.
    """
    recent_after = cutoff_date - timedelta(days=RECENT_DAYS)
    observed_days = [day for day in feed_days if day <= cutoff_date]
    history_length = (cutoff_date - observed_days[0]).days + 1 if observed_days else 0

    def compute_weekday_mean(days: list[date], condition: Column) -> Column:
        weekday_counts = [
            sum(day.weekday() == weekday for day in days) for weekday in range(7)
        ]
        total = F.sum(
            F.when(condition & (F.weekday("past") == F.weekday("day")), F.col("events"))
        )
        return F.coalesce(
            F.try_divide(total, F.get(F.lit(weekday_counts), F.weekday("day"))),
            F.lit(0),
        )

    forecast_days = [
        cutoff_date + timedelta(days=offset) for offset in range(1, horizon + 1)
    ]
    all_days = [
        cutoff_date - timedelta(days=offset) for offset in range(history_length)
    ]
    recent_days = [day for day in observed_days if day > recent_after]
    return (
        daily_counts.filter(F.col("day") <= cutoff_date)
        .withColumnRenamed("day", "past")
        .withColumn("day", F.explode(F.lit(forecast_days)))
        .groupBy(STATION, "day")
        .agg(
            compute_weekday_mean(all_days, F.lit(True)).alias("baseline"),
            compute_weekday_mean(observed_days, F.lit(True)).alias("usual"),
            compute_weekday_mean(recent_days, F.col("past") > recent_after).alias(
                "recent"
            ),
        )
        .join(
            daily_counts.withColumnRenamed("events", "actual_events"),
            [STATION, "day"],
            "left",
        )
        .fillna(0, ["actual_events"])
    )


def learned_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = date(2025, 3, 23),
    horizon: int = 14,
) -> DataFrame:
    """Return forecast and actual daily event counts per station, for two weeks by default."""
    events = read_events(spark, data_dir)
    return forecast_traffic(events, Warehouse.temporary(spark), cutoff_date, horizon)
