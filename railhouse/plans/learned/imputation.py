"""Impute missing delays from neighbouring events in the same run.

Delays persist along a run, so the nearest known delay is a good baseline (``anchor``). A linear
model predicts the residual, capturing where the delay changes between two known values, how much
time a late train recovers, and the expected delay when there are no neighbours.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY, clip_minutes, is_extreme, observed_minutes
from railhouse.functions.flags import is_true
from railhouse.functions.times import HOUR, time_bucket
from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.sequences import with_nearest_non_null
from railhouse.plans.events import (
    RUN_KEY,
    EVENT_ORDER,
    drop_nulls,
    is_arrival,
    read_events,
)
from railhouse.plans.learned.scores import report_scores
from railhouse.sources.scratch import Scratch, pin
from railhouse.sources.warehouse import Warehouse

# Width of the time buckets in which a task sorts a run's events. Neighbour lookups span buckets.
SLICE_SECONDS = 3 * HOUR

# Larger delay changes between neighbours are mostly clock errors and must not skew the fit.
LARGEST_STEP_MINUTES = 10

# Known delays with a row id divisible by this value are held out for evaluation.
HOLDOUT_INTERVAL = 10


def with_features(events: DataFrame, bucket_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add ``anchor`` and ``features``. Neither uses the event's own delay or actual time.

    Extreme delays are ignored because they are not predictive of neighbouring delays.
    """
    epoch_seconds = F.unix_seconds("scheduled_time")
    observation = F.when(
        ~is_extreme(), F.struct(F.col(DELAY).cast("double"), epoch_seconds)
    )
    observation = observation.cast("struct<delay: double, second: bigint>")
    before, after = F.col("before"), F.col("after")
    anchor = F.coalesce(before["delay"], after["delay"], F.lit(0.0))
    delay_delta = clip_minutes(
        F.coalesce(after["delay"] - before["delay"], F.lit(0.0)), LARGEST_STEP_MINUTES
    )
    elapsed_fraction = F.try_divide(
        epoch_seconds - before["second"], after["second"] - before["second"]
    )
    arrival_flag = is_arrival().cast("double")
    features = [
        delay_delta,
        delay_delta * F.coalesce(elapsed_fraction, F.lit(0.5)),
        delay_delta * arrival_flag,
        arrival_flag,
        F.when(after.isNull(), clip_minutes(anchor, LARGEST_STEP_MINUTES)).otherwise(
            0.0
        ),
        F.when(before.isNull(), clip_minutes(anchor, LARGEST_STEP_MINUTES)).otherwise(
            0.0
        ),
        (before.isNull() & after.isNull()).cast("double"),
    ]
    bucket = time_bucket("scheduled_time", bucket_seconds)
    observations = events.withColumn("known", observation)
    with_neighbours_df = with_nearest_non_null(
        observations, RUN_KEY, EVENT_ORDER, bucket, "known"
    )
    return with_neighbours_df.select(
        *events.columns, anchor.alias("anchor"), F.array(*features).alias("features")
    )


def fit_imputer(features_df: DataFrame) -> LinearRegressionModel | None:
    """Fit the model in one pass on events with a known delay. Return None if there are none."""
    labelled_df = drop_nulls(features_df, DELAY)
    if labelled_df.isEmpty():
        return None
    residual = clip_minutes(F.col(DELAY) - F.col("anchor"), LARGEST_STEP_MINUTES)
    train_df = labelled_df.withColumns(
        {"features": array_to_vector(F.col("features")), "label": residual}
    )
    return LinearRegression(solver="normal", regParam=1e-3).fit(train_df)


def predict_delay_minutes(model: LinearRegressionModel | None) -> Column:
    """Predict delays for ``with_features`` output, rounded to whole minutes like the source data."""
    if model is None:
        return F.col("anchor")
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return F.rint(F.col("anchor") + model.intercept + sum(terms))


def impute_delays(events: DataFrame, model_path: str) -> DataFrame:
    """Fill missing delays in a new batch of events using the saved model.

    As in silver, a delay derived from the scheduled and actual times takes precedence.
    ``estimated`` flags the delays predicted by the model.
    """
    known_delay = F.coalesce(DELAY, observed_minutes())
    prediction = predict_delay_minutes(LinearRegressionModel.load(model_path)).try_cast(
        "long"
    )
    imputed_cols = {
        "estimated": known_delay.isNull(),
        DELAY: F.coalesce(known_delay, prediction),
    }
    return with_features(events).withColumns(imputed_cols).drop("anchor", "features")


def impute_held_out(
    events: DataFrame, warehouse: Warehouse, model_path: str
) -> DataFrame:
    """Hold out some delays, train on the rest, and predict the held-out and missing values.

    Saves the model to ``model_path``, which must not exist yet, and reports its holdout MAE against
    a mean baseline. A delay derived from the scheduled and actual times takes precedence.
    """
    is_holdout = F.col(DELAY).isNotNull() & (F.col("row_id") % HOLDOUT_INTERVAL == 0)
    masked_df = events.filter(~is_true("cancelled")).withColumns(
        {
            "true_minutes": F.when(is_holdout, F.col(DELAY)),
            DELAY: F.when(~is_holdout, F.col(DELAY)),
            "actual_time": F.when(~is_holdout, F.col("actual_time")),
        }
    )
    examples = with_features(masked_df).select(
        "row_id",
        "true_minutes",
        DELAY,
        observed_minutes().alias("implied"),
        "anchor",
        "features",
    )
    with Scratch(warehouse.spark, "imputation") as scratch:
        examples = scratch.pin(examples, mean=F.avg(DELAY))
        model = fit_imputer(examples.frame)
        prediction = F.coalesce("implied", predict_delay_minutes(model)).alias(
            "predicted_minutes"
        )
        missing_df = examples.frame.filter(F.col(DELAY).isNull())
        true_delay = F.col("true_minutes")
        metrics = {
            "model_mae": F.avg(F.abs(true_delay - F.col("predicted_minutes"))),
            "mean_mae": F.avg(F.abs(true_delay - F.lit(examples.figures["mean"]))),
        }
        predictions, _ = run_concurrently(
            lambda: pin(missing_df.select("row_id", true_delay, prediction), **metrics),
            lambda: model and model.save(model_path),
        )
    report_scores(warehouse, "delay_imputation", predictions.figures)
    return predictions.frame


def learned_delay_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the feed's missing delays, plus held-out delays for evaluation."""
    warehouse = Warehouse.temporary(spark)
    model_path = f"{warehouse.root}/models/delay_imputation"
    return impute_held_out(read_events(spark, data_dir), warehouse, model_path)
