"""Predict at departure whether a run will arrive late at its final station."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY, clip_minutes, is_late
from railhouse.functions.times import is_weekend, seconds_between
from railhouse.plans.events import RUN_KEY, EVENT_ORDER, drop_nulls, read_events
from railhouse.plans.learned.scores import report_scores
from railhouse.sources.scratch import Scratch, pin
from railhouse.sources.warehouse import Warehouse

# Smooth each train's historical late rate with a prior of one late run in ten.
PRIOR_LATE_RUNS, PRIOR_RUNS = 1, 10

LARGEST_DELAY_MINUTES = 30


def build_run_examples(events: DataFrame, split_date: date) -> DataFrame:
    """Build ``is_late`` and ``features`` for runs with known first departure and last arrival delays.

    Features use only data available at departure: the initial delay, the timetable, and the same
    train's late rate on earlier runs before ``split_date``.
    """
    event = F.struct(*EVENT_ORDER, DELAY)
    runs = (
        drop_nulls(events, "departure_date")
        .groupBy(*RUN_KEY)
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            F.count("*").alias("events"),
        )
        .filter("first.event_type = 'DEPARTURE' AND last.event_type = 'ARRIVAL'")
    )
    runs = drop_nulls(runs, f"first.{DELAY}", f"last.{DELAY}")

    service_window = Window.partitionBy("train_number").orderBy("departure_date")
    history_window = service_window.rowsBetween(Window.unboundedPreceding, -1)
    training_label = F.when(F.col("departure_date") < split_date, F.col("is_late"))
    late_runs = F.count_if(training_label).over(history_window)
    total_runs = F.count(training_label).over(history_window)
    features = [
        clip_minutes(F.col(f"first.{DELAY}"), LARGEST_DELAY_MINUTES),
        is_late(f"first.{DELAY}").cast("double"),
        F.log((late_runs + PRIOR_LATE_RUNS) / (total_runs + PRIOR_RUNS)),
        F.log1p(seconds_between("first.scheduled_time", "last.scheduled_time")),
        F.log("events"),
        is_weekend("departure_date").cast("double"),
    ]
    labelled_df = runs.withColumn("is_late", is_late(f"last.{DELAY}"))
    return labelled_df.select(*RUN_KEY, "is_late", F.array(*features).alias("features"))


def _to_ml_input(examples: DataFrame) -> DataFrame:
    return examples.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("is_late").cast("double"),
        }
    )


def train_classifier(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to ``model_path``, which must not exist yet."""
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    estimator.fit(_to_ml_input(examples)).save(model_path)


def score_runs(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each run's ``probability`` of arriving late using the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _to_ml_input(examples)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(*RUN_KEY, "is_late", probability.alias("probability"))


def predict_late_arrivals(
    events: DataFrame, warehouse: Warehouse, model_path: str, split_date: date
) -> DataFrame:
    """Train on runs before ``split_date``, score the remaining runs, and report the ROC AUC."""
    is_training = F.col("departure_date") < split_date
    with Scratch(warehouse.spark, "runs") as scratch:
        examples = scratch.pin(
            build_run_examples(events, split_date), training=F.count_if(is_training)
        )
        test_df = examples.frame.filter(~is_training)
        if examples.figures["training"]:
            train_classifier(examples.frame.filter(is_training), model_path)
            test_df = score_runs(test_df, model_path)
        else:
            test_df = test_df.select(
                *RUN_KEY, "is_late", F.lit(0.5).alias("probability")
            )
        predictions = pin(test_df, late=F.count_if("is_late"))

    auc = None
    if 0 < predictions.figures["late"] < predictions.rows:
        labelled_df = predictions.frame.withColumn(
            "label", F.col("is_late").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled_df
        )
    report_scores(warehouse, "late_arrival", {"area_under_roc": auc})
    return predictions.frame


def learned_late_arrival(
    spark: SparkSession, data_dir: str, split_date: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict the probability of a late final arrival for the feed's runs from ``split_date`` on."""
    warehouse = Warehouse.temporary(spark)
    model_path = f"{warehouse.root}/models/late_arrival"
    return predict_late_arrivals(
        read_events(spark, data_dir), warehouse, model_path, split_date
    )
