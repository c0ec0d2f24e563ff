"""Transform typed rows into silver rows by deriving the delay, event key, hour and stop flag.

Every row gets a delay: the reported value if present, otherwise the difference between the actual
and scheduled times, otherwise a fill value imputed from the mean of the row's batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.delays import (
    DELAY,
    imputed_delay_minutes,
    observed_minutes,
    observed_seconds,
)
from railhouse.functions.flags import is_true
from railhouse.functions.keys import event_key_text, hash_natural_key
from railhouse.functions.times import utc_hour
from railhouse.sources.scratch import pin


def batch_fill_value(condition: Column | None = None) -> Column:
    """Return the aggregate for a batch's fill value, over rows matching ``condition`` if given."""
    seconds = (
        observed_seconds()
        if condition is None
        else F.when(condition, observed_seconds())
    )
    return imputed_delay_minutes(F.avg(seconds)).alias("fill")


def to_silver(
    rows: DataFrame, fill: int | None = None, stop_flag: str = "train_stopping"
) -> DataFrame:
    """Transform one batch into silver rows. Pass a precomputed ``fill`` to avoid an extra scan.

    ``commercial_stop`` is ``stop_flag`` with nulls treated as false. By default it marks every
    stop, as existing reports expect; pass ``"commercial_stop"`` to use the feed's own flag.
    """
    if fill is None:
        fill = rows.agg(batch_fill_value()).first().fill
    return _with_silver_columns(rows, F.lit(fill), stop_flag)


def to_silver_by_file(
    rows: DataFrame, stop_flag: str = "train_stopping", fills: DataFrame | None = None
) -> DataFrame:
    """Like ``to_silver``, but with one batch per file. ``fills`` holds each file's ``fill``."""
    if fills is None:
        fills = pin(rows.groupBy("file_path").agg(batch_fill_value())).frame
    rows_with_fill = rows.join(fills.select("file_path", "fill"), "file_path", "left")
    return _with_silver_columns(rows_with_fill, F.col("fill"), stop_flag).drop("fill")


def _with_silver_columns(rows: DataFrame, fill: Column, stop_flag: str) -> DataFrame:
    delay_candidates = (F.col(DELAY), observed_minutes(), fill)
    return rows.withColumns(
        {
            DELAY: F.coalesce(
                *(delay.try_cast("int") for delay in delay_candidates), F.lit(0)
            ),
            "operator_uic_code": F.col("operator_uic_code").try_cast("int"),
            "commercial_stop": is_true(stop_flag),
            "event_nk": hash_natural_key(event_key_text()),
            "actual_hour": utc_hour(F.coalesce("actual_time", "scheduled_time")),
        }
    )
