"""Delay arithmetic over typed rows (``scheduled_time``, ``actual_time``, the reported delay)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railhouse.functions.times import MINUTE, seconds_between
from railhouse.settings import EXTREME_DELAY_MINUTES, LATE_MINUTES

DELAY = "difference_in_minutes"


def observed_seconds() -> Column:
    """Return actual minus scheduled time in seconds, or null if either is null."""
    return seconds_between("scheduled_time", "actual_time")


def observed_minutes() -> Column:
    """Return the observed delay in minutes, rounded half away from zero."""
    return F.round(observed_seconds() / MINUTE).cast("long")


def imputed_delay_minutes(mean_seconds: Column) -> Column:
    """Impute a missing delay as the batch mean in minutes, rounded half to even, or 0 if null."""
    return F.coalesce(F.bround(mean_seconds / MINUTE).cast("long"), F.lit(0))


def is_late(delay_col: str = DELAY) -> Column:
    """Return whether the delay exceeds the on-time threshold; null if the delay is null."""
    return F.col(delay_col) > LATE_MINUTES


def is_extreme(delay_col: str = DELAY) -> Column:
    """Return whether the absolute delay exceeds the outlier threshold; null if it is null."""
    return ~F.col(delay_col).between(-EXTREME_DELAY_MINUTES, EXTREME_DELAY_MINUTES)


def non_negative_delay(delay_col: str = DELAY) -> Column:
    """Clip negative delays (early running) to 0."""
    return F.greatest(delay_col, F.lit(0))


def clip_minutes(minutes: Column, limit: float) -> Column:
    """Clip ``minutes`` to ``[-limit, limit]``. The input must not be null."""
    return F.least(F.greatest(minutes, F.lit(-float(limit))), F.lit(float(limit)))
