"""Manually maintained flags that trigger a full rebuild instead of an incremental run."""

from pyspark.sql import functions as F

from railhouse.operators.merge import update_where
from railhouse.sources.table import Table

STAR_FIRST_RUN = "is_first_run"
CALENDAR_FIRST_RUN = "dim_date_is_first_run"
FIRST_RUN_FLAGS = (STAR_FIRST_RUN, CALENDAR_FIRST_RUN)


def is_flag_set(parameters_table: Table, flag: str) -> bool:
    """Return whether any row for the flag has a non-zero value."""
    is_set = (F.col("param_name") == flag) & (F.col("param_value") != 0)
    return not parameters_table.read().filter(is_set).isEmpty()


def clear(parameters_table: Table, *flags: str) -> None:
    """Set the flags to 0, leaving all other rows unchanged."""
    needs_reset = F.col("param_name").isin(*flags) & ~F.col("param_value").eqNullSafe(0)
    update_where(parameters_table, needs_reset, {"param_value": F.lit(0)})
