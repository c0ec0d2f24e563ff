"""Log and store model evaluation metrics."""

import logging

from pyspark.sql import functions as F

from railhouse.schemas import DOUBLE, STRING, TIMESTAMP, struct
from railhouse.sources.local_rows import local_frame
from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SCORE_SCHEMA = struct(model=STRING, metric=STRING, value=DOUBLE)


def model_scores(warehouse: Warehouse) -> Table:
    """Return the metrics history table, used to track model quality across training runs."""
    return warehouse.table("model_scores", struct(_SCORE_SCHEMA, scored_at=TIMESTAMP))


def report_scores(
    warehouse: Warehouse, model_name: str, metrics: dict[str, float | None]
) -> None:
    """Log the metrics and append them to the ``model_scores`` table."""
    logger.info("%s: %s", model_name, metrics)
    metrics_df = local_frame(
        warehouse.spark,
        [(model_name, *metric) for metric in metrics.items()],
        _SCORE_SCHEMA,
    )
    model_scores(warehouse).append(
        metrics_df.coalesce(1).withColumn("scored_at", F.current_timestamp())
    )
