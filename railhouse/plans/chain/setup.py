"""Initialize a warehouse for its first run."""

from railhouse.plans.silver.loads import log_batch
from railhouse.plans.star.parameters import FIRST_RUN_FLAGS
from railhouse.settings import INITIAL_WATERMARK
from railhouse.sources.local_rows import local_frame
from railhouse.sources.warehouse import Warehouse


def initialize(warehouse: Warehouse) -> None:
    """Set the first-run flags and log the initial watermark. Existing tables are not modified."""
    parameters = warehouse.parameters
    log = warehouse.silver_log
    if not parameters.exists():
        flag_rows = [(flag, 1) for flag in FIRST_RUN_FLAGS]
        parameters.append(
            local_frame(warehouse.spark, flag_rows, parameters.schema).coalesce(1)
        )
    if not log.exists():
        log_batch(log, INITIAL_WATERMARK, row_count=0)
