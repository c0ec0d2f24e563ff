"""The silver watermark: the latest service day known to be loaded."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railhouse.plans.events import typed_rows


def get_current_watermark(log: DataFrame) -> date | None:
    """Return the maximum date in a silver log, which is not necessarily in its latest entry."""
    return log.agg(F.max("latest_data_date")).first()[0]


def get_rows_after(bronze: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Return the typed rows with a valid service day, after ``cutoff_date`` if given."""
    if cutoff_date is not None:
        # Valid dates sort lexicographically, and filtering on the raw string enables data skipping.
        bronze = bronze.filter(F.col("departureDate") > cutoff_date.isoformat())
    return typed_rows(bronze, "departure_date")


def compute_file_watermarks(
    listing: DataFrame, rows: DataFrame, initial_watermark: date | None = None
) -> DataFrame:
    """Compute the watermark before and after each listed file, as if loaded sequentially.

    Returns ``file_path``, ``turn`` (1-based load order), ``watermark`` and ``watermark_after``.
    The typed ``rows`` are aggregated to one date per file, so only the listing is sorted.
    """
    max_dates = rows.groupBy("file_path").agg(F.max("departure_date").alias("last_day"))
    load_order = Window.orderBy("modified_at", "file_path")
    prior_files = load_order.rowsBetween(Window.unboundedPreceding, -1)
    watermark_before = F.greatest(
        F.max("last_day").over(prior_files), F.lit(initial_watermark).cast("date")
    )
    return listing.join(max_dates, "file_path", "left").select(
        "file_path",
        F.row_number().over(load_order).alias("turn"),
        watermark_before.alias("watermark"),
        F.greatest(watermark_before, "last_day").alias("watermark_after"),
    )
