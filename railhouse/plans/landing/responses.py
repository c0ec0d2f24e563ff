"""Parse and flatten response bodies into landing rows.

A body is a JSON array of train documents, or a single document. Any other body is rejected in full
and quarantined, so a truncated response is never partially ingested.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railhouse.functions.json_bodies import parse_objects
from railhouse.functions.times import parse_date
from railhouse.operators.concurrency import run_concurrently
from railhouse.schemas import (
    BOOLEAN,
    INT,
    LANDING,
    STRING,
    TIMETABLE_ROW,
    TRAIN_DOCUMENT,
    struct,
)
from railhouse.settings import AS_OF
from railhouse.sources.feed import Feed
from railhouse.sources.response_files import read_response_files, write_response_files
from railhouse.sources.scratch import Scratch, create_retained_scratch
from railhouse.sources.table import Partitioning, Table
from railhouse.sources.warehouse import LandingZone, Warehouse

logger = logging.getLogger(__name__)

# Documents and timetable rows both have ``cancelled``; the timetable row's value is used.
ROW_FIELDS = [name for name in LANDING.names if name in TIMETABLE_ROW.names]

# The train document schema, pruned to the landing fields.
_LANDED_DOCUMENT = struct(
    **{field.name: field.dataType for field in LANDING if field.name not in ROW_FIELDS},
    timeTableRows=ArrayType(
        struct(**{name: LANDING[name].dataType for name in ROW_FIELDS})
    ),
)

# Readers of the landing folder skip names that start with an underscore.
REJECTED = "_rejected"


@dataclass(frozen=True)
class LandingResult:
    """Output of a landing job: the dataset name, flattened rows and rejected responses."""

    name: str
    rows: DataFrame
    rejected: DataFrame


def parse_documents(responses: DataFrame) -> DataFrame:
    """Parse each body into a ``documents`` column, which is null for a rejected body."""
    return responses.withColumn(
        "documents", parse_objects(F.col("body"), TRAIN_DOCUMENT)
    )


def get_accepted_documents(responses: DataFrame) -> DataFrame:
    """Return one row per train document in the accepted bodies, keeping nested fields."""
    return parse_documents(responses).select(F.inline("documents"))


@contextmanager
def parsed_once(responses: DataFrame) -> Iterator[DataFrame]:
    """Yield materialized ``parse_documents`` output, with documents pruned to the landing fields.

    Only rejected responses keep their body.
    """
    # The explode makes Spark parse each body only once, although ``documents`` is used twice.
    parsed_df = parse_documents(responses).withColumn(
        "documents", F.explode(F.array("documents"))
    )
    parsed_df = parsed_df.withColumn(
        "body", F.when(F.col("documents").isNull(), F.col("body"))
    )
    pruned_schema = struct(parsed_df.schema, documents=ArrayType(_LANDED_DOCUMENT))
    with Scratch(responses.sparkSession, "responses") as scratch:
        yield scratch.pin(parsed_df.to(pruned_schema)).frame


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected responses, including their raw body."""
    return parsed_df.filter(F.col("documents").isNull()).drop("documents")


def flatten_documents(
    parsed_df: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per timetable row, with ``passthrough_cols`` and the landing columns.

    With ``keep_empty``, a document without timetable rows yields a row with null timetable fields.
    """
    explode = F.explode_outer if keep_empty else F.explode
    columns = (
        f"{'stop' if name in ROW_FIELDS else 'document'}.{name}"
        for name in LANDING.names
    )
    return (
        parsed_df.select(*passthrough_cols, F.explode("documents").alias("document"))
        .withColumn("stop", explode("document.timeTableRows"))
        .select(*passthrough_cols, *columns)
    )


def get_previous_week(as_of: date) -> tuple[date, date]:
    """Return the Monday and Sunday of the week before the one containing ``as_of``."""
    sunday = as_of - timedelta(days=as_of.isoweekday())
    return sunday - timedelta(days=6), sunday


def get_weekly_dataset_name(as_of: date) -> str:
    """Build the previous week's dataset name from its Monday's calendar year and ISO week."""
    monday, _ = get_previous_week(as_of)
    return f"trains_{monday.year}_week_{monday.isocalendar().week}"


def land_week(responses: DataFrame, target_dir: str, as_of: date) -> LandingResult:
    """Land the week before ``as_of`` as one dataset in ``target_dir``, overwriting any prior load.

    A year's first and last week can share a name, so the parent folder is named after the Monday.
    """
    zone, (monday, sunday) = LandingZone(
        responses.sparkSession, target_dir
    ), get_previous_week(as_of)
    name = f"{monday}/{get_weekly_dataset_name(as_of)}"
    with parsed_once(
        responses.filter(F.col("request_date").between(monday, sunday))
    ) as parsed_df:
        landed_df = zone.publish(name, flatten_documents(parsed_df))
        return LandingResult(name, landed_df, _report_rejected(zone, name, parsed_df))


def archive_manifest(zone: Warehouse) -> Table:
    """Return the manifest of ingested archive responses, keyed by a hash of date, file name and body."""
    schema = struct(digest=STRING, data_set=STRING, archive_year=INT, rejected=BOOLEAN)
    return zone.table("_manifest/archive", schema)


def archive_batch_table(zone: Warehouse, name: str) -> Table:
    """Return the table for one ``land_archive`` batch, partitioned by year."""
    partitioning = Partitioning("archive_year", INT, regroup=True)
    return zone.table(name, struct(struct(archive_year=INT), LANDING), partitioning)


def land_archive(
    spark: SparkSession, source_dir: str, target_dir: str
) -> LandingResult:
    """Incrementally land new JSON files from ``source_dir`` in ``target_dir``, partitioned by year.

    An archive may arrive in batches that cover any dates and overlap earlier batches. Each batch is
    stored separately and named after its content hash, so reruns are idempotent.
    """
    zone = LandingZone(spark, target_dir)
    manifest = archive_manifest(zone)
    file_name = F.substring_index("response_path", "/", -1)
    responses = read_response_files(spark, source_dir).withColumns(
        {
            "digest": F.sha2(F.concat_ws("/", "request_date", file_name, "body"), 256),
            "archive_year": F.year("request_date"),
        }
    )
    with parsed_once(
        responses.join(manifest.read(), "digest", "left_anti")
    ) as parsed_df:
        (content_hash,) = parsed_df.agg(
            F.sum(F.xxhash64("digest").cast("decimal(20)"))
        ).first()
        name = f"archive/instalment-{int(content_hash or 0) % 2**64:016x}"
        batch_table = archive_batch_table(zone, name)
        if content_hash is None:
            return LandingResult(name, batch_table.read(), responses.limit(0))
        _, rejected_df = run_concurrently(
            lambda: batch_table.overwrite(
                flatten_documents(parsed_df, "archive_year", keep_empty=True)
            ),
            lambda: _report_rejected(zone, name, parsed_df),
        )
        manifest_cols = {
            "data_set": F.lit(name),
            "rejected": F.col("documents").isNull(),
        }
        year_summaries, _ = run_concurrently(
            summarize_by_year(batch_table.read()).collect,
            lambda: manifest.append(parsed_df.withColumns(manifest_cols)),
        )
    for summary in year_summaries:
        logger.info("landed year %s: %s rows, from %s to %s", *summary)
    return LandingResult(name, batch_table.read(), rejected_df)


def summarize_by_year(archive_df: DataFrame) -> DataFrame:
    """Return the row count and the first and last service day for each archive year."""
    service_day = parse_date("departureDate")
    return archive_df.groupBy("archive_year").agg(
        F.count("*").alias("row_count"),
        F.min(service_day).alias("first_date"),
        F.max(service_day).alias("last_date"),
    )


def _report_rejected(zone: Warehouse, name: str, parsed_df: DataFrame) -> DataFrame:
    rejected_df = zone.publish(f"{REJECTED}/{name}", get_rejected_responses(parsed_df))
    if count := rejected_df.count():
        logger.warning(
            "%s responses rejected; see %s/%s/%s", count, zone.root, REJECTED, name
        )
    return rejected_df


def land_weekly_trains(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Land the previous week's responses and return the stored rows with the dataset name."""
    target_dir = create_retained_scratch(spark, "landing").folder
    result = land_week(Feed(spark, data_dir).responses(), target_dir, as_of)
    return result.rows.select(
        F.lit(get_weekly_dataset_name(as_of)).alias("file_name"), "*"
    )


def land_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recorded responses to a JSON archive, land it, and return the stored rows."""
    with Scratch(spark, "archive") as archive:
        write_response_files(Feed(spark, data_dir).responses(), archive.folder)
        return land_archive(
            spark, archive.folder, create_retained_scratch(spark, "landing").folder
        ).rows
