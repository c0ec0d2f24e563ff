"""Read and write the response archive, a directory tree of JSON files.

Each ``.json`` file holds one response body. Millions of small files are slow to list and open,
so responses can also be stored in bundles: JSON Lines files in the ``_bundles`` subdirectory,
with the request date and body of one response per line.
"""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.times import parse_date
from railhouse.schemas import RESPONSE, STRING, TIMESTAMP, struct
from railhouse.session import bounded_tasks
from railhouse.sources import files
from railhouse.sources.local_rows import local_frame

BUNDLES = "_bundles"

_FILE_SCHEMA = struct(response_path=STRING, fetched_at=TIMESTAMP, body=STRING)
_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json*"}
# Fail on a corrupt bundle instead of treating it as a rejected response. Allow any body length.
_BUNDLE_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}
_LAST_DATE_IN_PATH = r".*(\d{4}-\d\d-\d\d)"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response: ``response_path``, ``request_date``, ``fetched_at`` and ``body``.

    For standalone files, the request date comes from the path (e.g.
    ``2025/2025-01-31_trains.json``) and ``fetched_at`` is the modification time. For bundled
    responses, the path ends in ``#<response_id>``.
    """
    path = F.col("_metadata.file_path")
    text_df = spark.read.text(
        files.escape_glob(folder), wholetext=True, **_FILE_OPTIONS
    )
    files_df = _find_empty_files(spark, folder).union(
        text_df.select(path, "_metadata.file_modification_time", "value")
    )
    date = parse_date(F.regexp_extract("response_path", _LAST_DATE_IN_PATH, 1))
    responses = files_df.select(
        "response_path", date.alias("request_date"), "fetched_at", "body"
    )
    if not files.exists(spark, f"{folder}/{BUNDLES}"):
        return responses
    reader = spark.read.schema(RESPONSE).options(**_BUNDLE_OPTIONS)
    bundled_df = reader.json(files.escape_glob(f"{folder}/{BUNDLES}"))
    response_path = F.concat_ws("#", path, "response_id")
    return responses.union(
        bundled_df.select(response_path, "request_date", "fetched_at", "body")
    )


def write_response_files(
    responses: DataFrame, folder: str, partition_by: Column | None = None
) -> None:
    """Write one file per response to the archive in ``folder``. Null bodies become empty files.

    ``partition_by`` sets the subdirectory and defaults to the request year. Task retries are
    idempotent.
    """
    root_uri = files.make_folder(responses.sparkSession, folder)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for subfolder in batch["subfolder"].unique():
                fs.create_dir(f"{path}/{subfolder}")
            for subfolder, name, body in zip(*batch.columns):
                with fs.open_output_stream(f"{path}/{subfolder}/{name}") as stream:
                    stream.write(body.as_buffer() or b"")
            yield pa.record_batch({"files": [len(batch)]})

    name = F.format_string(
        "%s_%d.json", F.col("request_date").cast("string"), "response_id"
    )
    subfolder = (F.year("request_date") if partition_by is None else partition_by).cast(
        "string"
    )
    output_df = responses.select(
        subfolder.alias("subfolder"), name.alias("name"), "body"
    )
    output_df.mapInArrow(write_batches, "files long").count()


def write_response_bundles(responses: DataFrame, folder: str) -> None:
    """Append responses to the archive in ``folder``, writing one bundle per task."""
    responses.select(*RESPONSE.names).write.mode("append").json(f"{folder}/{BUNDLES}")


def _find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find zero-byte files, which Spark lists but skips when scanning."""

    def normalize_path(col_name: str) -> Column:
        return F.regexp_replace(col_name, ":///", ":/").alias("path")

    files_df = spark.read.format("binaryFile").load(
        files.escape_glob(folder), **_FILE_OPTIONS
    )
    paths_df = local_frame(
        spark, zip(files.get_input_files(files_df)), struct(path=STRING)
    )
    non_empty_df = files_df.select(normalize_path("_metadata.file_path"))
    with bounded_tasks(spark):
        empty = (
            paths_df.select(normalize_path("path"))
            .join(non_empty_df, "path", "left_anti")
            .collect()
        )
    mtimes = {path: files.modified_at(spark, unquote(path)) for (path,) in empty}
    return local_frame(
        spark, [(path, mtime, "") for path, mtime in mtimes.items()], _FILE_SCHEMA
    )
