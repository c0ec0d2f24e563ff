"""Write WARC archives, make them splittable, and read them.

An archive stored as a single gzip stream can only be read sequentially, by one task. ``normalise``
decompresses it once, writes each record as a separate gzip member, and stores the member offsets
in a sidecar index. The result is still a standard ``.warc.gz``, but supports parallel reads and
random access to individual records.

Tasks stream one record at a time. They write to a hidden temporary file and rename it on
completion, so failed or retried tasks leave no partial or duplicate output. Folders may be on any
file system accessible to both Spark and pyarrow.
"""

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from io import BytesIO
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railhouse.llm.batches import CHUNK_BYTES, slice_by_size, text_slices
from railhouse.llm.rows import deduplicate_by_id, workspace
from railhouse.llm.warc_records import CorruptRecord, Record, read_records
from railhouse.sources import files
from railhouse.sources.local_rows import local_frame
from railhouse.sources.scratch import pin

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"

# Approximate payload bytes per archive, and archive bytes per read split.
ARCHIVE_BYTES = 256 << 20
SPLIT_BYTES = 4 << 20

_COMPRESSION_LEVEL = 4
_RECORD_ID_TEMPLATE = "<urn:railhouse:page:{}>"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Non-alphanumeric URI characters that are exempt from percent-encoding.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string, url string"
_CONTENT_SCHEMA = "fields map<string, string>, http_header string, payload binary, payload_digest string"
_REPORT_SCHEMA = "file string, records long, error string"


def write_archives(
    pages: DataFrame,
    target: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per page (page_id, url, html) to the empty folder ``target``.

    Each archive is a single gzip stream. Among pages with an identical payload of at least
    ``min_revisit_bytes``, the smallest id is written as a response and the rest as revisits of it.
    Null html becomes an empty payload, a null url becomes ``about:blank``, and urls are
    percent-encoded as needed. Null and duplicate ids are handled as in ``deduplicate_by_id``.
    Empty input produces no files.

    Returns ``file`` and ``records`` for the archives written.
    """
    spark = pages.sparkSession
    folder = _prepare_empty_folder(spark, target)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select("page_id", "url", payload)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in text_slices(batch["payload"])
        )
        partition_pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        if first_page := next(partition_pages, None):
            name = f"pages-{TaskContext.get().partitionId():06}{ARCHIVE_SUFFIX}"
            num_records = 0
            with _open_atomic(folder, name) as out, _gzip_writer(out) as stream:
                for page in chain([first_page], partition_pages):
                    stream.write(_build_record(page, warc_date).to_bytes())
                    num_records += 1
            yield pa.record_batch({"file": [name], "records": [num_records]})

    with workspace(spark, "archives") as scratch:
        # Deduplicate on SHA-256, because the SHA-1 digest stored in WARC has known collisions.
        digest = F.unhex(F.sha2("payload", 256))
        size = F.length("payload")
        digests = pages.select("page_id", digest.alias("digest"), size.alias("size"))
        digests = scratch.pin(digests, bytes=F.sum("size"))
        digest_groups = digests.frame.where(F.col("size") >= min_revisit_bytes).groupBy(
            "digest"
        )
        digest_groups = digest_groups.agg(
            F.min("page_id").alias("refers_to"), F.count("*").alias("pages")
        )
        revisits = digests.frame.join(
            scratch.pin(digest_groups.where("pages > 1")).frame, "digest"
        )
        revisits = revisits.where("page_id != refers_to").select("page_id", "refers_to")

        num_archives = (digests.figures["bytes"] or 0) // archive_bytes + 1
        partitioned = pages.repartition(num_archives, "page_id").join(
            revisits, "page_id", "left"
        )
        sorted_pages = partitioned.sortWithinPartitions("page_id")
        return pin(
            sorted_pages.mapInArrow(write_partition, "file string, records long")
        ).frame


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives in ``source`` to the empty folder ``target``, one gzip member per record.

    Record bytes and order are preserved. Each archive gets a sidecar index with one JSON line per
    record. Returns ``file``, ``records`` and ``error`` per archive. For a corrupt archive, complete
    records before the corruption are kept and ``error`` describes the failure.
    """
    source_uri = files.to_uri(spark, source)
    target_uri = _prepare_empty_folder(spark, target)
    if not files.exists(spark, source):
        raise FileNotFoundError(source)
    names = [
        name for name in files.list_dir(spark, source) if name.endswith(ARCHIVE_SUFFIX)
    ]
    report_schema = StructType.fromDDL(_REPORT_SCHEMA)
    arrow_schema = to_arrow_schema(report_schema)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_file(source_uri, target_uri, name)
                for name in batch["file"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    files_df = local_frame(spark, zip(names), StructType([report_schema["file"]]))
    return pin(
        files_df.repartition(max(len(names), 1)).mapInArrow(
            normalise_partition, report_schema
        )
    ).frame


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url`` per record."""
    reader = spark.read.schema(_INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    return reader.json(files.escape_glob(folder), mode="FAILFAST")


def read_archives(
    spark: SparkSession,
    folder: str,
    where: Column | str = "true",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read each record's index row, ``fields``, ``http_header``, ``payload`` and ``payload_digest``.

    The digest is the base32 SHA-1 of the payload as read, or the declared digest for a revisit.
    ``where`` is a predicate on the index; only matching records are read and decompressed.
    """
    source_uri = files.to_uri(spark, folder)
    schema = StructType.fromDDL(f"{_INDEX_SCHEMA}, {_CONTENT_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["length"].to_numpy(), CHUNK_BYTES):
                records = _fetch_records(source_uri, batch[rows].to_pylist())
                yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    filtered_index = read_index(spark, folder).where(where)
    splits = filtered_index.repartition("file", F.floor(F.col("offset") / split_bytes))
    return splits.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, schema
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_archives``, or null for other ids."""
    return F.regexp_extract(
        record_id, f"^{_RECORD_ID_TEMPLATE.format('(-?[0-9]+)')}$", 1
    ).try_cast("long")


def _build_record(page: dict, warc_date: str) -> Record:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _RECORD_ID_TEMPLATE.format(page["refers_to"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return Record.of(fields, header.encode() + (b"" if is_revisit else payload))


def _normalise_file(source: str, target: str, name: str) -> dict:
    fs, folder = FileSystem.from_uri(source)
    num_records, offset, error = 0, 0, None
    with (
        fs.open_input_stream(f"{folder}/{name}", None, CHUNK_BYTES) as compressed,
        _open_atomic(target, name + INDEX_SUFFIX) as index,
        _open_atomic(target, name) as archive,
    ):
        try:
            for record in read_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                member = gzip.compress(record.to_bytes(), _COMPRESSION_LEVEL, mtime=0)
                length = archive.write(member)
                entry = {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "record_id": record.fields.get("warc-record-id"),
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                num_records, offset = num_records + 1, offset + length
        except (CorruptRecord, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {"file": name, "records": num_records, "error": error}


def _fetch_records(source: str, entries: list[dict]) -> Iterator[dict]:
    """Yield the records for sorted index entries, coalescing adjacent members into one read."""
    fs, folder = FileSystem.from_uri(source)
    for name, file_entries in groupby(entries, itemgetter("file")):
        runs = []
        for entry in file_entries:
            if (
                not runs
                or runs[-1][-1]["offset"] + runs[-1][-1]["length"] != entry["offset"]
            ):
                runs.append([])
            runs[-1].append(entry)
        with fs.open_input_file(f"{folder}/{name}") as archive:
            for run in runs:
                members = BytesIO(
                    archive.read_at(sum(e["length"] for e in run), run[0]["offset"])
                )
                for entry in run:
                    yield entry | _parse_member(members.read(entry["length"]))


def _parse_member(member: bytes) -> dict:
    (record,) = read_records(BytesIO(gzip.decompress(member)))
    fields, (header, payload) = record.fields, record.http_parts()
    declared_digest = (
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    digest = (
        declared_digest
        if fields.get("warc-type") == "revisit"
        else _payload_digest(payload)
    )
    return {
        "fields": fields,
        "http_header": header,
        "payload": payload,
        "payload_digest": digest,
    }


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@contextmanager
def _open_atomic(folder: str, name: str) -> Iterator[BinaryIO]:
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, None, CHUNK_BYTES) as out:
        yield out
    fs.move(temp_path, f"{path}/{name}")


def _gzip_writer(out: BinaryIO) -> gzip.GzipFile:
    return gzip.GzipFile("", "wb", _COMPRESSION_LEVEL, out, mtime=0)


def _prepare_empty_folder(spark: SparkSession, path: str) -> str:
    if files.list_dir(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return files.make_folder(spark, path)
