import base64
import gzip
import hashlib
import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from railhouse.llm import warc
from railhouse.llm.queries import archive_round_trip
from tests.compare import collect_tuples
from tests.llm.corpora import frame, random_words

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 31, 12, tzinfo=UTC)

# Synthetic record mimicking a third-party crawler, with a header field folded over two lines.
EXTERNAL_WARC_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nContent-Length: 3\r\n\r\n\xff\r\n\r\n\r\n"


def sha1(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_edge_case_pages_round_trip_with_sizes_digests_and_revisit_references(
    spark, tmp_path
):
    # Synthetic payload that mimics a record terminator followed by an injected header.
    injection_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = " ".join(random_words(0, 600_000))
    pages = [
        (5, "http://example.org/ä b\r\nWARC-Type: revisit", injection_html, 0),
        (-2, None, injection_html, 0),
        (7, "", None, 0),
        (8, "http://example.org/", "", 0),
        (8, "http://example.org/", "same id", 0),
        (9, "http://example.org/", long_html, 0),
        (None, "http://example.org/", "no id", 0),
    ]
    frame(spark, pages, f"{PAGE_SCHEMA}, payload int").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_tuples(archive_round_trip(spark, str(tmp_path))) == [
        (-2, len(injection_html) + 1, sha1(injection_html), "response", None),
        (5, len(injection_html) + 1, sha1(injection_html), "revisit", -2),
        (7, 0, sha1(""), "response", None),
        (8, 0, sha1(""), "revisit", 7),
        (9, len(long_html), sha1(long_html), "response", None),
    ]


def test_normalise_preserves_bytes_and_indexes_one_gzip_member_per_record(
    spark, tmp_path
):
    source_dir = tmp_path / "whole [ä]"
    indexed_dir = tmp_path / "indexed [ä]"
    htmls = [
        "same page" if n % 3 else " ".join(random_words(n, 50)) for n in range(60)
    ] + ["tiny"] * 2
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    pages_df = frame(spark, rows, PAGE_SCHEMA)
    archives = collect_tuples(
        warc.write_archives(pages_df, str(source_dir), NOON, 5, archive_bytes=2500)
    )
    report = collect_tuples(warc.normalise(spark, str(source_dir), str(indexed_dir)))
    assert len(archives) > 1 and report == [(*archive, None) for archive in archives]

    for name, count in archives:
        compressed, index_text = (indexed_dir / name).read_bytes(), (
            indexed_dir / f"{name}.idx"
        ).read_text()
        entries = [json.loads(line) for line in index_text.splitlines()]
        records = [
            gzip.decompress(compressed[e["offset"] :][: e["length"]]) for e in entries
        ]
        assert len(records) == count and all(
            record.startswith(b"WARC/1.1") for record in records
        )
        assert b"".join(records) == gzip.decompress((source_dir / name).read_bytes())

    responses_df = warc.read_archives(
        spark, str(indexed_dir), "record_type = 'response'", split_bytes=999
    )
    actual = collect_tuples(
        responses_df.select(
            warc.parse_page_id("record_id"), F.col("payload").cast("string")
        )
    )
    assert actual == [(n, htmls[n]) for n in sorted([1, 61, *range(0, 61, 3)])]
    with pytest.raises(FileExistsError):
        warc.normalise(spark, str(source_dir), str(indexed_dir))


def test_normalise_reports_corrupt_archives_and_keeps_complete_records(spark, tmp_path):
    # All but the first two are intentionally corrupted.
    archives = {
        "empty": b"",
        "sound": gzip.compress(EXTERNAL_WARC_RECORD)
        + gzip.compress(EXTERNAL_WARC_RECORD * 2),
        "cut-block": gzip.compress(EXTERNAL_WARC_RECORD + EXTERNAL_WARC_RECORD[:-6]),
        "cut-stream": gzip.compress(EXTERNAL_WARC_RECORD)[:-8],
        "not-gzip": EXTERNAL_WARC_RECORD,
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    report_df = warc.normalise(spark, str(tmp_path), str(tmp_path / "indexed"))
    assert [
        (name[:-8], record_count, bool(error))
        for name, record_count, error in collect_tuples(report_df)
    ] == [
        ("cut-block", 1, True),
        ("cut-stream", 1, True),
        ("empty", 0, False),
        ("not-gzip", 0, True),
        ("sound", 3, False),
    ]
    records_df = warc.read_archives(spark, str(tmp_path / "indexed"))
    actual = collect_tuples(records_df, "record_type", "fields.note", "payload")
    assert actual == [("resource", "a b", b"\xff\r\n")] * 5
