import random
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from railhouse.functions import times
from railhouse.functions.json_bodies import is_blank, parse_objects
from railhouse.schemas import TRAIN_DOCUMENT
from tests.compare import records
from tests.feeds import BAD_DATES, BAD_TIMES


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row["value"] for row in records(df.select(expression.alias("value")))]


def test_parse_date_accepts_only_valid_dates_in_feed_format(spark):
    texts = ["2024-02-29", "2025-02-29", None, *BAD_DATES]
    parsed = evaluate_expression(spark, times.parse_date("text"), texts)
    assert parsed == [date(2024, 2, 29)] + [None] * (len(BAD_DATES) + 2)


def test_parse_time_uses_utc_and_preserves_milliseconds(spark):
    parsed = evaluate_expression(
        spark, times.parse_time("text"), ["2025-01-31T21:30:00.120Z", *BAD_TIMES]
    )
    assert parsed == [datetime(2025, 1, 31, 21, 30, 0, 120_000)] + [None] * len(
        BAD_TIMES
    )


def test_parse_time_rejects_malformed_timestamps(spark):
    def parse_strict(text):
        try:
            timestamp = datetime.fromisoformat(text[:-1])
        except ValueError:
            return None
        formatted = (
            timestamp.replace(tzinfo=None).isoformat(timespec="milliseconds") + "Z"
        )
        return timestamp if formatted == text else None

    # Fuzz a valid timestamp by deleting up to three characters and inserting random ones.
    rng, texts = random.Random(1), set()
    for _ in range(200_000):
        chars = list("2025-01-03T01:03:00.000Z")
        for _ in range(rng.randint(1, 3)):
            del chars[rng.randrange(len(chars))]
            chars.insert(rng.randint(0, len(chars)), rng.choice("001-+:.TZ \n"))
        texts.add("".join(chars))
    texts = sorted(texts)
    assert evaluate_expression(spark, times.parse_time("text"), texts) == [
        parse_strict(text) for text in texts
    ]


def test_utc_date_and_hour_are_correct_across_epoch_boundary(spark):
    texts = ["1969-12-31T23:59:59.999Z", "1970-01-01T00:00:00.000Z"]
    timestamp = times.parse_time("text")
    assert evaluate_expression(spark, times.utc_date(timestamp), texts) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate_expression(spark, times.utc_hour(timestamp), texts) == [23, 0]


def test_local_timestamp_handles_both_dst_transitions(spark):
    texts = [
        "2024-10-27T00:30:00.000Z",
        "2024-10-27T01:30:00.000Z",
        "2025-03-30T00:30:00.000Z",
        "2025-03-30T01:30:00.000Z",
    ]
    local_timestamp = times.to_local_timestamp(
        times.parse_time("text"), "Europe/Helsinki"
    )
    assert evaluate_expression(spark, F.hour(local_timestamp), texts) == [3, 3, 2, 4]


def test_parse_objects_accepts_or_rejects_entire_body(spark):
    # The malformed bodies are synthetic.
    expected_counts = {
        "[]": 0,
        ' \n{"trainNumber": 1}\n': 1,
        '[{"unknown": {"type": 5}}, {"trainType": null}]': 2,
        '{"trainType": "say \\"type\\": 5"}': 1,
        '{"trainType": "\\u0041\\u00e4\\n\\ud83d\\ude82\\/", "trainCategory": null}': 1,
        '[{"trainNumber": 1}, {"trainNum': None,
        '[{"trainNumber": 1}] and more': None,
        '[{"trainNumber": 1}]]}': None,
        "[], []": None,
        '[{"trainNumber": 1}, {"trainNumber": "two"}]': None,
        '{"trainNumber": 99999999999999999999}': None,
        '{"timeTableRows": [{"trainReady": {"source": 5}}]}': None,
        "[{}, null]": None,
    }
    count = F.array_size(parse_objects(F.col("text"), TRAIN_DOCUMENT))
    assert (
        dict(
            zip(
                expected_counts,
                evaluate_expression(spark, count, list(expected_counts)),
            )
        )
        == expected_counts
    )


def test_is_blank_matches_null_empty_and_whitespace_only_strings(spark):
    actual = evaluate_expression(
        spark, is_blank(F.col("text")), [None, "", " \r\n\t", " x "]
    )
    assert actual == [True, True, True, False]
