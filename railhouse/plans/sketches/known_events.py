"""Use a Bloom filter to separate new from possibly stored events without reading the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.operators.bloom import build_filter, probe_filter
from railhouse.plans.events import EVENT_KEY, keyed_rows
from railhouse.sources.feed import Feed
from railhouse.sources.warehouse import Warehouse


def build_bloom_filter(events: DataFrame) -> DataFrame:
    """Build a Bloom filter of event keys, sized by cardinality for a fixed false positive rate."""
    expected_key_count = events.agg(
        F.approx_count_distinct(F.xxhash64(*EVENT_KEY))
    ).first()[0]
    return build_filter(events, EVENT_KEY, expected_key_count)


def probe_bloom_filter(incoming: DataFrame, bloom: DataFrame) -> DataFrame:
    """Flag distinct incoming keys with ``maybe_stored``; false means the key is definitely new."""
    return probe_filter(
        incoming.select(*EVENT_KEY).distinct(), EVENT_KEY, bloom, "maybe_stored"
    )


def approx_new_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the logged files' keys and probe it with the pending files' keys."""
    feed = Feed(spark, data_dir)
    bloom = build_bloom_filter(keyed_rows(feed.logged_rows()))
    stored_bloom = Warehouse.temporary(spark).publish("event_key_filter", bloom)
    return probe_bloom_filter(keyed_rows(feed.pending_rows()), stored_bloom)
