"""End-to-end queries that run each corpus operator on a data directory, with verifiable results.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm import bpe, warc
from railhouse.llm.cross_polytope import nearest_neighbours
from railhouse.llm.language import train_language_model
from railhouse.llm.maxscore import quantize, top_matches
from railhouse.llm.minhash import SimilarityConfig
from railhouse.llm.mixing import round_robin_weights, plan_mix
from railhouse.llm.near_duplicates import near_duplicate_groups
from railhouse.llm.sharding import assign_shards
from railhouse.llm.substrings import remove_repeated_spans
from railhouse.llm.toxicity import THRESHOLD, train_toxicity
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch, create_retained_scratch

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)

# Keep shards and archives small enough for loaders that read a whole file into memory.
_FILE_BYTES = 16 << 20

# The pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
_CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th embedding."""
    embeddings = Feed(spark, data_dir).table("embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard, with a limit of 16 MiB of text per shard."""
    sharded = assign_shards(Feed(spark, data_dir).table("documents"), limit=_FILE_BYTES)
    text_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return sharded.select(
        "doc_id", text_bytes, "shard_id", "depth", "prefix", "shard_bytes", "oversized"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans and return each document's word counts and remaining-text digest."""
    deduplicated = remove_repeated_spans(
        Feed(spark, data_dir).table("documents").select("doc_id", "text"), 20
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    documents = Feed(spark, data_dir).table("documents").select("doc_id", "text")
    return bpe.decode(
        bpe.encode(documents, vocabulary, packed=True), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise them and read back each record's metadata."""
    output_dir = create_retained_scratch(spark, "indexed-archives").folder
    with Scratch(spark, "whole-archives") as staging:
        pages = Feed(spark, data_dir).table("pages")
        warc.write_archives(
            pages, staging.folder, _CAPTURED_AT, archive_bytes=_FILE_BYTES
        )
        report = warc.normalise(spark, staging.folder, output_dir)
        if failure := report.filter("error IS NOT NULL").first():
            raise OSError(f"{failure.file} is damaged: {failure.error}")

    content_length = F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    payload_bytes = F.when(F.col("record_type") == "revisit", content_length).otherwise(
        F.length("payload")
    )
    return warc.read_archives(spark, output_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        warc.parse_page_id(F.col("fields")["warc-refers-to"]).alias("refers_to"),
    )


def embedding_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 matches of every 50th embedding, after quantizing to steps of 1/256."""
    quantized = quantize(Feed(spark, data_dir).table("embeddings"), 256)
    return top_matches(quantized.filter("vec_id % 50 = 0"), quantized, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under round-robin source weights of 1, 2 and 3."""
    documents = Feed(spark, data_dir).table("documents")
    plan = plan_mix(documents, round_robin_weights(documents, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at a Jaccard threshold of 0.85 and flag the document to keep in each."""
    return near_duplicate_groups(
        Feed(spark, data_dir).table("documents"), SimilarityConfig(0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels from training."""
    feed = Feed(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    documents = feed.table("documents").select("doc_id", "text")
    model = train_toxicity(documents, feed.table("labels").filter(~is_held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a quarter of the documents from training."""
    documents = Feed(spark, data_dir).table("documents")
    is_held_out = _in_fold(2, of=4)
    predictions = train_language_model(documents.filter(~is_held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
