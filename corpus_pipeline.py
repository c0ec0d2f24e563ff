"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
is the table directory described in ``railhouse.llm.queries``. All stages but the last preserve the
input columns. The middle three are keyed by document id: they drop rows with a null id and
deduplicate by id. Null and empty texts pass through every stage; empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm import bpe
from railhouse.llm.minhash import SimilarityConfig
from railhouse.llm.mixing import round_robin_weights, mix
from railhouse.llm.near_duplicates import drop_near_duplicates
from railhouse.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE
from railhouse.llm.rows import temp_column_name
from railhouse.llm.substrings import remove_repeated_spans
from railhouse.llm.toxicity import train_toxicity
from railhouse.session import build_session
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import cleanup_retained_scratch, create_retained_scratch

# Shorter repeated spans, such as quotations and common phrases, belong in a training corpus.
SUBSTRING_WINDOW_WORDS = 50


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled texts in ``sf_dir`` and drop toxic documents."""
    feed = Feed(spark, sf_dir)
    return train_toxicity(feed.table("documents"), feed.table("labels")).drop_toxic(
        docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier spans, and drop documents that lose all their words."""
    # Nest the input columns in a struct so the operator's output columns cannot overwrite them.
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_spans(
        docs.select("doc_id", "text", passthrough), SUBSTRING_WINDOW_WORDS
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, so that each document appears zero to three times."""
    copy_col = temp_column_name("copy")
    return mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS), copy_col).drop(copy_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add BPE ``token_ids`` to each row and flag whether they decode to the original text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    hashed_df = docs.withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    encoded_df = bpe.encode(hashed_df, vocabulary, two_stages=True)
    decoded_col = temp_column_name("decoded")
    metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.sha2(decoded_col, 256) == F.col("text_sha256"),
    }
    return (
        bpe.decode(encoded_df, vocabulary, decoded_col)
        .withColumns(metrics)
        .drop(decoded_col)
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized to shared storage and deleted once the next is written.
    """
    docs = Feed(spark, sf_dir).table("documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = create_retained_scratch(spark, name)
        docs = scratch.pin(stage(spark, docs, sf_dir)).frame
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session and write the tokens as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many threads"
    )
    args = parser.parse_args()
    with build_session(args.cores) as spark:
        try:
            run(spark, args.data).write.parquet(args.output)
        finally:
            cleanup_retained_scratch()


if __name__ == "__main__":
    main()
