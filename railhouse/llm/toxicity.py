"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

There is no built-in word list: the lexicon is learned from the labels, in whatever languages they
cover. Training uses a bounded sample of the labelled texts. Scoring processes each full text in a
single pass, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.llm.batches import chunk_text_batches, text_slices
from railhouse.llm.minhash import shingle_sets
from railhouse.llm.rows import deduplicate_by_id, temp_column_name, workspace
from railhouse.llm.toxicity_features import (
    GRADE_THRESHOLDS,
    FeatureExtractor,
    Lexicon,
    wilson_lower_bound,
    terms_of,
)
from railhouse.sources.scratch import Scratch

THRESHOLD = 0.7

# Upper limits on the training sample size and the lexicon size.
MAX_TRAINING_TEXTS = 30_000
MAX_LEXICON_TERMS = 50_000

# One in this many training texts is held out for calibration.
_CALIBRATION_DIVISOR = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity model. If trained on fewer than two classes, it has no trees and predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each row's ``text`` is toxic as ``output_col``.

        Only ``text`` is used. Null text is scored as empty text, whose features are all 0.
        """
        if self.trees is None:
            return documents.withColumn(output_col, F.lit(self.prior))
        raw_col = temp_column_name("raw")
        calibrated_col = temp_column_name("calibrated")
        raw_scores = _with_raw_probability(
            documents, _extract_features(self.lexicon, F.lit(-1)), self.trees, raw_col
        )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored = self.calibration.transform(raw_scores, params)
        return scored.withColumn(output_col, F.col(calibrated_col)).drop(
            raw_col, calibrated_col
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        score_col = temp_column_name("score")
        return (
            self.score(documents, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_texts: int = MAX_TRAINING_TEXTS,
    max_lexicon_terms: int = MAX_LEXICON_TERMS,
) -> ToxicityModel:
    """Train on at most ``max_training_texts`` documents that have ``labels`` (doc_id, toxic).

    Labels other than 0 and 1, or with no matching document, are ignored. A document with both
    labels counts as toxic. Null and duplicate document ids are handled as in ``deduplicate_by_id``.
    """
    with workspace(documents.sparkSession, "toxicity") as scratch:
        doc_labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
        doc_labels = doc_labels.agg(F.max("toxic").cast("int").alias("label"))
        doc_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        sample = scratch.pin(
            doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_training_texts)
        ).frame
        texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
        examples = _deduplicate_examples(texts.join(F.broadcast(sample), "doc_id"))
        examples = scratch.pin(examples, toxic=F.count_if(F.col("label") == 1))
        prior = (examples.figures["toxic"] + 1) / (examples.rows + 2)
        if examples.figures["toxic"] in (0, examples.rows):
            return ToxicityModel(prior)

        lexicon = _learn_lexicon(examples.frame, max_lexicon_terms)
        features = _extract_features(lexicon, F.col("label")).alias("features")
        features_df = examples.frame.select("family", "label", features)
        return ToxicityModel(prior, lexicon, *_fit(features_df, scratch))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash, which near-duplicates usually share.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as a toxic term.
    """

    def add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            doc_shingles = shingle_sets(chunk["text"].cast(pa.binary()), 5)
            min_hashes = np.array(
                [shingles[:1].sum() for shingles in doc_shingles], np.uint64
            )
            yield chunk.append_column("family", pa.array(min_hashes.view(np.int64)))

    texts = examples.select("label", "text")
    hashed = texts.mapInArrow(add_min_hash, "label int, text string, family long")
    row_number = F.row_number().over(
        Window.partitionBy("family", "label").orderBy("text")
    )
    return hashed.withColumn("place", row_number).filter("place = 1").drop("place")


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select the top terms that occur in at least two toxic texts.

    A term's Wilson lower bound, discounting one clean text, must reach the lowest grade threshold.
    """

    @F.arrow_udf("array<string>")
    def extract_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield pa.array(
                    map(terms_of, texts[rows].to_pylist()), pa.list_(pa.string())
                )

    occurrences = examples.select(
        "label", F.explode(extract_terms_udf.asNondeterministic()("text")).alias("term")
    )
    counts = occurrences.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    confidence = wilson_lower_bound(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0))
    )
    candidates = counts.filter("toxic >= 2").filter(
        F.when(F.col("toxic") > 0, confidence) >= GRADE_THRESHOLDS[0]
    )
    top_terms = candidates.orderBy(confidence.desc(), "term").limit(max_terms).toArrow()
    return Lexicon(
        top_terms["term"].to_pylist(),
        top_terms["toxic"].to_numpy(),
        top_terms["clean"].to_numpy(),
    )


def _extract_features(lexicon: Lexicon, training_label: Column) -> Column:
    @F.arrow_udf("array<double>")
    def extract_features_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        extractor = FeatureExtractor(lexicon)
        for texts, training_labels in batches:
            for rows in text_slices(texts):
                features = extractor.read(
                    texts[rows].to_pylist(), training_labels[rows].to_numpy()
                )
                offsets = np.arange(0, features.size + 1, features.shape[1])
                yield pa.ListArray.from_arrays(offsets, features.ravel())

    # Mark the UDF nondeterministic so a filter on the score does not make Spark evaluate it twice.
    return array_to_vector(
        extract_features_udf.asNondeterministic()("text", training_label)
    )


def _fit(
    features_df: DataFrame, scratch: Scratch
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    """Fit and calibrate the trees. The bounded sample is sorted in one partition for determinism."""
    is_holdout = F.pmod(F.xxhash64("family"), F.lit(_CALIBRATION_DIVISOR)) == 0
    ordered = features_df.repartition(1).sortWithinPartitions("family", "label")
    ordered = scratch.pin(ordered, parts=F.collect_set(F.struct("label", is_holdout)))
    train_df = calibration_df = ordered.frame.coalesce(1)
    # Split only if both classes appear in both sets; a rare class may have too few examples.
    if len(ordered.figures["parts"]) == 4:
        train_df = train_df.filter(~is_holdout)
        calibration_df = calibration_df.filter(is_holdout)
    classifier = GBTClassifier(
        maxIter=16, maxDepth=2, maxBins=128, minInstancesPerNode=5, seed=1
    )
    trees = classifier.setCheckpointInterval(-1).fit(train_df)
    raw_scores = _with_raw_probability(calibration_df, F.col("features"), trees, "vote")
    return trees, IsotonicRegression(featuresCol="vote").fit(raw_scores)


def _with_raw_probability(
    df: DataFrame, features: Column, trees: GBTClassificationModel, output_col: str
) -> DataFrame:
    """Add the GBT model's uncalibrated probability to ``df`` as ``output_col``."""
    features_col = temp_column_name("features")
    probability_col = temp_column_name("chances")
    params = {trees.featuresCol: features_col, trees.probabilityCol: probability_col}
    params |= {trees.rawPredictionCol: "", trees.predictionCol: ""}
    predictions = trees.transform(df.withColumn(features_col, features), params)
    return predictions.withColumn(output_col, vector_to_array(probability_col)[1]).drop(
        features_col, probability_col
    )
