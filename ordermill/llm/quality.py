"""Document quality classifier based on an additive model over text features.

Features are extracted once, map-side, into a narrow table. The model is trained on a bounded sample
of the labelled rows and scores by summing lookup table entries, so document text is never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.draws import DEFAULT_SEED, KeyedRandom
from ordermill.llm import additive_model, arrays
from ordermill.llm.additive_model import AdditiveModel
from ordermill.llm.corpus import text_or_empty
from ordermill.llm.text_features import FEATURES, extract_features
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize, materialize_with_metrics


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Materialize one ``(doc_id, features)`` row per document to a scratch table, in the layout of ``FEATURES``."""

    @F.arrow_udf("array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            extract_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    return materialize(
        docs.select(
            F.col("doc_id").cast("bigint"),
            extract_features_udf(text_or_empty()).alias("features"),
        )
    )


def fit_quality(
    features_df: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    cycles: int = 30,
    pairs: int = 8,
    seed: int = DEFAULT_SEED,
) -> AdditiveModel:
    """Train on a hash-based sample of at most ``max_rows`` documents with ``(doc_id, quality)`` labels.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Multiple labels for
    the same id are averaged. With no labels, the model predicts 0.5 for every text.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    ).agg(F.avg("quality").alias("label"))
    doc_labels, metrics = materialize_with_metrics(doc_labels, count=F.count("*"))
    sample_key = KeyedRandom(["doc_id"], seed).fraction("training")
    sampled_labels = Lookup.stored(
        doc_labels.where(sample_key * metrics["count"] < max_rows), ["doc_id"]
    )
    examples = (
        sampled_labels.join(features_df, "inner")
        .distinct()
        .orderBy(sample_key, "features")
        .limit(max_rows)
        .toArrow()
    )
    return additive_model.fit(
        _to_feature_matrix(examples["features"]),
        examples["label"].to_numpy(),
        cycles,
        pairs,
    )


def score_quality(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every document, even empty ones. The score is the probability of quality 1."""

    @F.arrow_udf("double")
    def score_udf(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return features_df.select("doc_id", score_udf("features").alias("score"))


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten_lists(features)[0].reshape(-1, len(FEATURES))
