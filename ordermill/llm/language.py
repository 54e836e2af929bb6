"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. For inference, each text is split into
fixed-length windows, which are classified in batches without a shuffle. A document's probabilities
are the mean over all of its windows, weighted by letter count.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.draws import DEFAULT_SEED, KeyedRandom
from ordermill.llm import arrays, byte_network
from ordermill.llm.corpus import DOC_KEY, select_with_doc_key, text_or_empty
from ordermill.operators.lookup import Lookup

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 512
_WINDOWS_PER_BATCH = 2400


class LanguageModel(NamedTuple):
    """Language labels and their trained classifier. ``network`` is None if there was no training data."""

    languages: Sequence[str]
    network: byte_network.ByteNetwork | None


def fit_languages(
    labelled_docs: DataFrame,
    max_documents: int = 8000,
    kernel_sizes: Sequence[int] = (2, 3, 4),
    filters_per_size: int = 16,
    steps: int = 700,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a language classifier on documents with a non-null ``lang`` and at least one letter.

    Up to ``max_documents`` are sampled by hash, with an equal quota per language, and each contributes
    one excerpt from a random offset. The model does not depend on row order.
    """
    sample = _sample_excerpts(
        labelled_docs.where("lang IS NOT NULL"),
        max_documents,
        KeyedRandom(DOC_KEY, seed),
    ).collect()
    if not sample:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    data, offsets = _network_input(pa.array([row.excerpt for row in sample]))
    return LanguageModel(
        languages,
        byte_network.train(
            data, offsets, labels, kernel_sizes, filters_per_size, steps, seed
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text alone, returning ``(doc_id, lang_pred, score)``.

    A text without letters gets ``und`` with score 0, as does every text if the model is untrained.
    Ties are broken alphabetically by language.
    """
    return docs.select("doc_id", _predict_language(model).alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. The default threshold retains texts split evenly between
    two languages. If the model is untrained and ``wanted`` is None, only texts without letters are dropped.
    """
    if model.network is None and wanted is None:
        return docs.where(_has_letter())
    prediction = _predict_language(model)
    allowed_languages = list(model.languages if wanted is None else wanted)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_excerpts(
    labelled_docs: DataFrame, max_documents: int, rng: KeyedRandom
) -> DataFrame:
    texts = select_with_doc_key(labelled_docs, F.col("lang").cast("string"), "text")
    lang_counts = Lookup.computed(texts.groupBy("lang").count(), ["lang"])
    quota = max_documents / max(lang_counts.table.count(), 1)
    sample_rank = rng.fraction("turn") * F.col("count")
    sampled = lang_counts.join(texts, "inner").where(
        F.when(sample_rank < quota, _has_letter())
    )
    start = (
        F.floor(
            rng.fraction("place")
            * F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0))
        )
        + 1
    )
    excerpt = F.substring("text", start.cast("int"), _EXCERPT_CHARACTERS)
    excerpts = sampled.select(
        sample_rank.alias("turn"), "lang", excerpt.alias("excerpt")
    )
    return excerpts.orderBy(*excerpts.columns).limit(max_documents)


def _network_input(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.to_utf8_buffers(arrays.pad_texts(pc.ascii_lower(texts), " "))


def _window_weights(windows: np.ndarray) -> np.ndarray:
    """Count ASCII letters and non-ASCII characters per window, adding an epsilon to avoid zero weights."""
    is_letter = ((windows >= ord("a")) & (windows <= ord("z"))) | (
        (windows >= 0xC2) & (windows <= 0xF4)
    )
    return is_letter.sum(axis=1, keepdims=True) + 1e-9


def _predict_probabilities(
    network: byte_network.ByteNetwork, texts: pa.Array
) -> np.ndarray:
    data, offsets = _network_input(texts)
    # Overlap the windows so the widest filter covers every byte n-gram.
    stride = byte_network.WINDOW_BYTES - network.widest + 1
    rows, window_indices = arrays.element_indices(-(-np.diff(offsets) // stride))
    starts = offsets[rows] + window_indices * stride
    weighted_sums = np.zeros((len(texts), len(network.priors)))
    for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = byte_network.extract_windows(
            data, starts[batch], offsets[rows[batch] + 1]
        )
        np.add.at(
            weighted_sums,
            rows[batch],
            network.probabilities(windows) * _window_weights(windows),
        )
    return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)


def _predict_language(model: LanguageModel) -> Column:
    if model.network is None:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = np.empty((len(texts), len(model.languages)))
        for rows in arrays.text_slices(texts):
            probabilities[rows] = _predict_probabilities(model.network, texts[rows])
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        languages = pc.if_else(
            has_letter,
            pa.array(model.languages).take(probabilities.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(has_letter, probabilities.max(axis=1).round(4), 0.0)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    return predict(text_or_empty())
