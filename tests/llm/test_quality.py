import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import additive_model
from ordermill.llm.corpus import load
from ordermill.llm.queries import quality_scores
from ordermill.llm.text_features import FEATURES, extract_features
from tests.helpers import assert_same_rows
from tests.llm.helpers import generate_text, write_corpus


def test_features_match_hand_computed_values():
    empty_features, text_features = extract_features(
        pa.array(["", "Aa b c.\nAa b c.\n\n12 $"])
    )
    expected = {
        "words": 8,
        "upper_case_share": 2 / 21,
        "symbol_share": 1 / 21,
        "mean_word_bytes": 13 / 8,
        "distinct_word_share": 5 / 8,
        "top_word_share": 2 / 8,
        "distinct_trigram_share": 5 / 6,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {
        name: text_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_features.any()


def test_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    main_effects_model, interaction_model = (
        additive_model.fit(features[:4000], labels[:4000], cycles=30, pairs=num_pairs)
        for num_pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])
        for model in (main_effects_model, interaction_model)
    ]
    assert interaction_model.terms[-1].features == (1, 3)
    assert accuracy[0] < 0.6 and accuracy[1] > 0.9


def test_held_out_recall_is_high_for_both_classes(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = (
        quality_scores(spark, data_dir)
        .where("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.quality == label]
            )
            > 0.9
        )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = Random(1)
    docs = [
        (doc_id, generate_text(rng, 30) if doc_id % 3 else "BUY!!! " * 30)
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in labels
    ]
    baseline_df, flipped_df = (
        quality_scores(
            spark, write_corpus(tmp_path / name, documents=docs, labels=label_rows)
        )
        for name, label_rows in (("honest", labels), ("misled", flipped_labels[::-1]))
    )
    assert_same_rows(baseline_df, flipped_df)


def test_scores_default_to_half_without_valid_labels(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(1, "text"), (2, None)],
        labels=[(1, None), (None, 1), (77, 1)],
    )
    assert_same_rows(
        quality_scores(spark, data_dir).drop("held_out"), [(1, 0.5, 0), (2, 0.5, 0)]
    )
