from random import Random

import numpy as np
import pytest

from ordermill.llm.corpus import load
from ordermill.llm.language import fit_languages, identify_languages, keep_languages
from ordermill.llm.queries import document_languages
from tests.llm.helpers import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    create_table_df,
    generate_text,
)


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = Random(1)
    return [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES, "aa", "aa"] * 40)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_languages(
        create_table_df(spark, "documents", labelled), max_documents=60, steps=100
    )


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = (
        document_languages(spark, data_dir)
        .join(load(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    is_correct = [row.lang == row.lang_pred for row in predictions if row.held_out]
    assert len(is_correct) == pytest.approx(len(predictions) / 4, rel=0.1)
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in predictions)


def test_model_is_independent_of_row_order_and_unlabelled_rows(spark, labelled, model):
    reordered_rows = [*labelled[::-1], (999, "no label here", None)]
    retrained_model = fit_languages(
        create_table_df(spark, "documents", reordered_rows).repartition(7),
        max_documents=60,
        steps=100,
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_prediction_aggregates_over_entire_text(spark, model):
    rng = Random(2)
    text = f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 9000, 'bb')} {generate_text(rng, 3000, 'cc')}"
    (row,) = identify_languages(create_documents_df(spark, [text]), model).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.66, abs=0.06))


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_doc_id(
        identify_languages(
            create_documents_df(spark, [None, "", "12 — 😀 !", "жи"]), model
        )
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(4)] == [
        "und",
        "und",
        "und",
        "cc",
    ]
    assert [predictions[doc_id].score for doc_id in range(3)] == [0, 0, 0]


def test_filter_keeps_requested_languages(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            generate_text(Random(3), 30, "aa"),
            generate_text(Random(4), 30, "bb"),
            "42",
            None,
        ],
    )
    assert set(collect_by_doc_id(keep_languages(docs_df, model))) == {0, 1}
    assert set(collect_by_doc_id(keep_languages(docs_df, model, wanted=["bb"]))) == {1}


def test_filter_keeps_bilingual_text_and_drops_trilingual_text(spark, model):
    parts = [generate_text(Random(5), 900, lang)[:4000] for lang in SYLLABLES]
    assert set(
        collect_by_doc_id(
            keep_languages(
                create_documents_df(spark, [" ".join(parts[:2]), " ".join(parts)]),
                model,
            )
        )
    ) == {0}


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = create_documents_df(spark, ["some words", "42"])
    empty_model = fit_languages(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert set(collect_by_doc_id(keep_languages(docs_df, empty_model))) == {0}
