"""Test every corpus query against empty tables, nulls, duplicates and conflicting column names."""

from random import Random

import pytest

from ordermill.llm import queries
from tests.helpers import assert_same_rows
from tests.llm.helpers import CLASHING_NAMES, generate_text, write_corpus

_RESULT_SCHEMAS = {
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.deduplicated_lines: "doc_id bigint, text string, n_lines int, n_repeated int, n_similar int",
    queries.stored_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.personal_data_spans: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.license_findings: (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
        " base_labels string, labels string, score double"
    ),
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean, n_items bigint, item_id bigint, coverage double",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
}
_TEXT = generate_text(Random(1), 30)
_EDGE_CASE_TABLES = {
    "documents": [
        (None, None, None, None),
        (None, _TEXT, "aa", None),
        *[(1, _TEXT, "aa", "web")] * 2,
        (1, f"{_TEXT}!", None, ""),
        (-(2**63), "", "", "web"),
        (2**63 - 1, f"{'x' * 100_000}\n\x00 \U0001f600 MIT license", "bb", "web"),
    ],
    "embeddings": [
        (0, [0.5]),
        (None, None),
        *[(vec_id, [0.5]) for vec_id in range(1, 8)],
    ],
    "benchmark": [(None, None), (1, _TEXT), (1, _TEXT), (2, "")],
    "labels": [(None, None), (1, 0), (1, 1), (1, None), (2**63 - 1, 0)],
}


@pytest.fixture(params=_RESULT_SCHEMAS, ids=lambda query: query.__name__)
def query(request):
    return request.param


def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(_RESULT_SCHEMAS[query])
    assert result_df.collect() == []


def test_handles_all_edge_case_rows_and_ignores_extra_columns(spark, tmp_path, query):
    baseline_rows = query(
        spark, write_corpus(tmp_path / "plain", **_EDGE_CASE_TABLES)
    ).collect()
    assert len(baseline_rows) == (
        5 if query is queries.nearest_vectors else len(_EDGE_CASE_TABLES["documents"])
    )
    assert_same_rows(
        query(
            spark, write_corpus(tmp_path / "wide", CLASHING_NAMES, **_EDGE_CASE_TABLES)
        ),
        baseline_rows,
    )
