from random import Random

import duckdb
import numpy as np
import pytest

from ordermill.llm.queries import nearest_vectors
from ordermill.llm.search import vectors_per_group, top_k
from ordermill.statements import load_statement
from tests.helpers import assert_same_rows
from tests.llm.helpers import write_corpus

_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def assert_nearest_vectors_match_sql(spark, data_dir) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM '{data_dir}/embeddings.parquet'"
    )
    expected = connection.execute(load_statement("highest_inner_products")).fetchall()
    assert expected
    assert_same_rows(nearest_vectors(spark, str(data_dir)), expected)


def test_nearest_vectors_match_reference_sql(spark, data_root):
    assert_nearest_vectors_match_sql(spark, data_root / "sf0.01")


def test_excludes_invalid_vectors_and_pads_short_vectors(spark, tmp_path):
    vectors = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (50, None),
        (100, [1.0, None]),
        (None, [1.0, 1.0]),
    ]
    vectors += [
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
        (-50, [0.25, 0.25, 9.0]),
    ]
    assert_nearest_vectors_match_sql(spark, write_corpus(tmp_path, embeddings=vectors))


@pytest.mark.parametrize("magnitude", [1, 10**5, 2 * 10**9])
def test_sharded_top_k_matches_brute_force_with_sparse_vectors_ties_and_overflow(
    spark, magnitude
):
    rng = Random(magnitude)
    rows = [
        (vec_id, [rng.choice([0, 0, 0, 1, -1]) * magnitude for _ in range(6)])
        for vec_id in range(150)
    ]
    expected = []
    for query_id, query in rows[:40]:
        exact_scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in rows
            if vec_id != query_id
        }
        clamped_scores = {
            vec_id: min(max(score, -(2**63)), 2**63 - 1)
            for vec_id, score in exact_scores.items()
        }
        top_matches = sorted(
            clamped_scores.items(), key=lambda match: (-match[1], match[0])
        )[:4]
        expected += [
            (query_id, rank, *match) for rank, match in enumerate(top_matches, 1)
        ]
    queries_df = spark.createDataFrame(rows[:40], _VECTOR_SCHEMA)
    candidates_df = spark.createDataFrame(rows, _VECTOR_SCHEMA)
    assert_same_rows(
        top_k(
            queries_df,
            candidates_df,
            4,
            block_rows=35,
            shard_rows=2 if magnitude == 1 else 60,
        ),
        expected,
    )


def test_multi_pass_shard_matches_brute_force(spark):
    matrix = np.random.default_rng(1).integers(-9, 10, (9000, 5))
    rows = list(enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, len(rows), 200):
        scores = (matrix @ matrix[query_id]).tolist()
        top_matches = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_matches, 1)
        ]
    candidates_df = spark.createDataFrame(rows, _VECTOR_SCHEMA)
    assert_same_rows(
        top_k(
            candidates_df.where("vec_id % 200 = 0"), candidates_df, 5, shard_rows=10_000
        ),
        expected,
    )


def test_group_size_scales_with_workload_up_to_component_limit():
    assert [
        vectors_per_group(10**power, 64, tasks=2500) for power in (0, 12, 18)
    ] == [4096, 10_000, 65_536]
    assert [
        vectors_per_group(10**18, dimension, tasks=2500)
        for dimension in (0, 4096, 10**8)
    ] == [65_536, 1024, 1]
