"""Exact top-k search by integer inner product, using term-at-a-time scoring.

A vector's non-zero components are its terms. Candidates are hash-partitioned into shards and queries
into blocks, both of bounded size. Each (block, shard) pair is cogrouped and scored independently, so
neither side is broadcast. The shard is indexed as posting lists, each query term adds its weighted
postings to a dense score array, and a partial sort selects the top k. A window merges the shard results.

Each candidate is shuffled once per block and each query once per shard, so block and shard sizes grow with
the input, subject to keeping every task busy and to a cap on the number of components they hold.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.functions.columns import coalesce_zero
from ordermill.llm import arrays
from ordermill.sources.scratch import materialize_with_metrics

# Batch sizes for one pass over the postings, chosen so that the scores fit in the CPU cache.
_QUERIES_PER_PASS, _CANDIDATES_PER_PASS = 32, 4096
# Cap each block or shard at about 32 MB of components. Assuming a minimum vector length also caps its row count.
_MOST_COMPONENTS = 1 << 22
_LEAST_COMPONENTS_A_ROW = 64
_CELLS_PER_TASK = 4
_INT64 = np.iinfo(np.int64)


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Map components to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    is_invalid = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return F.when(
        ~is_invalid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int | None = None,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs have the columns ``vec_id`` and ``vector``, an array of integers. Ties are broken by the smaller
    id, and self-matches are excluded. Rows with a null id or vector are dropped, duplicate rows are removed,
    and queries with the same id share one ranking. Shorter vectors are zero-padded, and scores are clamped
    to the int64 range. ``block_rows`` and ``shard_rows`` override the sizes from :func:`vectors_per_group`
    and do not affect the result.
    """
    (queries, query_stats), (candidates, candidate_stats) = _filter_valid_vectors(
        queries
    ), _filter_valid_vectors(candidates)
    num_pairs = query_stats["count"] * candidate_stats["count"]
    tasks = settings.get_shuffle_partitions(queries.sparkSession)
    num_blocks = (
        query_stats["count"]
        // (block_rows or vectors_per_group(num_pairs, query_stats["longest"], tasks))
        + 1
    )
    num_shards = (
        candidate_stats["count"]
        // (
            shard_rows
            or vectors_per_group(num_pairs, candidate_stats["longest"], tasks)
        )
        + 1
    )
    query_blocks = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    candidate_shards = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = np.array(
            list(_top_k_in_shard(block, shard.sort_by("vec_id"), k)), np.int64
        ).reshape(-1, 3)
        return pa.table(list(matches.T), ["query_id", "vec_id", "score"])

    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def vectors_per_group(num_pairs: int, max_vector_length: int, tasks: int) -> int:
    """Return the target number of vectors per block or shard for scoring ``num_pairs`` pairs across ``tasks``."""
    target_rows = max(
        math.isqrt(num_pairs // (_CELLS_PER_TASK * tasks)), _CANDIDATES_PER_PASS
    )
    return max(
        min(
            target_rows,
            _MOST_COMPONENTS // max(max_vector_length, _LEAST_COMPONENTS_A_ROW),
        ),
        1,
    )


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the distinct non-null rows and return them with their ``count`` and ``longest`` vector length."""
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return materialize_with_metrics(
        typed.dropna().distinct(),
        count=F.count("*"),
        longest=coalesce_zero(F.max(F.size("vector"))),
    )


def _partition_and_replicate(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each vector to a hash bucket and replicate it once per bucket of the other side."""
    bucketed = vectors.withColumn(
        bucket_col, F.pmod(F.hash("vec_id", "vector"), F.lit(num_buckets))
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


class _InvertedIndex(NamedTuple):
    """Posting lists holding each term's non-zero rows and weights. ``vectors`` is the number of vectors indexed."""

    rows: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    vectors: int


def _build_inverted_index(vectors: pa.ChunkedArray) -> _InvertedIndex:
    weights, bounds = arrays.flatten_lists(vectors)
    rows, terms = arrays.element_indices(np.diff(bounds))
    nonzero = np.flatnonzero(weights)
    nonzero = nonzero[np.argsort(terms[nonzero], kind="stable")]
    return _InvertedIndex(
        rows[nonzero],
        weights[nonzero],
        arrays.lengths_to_bounds(np.bincount(terms[nonzero])),
        len(vectors),
    )


def _inner_products(queries: _InvertedIndex, candidates: _InvertedIndex) -> np.ndarray:
    """Compute all inner products, one row per query, accumulating in the narrowest dtype that cannot overflow."""
    terms = np.flatnonzero(np.diff(queries.bounds[: len(candidates.bounds)]))
    max_abs = [
        max(int(side.weights.max(initial=1)), -int(side.weights.min(initial=0)))
        for side in (queries, candidates)
    ]
    score_bound = max_abs[0] * max_abs[1] * len(terms)
    dtype = (
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**63 else object
    )

    scores = np.zeros((candidates.vectors, queries.vectors), dtype)
    for term in terms:
        query_slice = slice(*queries.bounds[term : term + 2])
        candidate_slice = slice(*candidates.bounds[term : term + 2])
        query_weights = np.zeros(queries.vectors, dtype)
        query_weights[queries.rows[query_slice]] = queries.weights[query_slice].astype(
            dtype
        )
        scores[candidates.rows[candidate_slice]] += (
            candidates.weights[candidate_slice].astype(dtype)[:, None] * query_weights
        )
    return (
        scores.clip(_INT64.min, _INT64.max) if dtype is object else scores
    ).T.astype(np.int64, order="C")


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> Iterator[tuple[int, int, int]]:
    ids = shard["vec_id"].to_numpy()
    starts = range(0, len(shard), _CANDIDATES_PER_PASS)
    indexes = [
        _build_inverted_index(shard["vector"].slice(start, _CANDIDATES_PER_PASS))
        for start in starts
    ]
    if not indexes:
        return
    for start in range(0, len(block), _QUERIES_PER_PASS):
        queries = block.slice(start, _QUERIES_PER_PASS)
        query_index = _build_inverted_index(queries["vector"])
        all_scores = np.hstack(
            [_inner_products(query_index, index) for index in indexes]
        )
        for query_id, scores in zip(queries["vec_id"].to_pylist(), all_scores):
            rows = np.flatnonzero(ids != query_id)
            if len(rows) > k:
                rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
            # The shard is sorted by id, so a stable sort breaks ties by the smaller id.
            for row in rows[np.argsort(~scores[rows], kind="stable")[:k]]:
                yield query_id, ids[row], scores[row]
