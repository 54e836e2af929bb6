"""Weighted PageRank by power iteration."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import coalesce_by_row_count, join_null_safe, union_all
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize_with_metrics

_CHECKPOINT_INTERVAL = 6
_SCORE_BYTES_IN_MEMORY = 48


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return one ``(node, score)`` row per node, with PageRank scores that sum to 1.

    ``nodes`` has a unique, non-null ``node`` column and its ``out_weight``. ``edges`` has one
    row per ``source`` and ``target``, with a positive ``weight``. Iteration stops when the
    L1 error of the scores is within ``tolerance``.
    """
    node_count = nodes.count()
    scores = nodes.select("node", F.lit(1 / max(node_count, 1)).alias("score"))
    if node_count == 0:
        return scores
    transitions, metrics = materialize_with_metrics(
        _build_transitions(nodes, edges, node_count), size=F.count("*")
    )
    # Cache the transitions, since every iteration reads them. Lost partitions are re-read from the materialized table.
    transitions = coalesce_by_row_count(transitions, metrics["size"]).persist()
    try:
        scores = _iterate_until_converged(
            scores, transitions, node_count, damping, tolerance
        )
    finally:
        transitions.unpersist()
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def _iterate_until_converged(
    scores: DataFrame,
    transitions: DataFrame,
    node_count: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    teleport = F.when(F.isnull("target"), 0.0).otherwise((1 - damping) / node_count)
    next_score = (teleport + damping * F.sum(F.col("score") * F.col("share"))).alias(
        "score"
    )
    scores = union_all([scores, transitions.sparkSession.sql("SELECT 0D AS score")])

    # Each iteration shrinks the error by at least the damping factor, which bounds the number of iterations.
    contraction_factor = damping**_CHECKPOINT_INTERVAL
    for _ in range(math.ceil(math.log(tolerance / 2, contraction_factor))):
        previous_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_CHECKPOINT_INTERVAL):
            score_lookup = Lookup(
                scores,
                ["node"],
                node_count * _SCORE_BYTES_IN_MEMORY,
                null_is_a_key=True,
            )
            scores = (
                score_lookup.join(transitions, "inner")
                .groupBy("target")
                .agg(next_score)
                .toDF("node", "score")
            )
        joined = join_null_safe(scores, previous_scores, ["node"], "inner")
        joined, metrics = materialize_with_metrics(
            joined, moved=F.sum(F.abs(F.col("score") - F.col("before")))
        )
        scores = joined.drop("before")
        if (
            metrics["moved"] * contraction_factor / (1 - contraction_factor)
            <= tolerance
        ):
            break
    return scores.where(F.isnotnull("node"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``node`` to each ``target``.

    Dangling nodes (those without outgoing edges) distribute their score evenly to all nodes through a
    virtual node with a null id, which needs one row per node instead of one per pair. The virtual node
    only scales the scores of the real nodes, which are normalised at the end.
    """
    out_weights = Lookup.stored(nodes.select("node", "out_weight"), ["node"])
    weighted_edges = out_weights.join(edges.withColumnRenamed("source", "node"))
    return union_all(
        [
            weighted_edges.selectExpr("node", "target", "weight / out_weight AS share"),
            nodes.where("out_weight = 0").select("node", F.lit(1.0).alias("share")),
            nodes.select(
                F.col("node").alias("target"), F.lit(1 / node_count).alias("share")
            ),
            nodes.sparkSession.sql("SELECT 0D AS share"),
        ]
    )
