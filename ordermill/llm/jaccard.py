"""Exact Jaccard similarity self-join over word shingles, and clustering of near-duplicate documents.

Identical shingle sets share one node, so exact duplicates add no join cost. :mod:`blocking` assigns the sets
to blocks, and tasks self-join each block using a count-vector R-tree. For clustering, a task emits one
edge per set rather than all pairs, and connected components merge the edges from all tasks. Shingles and
sets are identified by 64-bit hashes.

Each block is partitioned into tiles of bounded size, and its most central set (the hub) is replicated to
every tile. Sets connected to the hub within their tile are already in one component. Only the remaining
sets (``is_stray``) are then compared with the other tiles, in batches of bounded size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays, blocking
from ordermill.llm.corpus import DOC_KEY, select_with_doc_key, row_struct, text_or_empty
from ordermill.llm.count_tree import SetJoin
from ordermill.llm.shingles import SLICE_BYTES, ShingleSets, Similarity
from ordermill.operators.components import connected_components
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

TILE_SHINGLES = 500_000

# Minimum shingle count charged per set when sizing tiles, which also bounds the number of sets per tile.
_MIN_SET_WEIGHT = 500


class SimilarPairs(NamedTuple):
    """Similarity graph of a corpus. Each node is a class of documents with identical sets, identified by a hash.

    Attributes:
        members: ``(doc_id, class_id, n_links)`` per document; ``n_links`` counts the other documents similar
            to it, including exact duplicates. A text without words has no class.
        pairs: ``(class_a, class_b, jaccard)`` for each pair of similar classes, with the smaller id first.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity, tile_shingles: int = TILE_SHINGLES
) -> SimilarPairs:
    """Return all similar pairs. Unlike clustering, this is quadratic in the size of a near-duplicate cluster."""
    stats, sets = _build_blocked_sets(docs, similarity, tile_shingles)
    pairs = materialize(_find_block_pairs(sets, similarity).distinct())
    class_sizes = materialize(
        stats.members.where("node IS NOT NULL").groupBy("node").count()
    )
    edges = pairs.selectExpr(
        "stack(2, class_a, class_b, class_b, class_a) AS (own, node)"
    )
    neighbour_sizes = (
        Lookup.stored(class_sizes, ["node"])
        .join(edges)
        .selectExpr("own AS node", "count")
    )
    link_counts = (
        neighbour_sizes.union(class_sizes)
        .groupBy("node")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    members = Lookup.computed(link_counts, ["node"]).join(stats.members)
    return SimilarPairs(
        members.selectExpr(
            "doc_id", "node AS class_id", "coalesce(n_links, 0) AS n_links"
        ),
        pairs,
    )


def find_similarity_groups(
    docs: DataFrame, similarity: Similarity, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Cluster similar documents, returning ``(doc_id, n_shingles, component_id, component_size)`` for each.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    A text without words matches nothing, not even another such text.
    """
    component_id = F.coalesce("keeper.doc_id", "doc_id").alias("component_id")
    grouped = _group_duplicates(docs, similarity, tile_shingles)
    component_size = F.coalesce("rows", F.lit(1)).alias("component_size")
    return grouped.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id, component_size
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Ties are broken by the row's values."""
    is_canonical = F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("keeper.text_hash") == F.col("text_hash")
    )

    def find_duplicate_keys() -> DataFrame:
        grouped = _group_duplicates(docs, similarity, tile_shingles).where(
            "keeper IS NOT NULL"
        )
        return (
            grouped.groupBy(*DOC_KEY)
            .agg(F.count_if(is_canonical).alias("keepers"))
            .where("keepers != 1")
        )

    duplicates = Lookup.stored(
        materialize_result(docs.sparkSession, find_duplicate_keys),
        DOC_KEY,
        null_is_a_key=True,
    )
    flagged = duplicates.join(select_with_doc_key(docs, row_struct()))
    deduped = flagged.where("keepers IS NULL").select("row")
    if not duplicates.table.where("keepers > 1").isEmpty():
        canonical_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        deduped = deduped.union(
            flagged.where("keepers > 1")
            .groupBy(*DOC_KEY)
            .agg(canonical_row)
            .select("row")
        )
    return deduped.select("row.*")


def _group_duplicates(
    docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return each document's key and size, plus the row count and canonical key (``keeper``) for multi-row groups."""
    stats, sets = _build_blocked_sets(docs, similarity, tile_shingles)
    edges = _build_edges(sets, similarity, tile_shingles)
    members = Lookup.computed(connected_components(edges), ["node"]).join(stats.members)
    members = members.select(
        *DOC_KEY,
        "size",
        F.coalesce("component", "node", F.xxhash64(*DOC_KEY)).alias("group"),
    )
    canonical_key = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), *DOC_KEY)
    ).alias("keeper")
    groups = (
        members.groupBy("group")
        .agg(canonical_key, F.count("*").alias("rows"))
        .where("rows > 1")
    )
    return Lookup.computed(groups, ["group"]).join(members)


def _build_blocked_sets(
    docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> tuple[blocking.CorpusStats, DataFrame]:
    stats = blocking.compute_corpus_stats(docs, similarity)
    assignments = _build_block_assignments(
        blocking.assign_blocks(docs, stats, similarity), tile_shingles
    )
    return stats, _join_sets_to_blocks(docs, stats.members, assignments, similarity)


def _tile_count(tile_shingles: int) -> Column:
    return F.least(
        F.ceil(F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT))) / tile_shingles),
        F.count("*"),
    )


def _tile_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), count_col)


def _all_tile_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _build_block_assignments(block_members: DataFrame, tile_shingles: int) -> DataFrame:
    """List each set's blocks with their hubs and tile counts, skipping blocks that contain only one set."""
    hub = F.max_by("node", F.struct(F.col("reach") / F.col("size"), "node")).alias(
        "hub"
    )
    blocks = block_members.groupBy("block").agg(
        hub, _tile_count(tile_shingles).alias("tiles"), F.count("*").alias("sets")
    )
    assignments = Lookup.computed(blocks.where("sets > 1"), ["block"]).join(
        block_members, "inner"
    )
    return assignments.groupBy("node").agg(
        F.collect_list(F.struct("block", "hub", "tiles")).alias("seats")
    )


def _join_sets_to_blocks(
    docs: DataFrame, members: DataFrame, assignments: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, shingles, block, hub, tiles)`` per assignment. Only one text per assigned set is shuffled."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.text_slices(batch["text"], SLICE_BYTES):
                shingles, offsets = similarity.sets(batch["text"][rows])
                sets = arrays.to_list_array(shingles.view(np.int64), offsets)
                yield batch[rows].drop_columns("text").append_column("shingles", sets)

    representatives = (
        members.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("text_hash").alias("text_hash"))
    )
    lookup = Lookup.computed(representatives.join(assignments, "node"), ["text_hash"])
    texts = lookup.join(
        select_with_doc_key(docs, text_or_empty().alias("text")), "inner"
    ).dropDuplicates(["node"])
    schema = "node bigint, seats array<struct<block: bigint, hub: bigint, tiles: bigint>>, shingles array<bigint>"
    sets = materialize(
        texts.select("node", "seats", "text").mapInArrow(shingle_batches, schema)
    )
    return sets.select("node", "shingles", F.inline("seats"))


def _find_block_pairs(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Find the similar pairs in each block, using one task per pair of tiles."""

    def join_tile_pair(members: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(*arrays.flatten_lists(members["shingles"]))
        nodes = members["node"].to_numpy()
        in_low, in_high = (
            members["tile"].to_numpy() == members[side].to_numpy()
            for side in ("low", "high")
        )
        set_join = SetJoin(shingle_sets, similarity)
        results = [np.empty((4, 0), np.int64)]
        for row in np.flatnonzero(in_low):
            matches, overlaps = set_join.probe(row, in_high)
            a = np.minimum(nodes[row], nodes[matches])
            b = np.maximum(nodes[row], nodes[matches])
            results.append(
                np.array(
                    [
                        a,
                        b,
                        overlaps,
                        shingle_sets.sizes[row]
                        + shingle_sets.sizes[matches]
                        - overlaps,
                    ]
                )
            )
        a, b, overlaps, unions = np.concatenate(results, axis=1)
        return pa.table({"class_a": a, "class_b": b, "jaccard": overlaps / unions})

    tiled = sets.withColumn("tile", _tile_id("tiles")).withColumn(
        "other", F.explode(_all_tile_ids("tiles"))
    )
    cells = tiled.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    return cells.groupBy("block", "low", "high").applyInArrow(
        join_tile_pair, "class_a bigint, class_b bigint, jaccard double"
    )


def _build_edges(
    sets: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same connected components as the full similarity graph."""
    tile_ids = F.when(F.col("node") == F.col("hub"), _all_tile_ids("tiles")).otherwise(
        F.array(_tile_id("tiles"))
    )
    tiled = sets.withColumns(
        {"label": F.col("node"), "probes": F.lit(True)}
    ).withColumn("tile", F.explode(tile_ids))
    edges, metrics = materialize_with_metrics(
        _join_cells(tiled, ["tile"], similarity), strays=F.count_if("is_stray")
    )
    if metrics["strays"]:
        edges = edges.union(
            _join_cells(
                _build_cross_tile_cells(sets, edges, tile_shingles),
                ["tile", "batch"],
                similarity,
            )
        )
    return edges.selectExpr("node AS a", "label AS b")


def _build_cross_tile_cells(
    sets: DataFrame, tile_labels: DataFrame, tile_shingles: int
) -> DataFrame:
    """Batch the sets not connected to their block's hub, and build one join cell per batch and tile."""
    unconnected = tile_labels.where("is_stray")
    batch_counts = Lookup.computed(
        unconnected.groupBy("block").agg(_tile_count(tile_shingles).alias("batches")),
        ["block"],
    )
    labels = tile_labels.select("block", "node", "label", "is_stray")
    sets = (
        batch_counts.join(sets, "inner")
        .where("node != hub")
        .join(labels, ["block", "node"])
    )
    build_side = sets.withColumns({"probes": F.lit(False), "tile": _tile_id("tiles")})
    probe_side = sets.where("is_stray").withColumns(
        {"probes": F.lit(True), "batch": _tile_id("batches")}
    )
    build_side = build_side.withColumn("batch", F.explode(_all_tile_ids("batches")))
    probe_side = probe_side.withColumn(
        "tile", F.explode(F.array_remove(_all_tile_ids("tiles"), _tile_id("tiles")))
    )
    return build_side.unionByName(probe_side)


def _join_cells(
    sets: DataFrame, cell_keys: list[str], similarity: Similarity
) -> DataFrame:
    """Label each set with its component per cell, and flag sets not connected to the hub in multi-tile blocks."""

    def join_cell(members: pa.Table) -> pa.Table:
        is_hub = members["node"].to_numpy() == members["hub"].to_numpy()
        shingle_sets = ShingleSets(*arrays.flatten_lists(members["shingles"]))
        probes = np.flatnonzero(members["probes"])
        probe_order = probes[np.argsort(~is_hub[probes], kind="stable")]
        labels = SetJoin(shingle_sets, similarity).merge(
            members["label"].to_numpy(), probe_order
        )
        is_unconnected = (members["tiles"].to_numpy() > 1) & ~np.isin(
            labels, labels[is_hub]
        )
        result_columns = {
            "label": labels,
            "size": shingle_sets.sizes,
            "is_stray": is_unconnected,
        }
        return pa.table(
            {"block": members["block"], "node": members["node"], **result_columns}
        )

    schema = "block bigint, node bigint, label bigint, size bigint, is_stray boolean"
    return sets.groupBy("block", *cell_keys).applyInArrow(join_cell, schema)
