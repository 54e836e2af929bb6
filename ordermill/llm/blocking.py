"""Assign shingle sets to small blocks so that every similar pair shares at least one block.

Shingles are ranked by document frequency among sets of similar size. Two similar sets must share one of
the rarest few shingles of each (prefix filtering), so a set is assigned to the blocks of those shingles,
or to no block if they are all unique to it. A shingle's block key comes from one of the sets containing it.
Near duplicates therefore share one or two blocks rather than one per shingle, regardless of their length.

Ranking takes two shuffles: one sends postings to shards, and the other returns the ranks of shared shingles.
Each shuffled row packs an array of 64-bit postings. The most frequent shingles are ranked in advance,
so their postings need not be colocated. Postings store truncated hashes. Collisions between shingles
or sets overestimate their overlap, which can add a block but never drop one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.functions.columns import coalesce_zero
from ordermill.llm import arrays
from ordermill.llm.corpus import DOC_KEY, select_with_doc_key, text_or_empty
from ordermill.llm.shingles import SLICE_BYTES, ShingleSets, Similarity
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize, materialize_with_metrics

_SHINGLES_PER_SHARD = 1_000_000
_MAX_COMMON_SHINGLES = 100_000
# Minimum document frequency of a common shingle, counting only slices where at least three documents contain it.
_COMMON_SIGHTINGS, _SIGHTINGS_IN_A_SLICE = 200, 3

# Posting layout, from the most significant bit: shard-local shingle label, set size class, truncated node id,
# and the number of additional shingles in the set with that label. Size class and node id form the set's address.
_LABEL_BITS = 22
_CLASS_BITS = 8
_NODE_BITS = 30
_REPEAT_BITS = 4
_ADDRESS_BITS = _CLASS_BITS + _NODE_BITS
# A rank packs the document frequency (high bits) and the address of one containing set, used as the block key.
_MAX_DOC_FREQUENCY = (1 << 24) - 1


class CorpusStats(NamedTuple):
    """Statistics collected in a first pass over the corpus.

    Attributes:
        members: one row ``(doc_id, text_hash, size, node)`` per document; the node is null for an empty set.
        shingles: the sum of all shingle set sizes.
        common: the sorted hashes of a bounded number of the most frequent shingles.
        common_ranks: their ranks, which sort after those of all other shingles.
    """

    members: DataFrame
    shingles: int
    common: np.ndarray
    common_ranks: np.ndarray


def compute_corpus_stats(docs: DataFrame, similarity: Similarity) -> CorpusStats:
    schema = pa.schema(
        [
            (name, pa.int64())
            for name in (*DOC_KEY, "size", "node", "shingle", "sightings")
        ]
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.text_slices(batch["text"], SLICE_BYTES):
                sets = similarity.sets(batch["text"][rows])
                set_stats = {
                    "size": sets.sizes,
                    "node": pa.array(sets.nodes, mask=sets.sizes == 0),
                }
                for columns in (
                    {name: batch[name][rows] for name in DOC_KEY} | set_stats,
                    _find_frequent_shingles(sets),
                ):
                    nulls = pa.nulls(len(columns["node"]), pa.int64())
                    yield pa.record_batch(
                        [columns.get(name, nulls) for name in schema.names],
                        schema=schema,
                    )

    texts = select_with_doc_key(docs, text_or_empty().alias("text"))
    counts = texts.mapInArrow(
        count_shingles, ", ".join(f"{name} bigint" for name in schema.names)
    )
    counts, metrics = materialize_with_metrics(
        counts, shingles=coalesce_zero(F.sum("size"))
    )
    frequencies = counts.where("shingle IS NOT NULL").groupBy("shingle")
    frequencies = frequencies.agg(
        F.sum("sightings").alias("sightings"), F.min("node").alias("node")
    )
    common = frequencies.where(F.col("sightings") >= _COMMON_SIGHTINGS).orderBy(
        F.desc("sightings"), "shingle"
    )
    common = common.limit(_MAX_COMMON_SHINGLES).toArrow()
    hashes = common["shingle"].to_numpy().view(np.uint64)
    rank_freqs = _MAX_DOC_FREQUENCY + np.minimum(
        common["sightings"].to_numpy(), _MAX_DOC_FREQUENCY
    )
    ranks = rank_freqs << _ADDRESS_BITS | _low_bits(
        common["node"].to_numpy(), _ADDRESS_BITS
    )
    order = np.argsort(hashes)
    members = counts.where("shingle IS NULL").select(*DOC_KEY, "size", "node")
    return CorpusStats(members, metrics["shingles"], hashes[order], ranks[order])


def assign_blocks(
    docs: DataFrame, stats: CorpusStats, similarity: Similarity
) -> DataFrame:
    """Return block assignments as ``(node, block, size, reach)`` rows.

    ``reach`` is the maximum size of a matching set for which this is the first shared block.
    """
    num_shards = max(
        stats.shingles // _SHINGLES_PER_SHARD,
        settings.get_shuffle_partitions(docs.sparkSession),
    )
    common = stats.common
    common_ranks = stats.common_ranks

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_nodes = set()
        for batch in batches:
            for rows in arrays.text_slices(batch["text"], SLICE_BYTES):
                yield _build_postings(
                    _filter_unseen_sets(
                        seen_nodes, similarity.sets(batch["text"][rows])
                    ),
                    similarity,
                    common,
                    num_shards,
                )

    def rank_postings(postings: pa.Table) -> pa.Table:
        return _rank_shared_postings(postings, common_ranks, num_shards)

    def select_blocks(sets: pa.Table, ranked: pa.Table) -> pa.Table:
        return _prefix_blocks(sets, ranked, similarity)

    postings = docs.select(text_or_empty().alias("text")).mapInArrow(
        emit_postings, "shard bigint, postings array<bigint>"
    )
    ranked = postings.groupBy("shard").applyInArrow(
        rank_postings, "shard bigint, postings array<bigint>, ranks array<bigint>"
    )
    sets = stats.members.where("node IS NOT NULL").select("node", "size").distinct()
    sets = sets.withColumn(
        "shard", F.col("node").bitwiseAND((1 << _NODE_BITS) - 1) % num_shards
    )
    cogrouped = sets.groupBy("shard").cogroup(ranked.groupBy("shard"))
    assignments = materialize(
        cogrouped.applyInArrow(
            select_blocks, "node bigint, block bigint, size bigint, reach bigint"
        )
    )

    # Length filter: both sets in a pair need a reach of at least the smaller set's size.
    min_size = F.min(F.when(F.col("reach") >= F.col("size"), F.col("size"))).alias(
        "smallest"
    )
    blocks = (
        assignments.groupBy("block")
        .agg(min_size, F.count("*").alias("sets"))
        .where("sets > 1 AND smallest > 0")
    )
    candidates = Lookup.computed(blocks.drop("sets"), ["block"]).join(
        assignments, "inner"
    )
    return candidates.where("reach >= smallest").drop("smallest")


def _find_frequent_shingles(sets: ShingleSets) -> dict[str, np.ndarray]:
    """Return the frequent shingles in ``sets``, each with its document frequency and minimum node id."""
    sorted_shingles = np.sort(sets.shingles)
    runs = arrays.run_bounds(sorted_shingles)
    frequent = sorted_shingles[runs[:-1][np.diff(runs) >= _SIGHTINGS_IN_A_SLICE]]
    match_idx, frequent_idx = arrays.find_hashes(sets.shingles, frequent)
    min_nodes = np.full(len(frequent), np.iinfo(np.int64).max)
    np.minimum.at(
        min_nodes,
        frequent_idx,
        sets.nodes[np.searchsorted(sets.bounds, match_idx, "right") - 1],
    )
    return {
        "shingle": frequent.view(np.int64),
        "sightings": np.bincount(frequent_idx),
        "node": min_nodes,
    }


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & (1 << bits) - 1


def _size_class_addresses(
    nodes: np.ndarray, sizes: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Pack size class and truncated node id into an address. Similar sets fall in the same or adjacent classes."""
    size_classes = (
        np.log(sizes) / np.log(max(1.001 / similarity.threshold, 1.1))
    ).astype(np.int64)
    return size_classes << _NODE_BITS | _low_bits(nodes, _NODE_BITS)


def _filter_unseen_sets(seen_nodes: set[int], sets: ShingleSets) -> ShingleSets:
    """Drop empty and previously seen sets, updating ``seen_nodes`` in place."""
    is_new = sets.sizes > 0
    for row, node in enumerate(sets.nodes.tolist()):
        is_new[row] &= node not in seen_nodes
        seen_nodes.add(node)
    return ShingleSets(
        sets.shingles[np.repeat(is_new, sets.sizes)],
        arrays.lengths_to_bounds(sets.sizes[is_new]),
    )


def _pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per destination shard, collecting each column's values into a list."""
    order = arrays.stable_argsort(shard_ids)
    bounds = arrays.run_bounds(shard_ids[order])
    packed = {
        name: arrays.to_list_array(values[order], bounds)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[order[bounds[:-1]]], **packed})


def _build_postings(
    sets: ShingleSets, similarity: Similarity, common: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build postings, range-partitioned into shards by shingle hash.

    Common shingles are spread over ``num_shards`` additional shards and labelled by their index in ``common``.
    """
    rows = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    buckets = (sets.shingles // (2**64 // (num_shards << _LABEL_BITS) + 1)).view(
        np.int64
    )
    match_idx, common_idx = arrays.find_hashes(sets.shingles, common)
    buckets[match_idx] = (
        num_shards + (sets.nodes[rows[match_idx]] ^ common_idx) % num_shards
        << _LABEL_BITS
        | common_idx
    )
    runs = arrays.run_bounds(rows, buckets)
    buckets = buckets[runs[:-1]]
    addresses = _size_class_addresses(sets.nodes, sets.sizes, similarity)[
        rows[runs[:-1]]
    ]
    postings = (
        _low_bits(buckets, _LABEL_BITS) << _ADDRESS_BITS | addresses
    ) << _REPEAT_BITS | np.diff(runs) - 1
    return _pack_by_shard(buckets >> _LABEL_BITS, postings=postings)


def _rank_shared_postings(
    shard_table: pa.Table, common_ranks: np.ndarray, num_shards: int
) -> pa.Table:
    """Return the postings and ranks of a shard's shared shingles, with the label bits removed."""
    postings = np.sort(arrays.flatten_lists(shard_table["postings"])[0])
    postings = postings[arrays.run_bounds(postings)[:-1]]
    if shard_table["shard"][0].as_py() >= num_shards:
        ranks = common_ranks[postings >> _ADDRESS_BITS + _REPEAT_BITS]
    else:
        # Count document frequency per label within each run of adjacent size classes.
        is_boundary = np.diff(postings >> _NODE_BITS + _REPEAT_BITS) > 1
        starts = np.flatnonzero(np.append(True, is_boundary))
        doc_freqs = np.diff(starts, append=len(postings))
        addresses = _low_bits(postings >> _REPEAT_BITS, _ADDRESS_BITS)
        ranks = (
            np.minimum(doc_freqs, _MAX_DOC_FREQUENCY) << _ADDRESS_BITS
            | addresses[starts]
        )
        postings = postings[np.repeat(doc_freqs > 1, doc_freqs)]
        ranks = np.repeat(ranks, doc_freqs * (doc_freqs > 1))
    node_shards = _low_bits(postings >> _REPEAT_BITS, _NODE_BITS) % num_shards
    return pa.table(
        _pack_by_shard(
            node_shards,
            postings=_low_bits(postings, _ADDRESS_BITS + _REPEAT_BITS),
            ranks=ranks,
        )
    )


def _prefix_blocks(
    sets: pa.Table, ranked: pa.Table, similarity: Similarity
) -> pa.Table:
    """Assign each set to the blocks of the shared shingles whose remaining suffix is long enough for a match."""
    nodes = sets["node"].to_numpy()
    sizes = sets["size"].to_numpy()
    (postings, _), (ranks, _) = arrays.flatten_lists(
        ranked["postings"]
    ), arrays.flatten_lists(ranked["ranks"])
    order = np.lexsort((ranks, postings >> _REPEAT_BITS))
    postings, ranks = postings[order], ranks[order]
    addresses = _size_class_addresses(nodes, sizes, similarity)
    start, end = (
        np.searchsorted(postings >> _REPEAT_BITS, addresses, side)
        for side in ("left", "right")
    )
    rows = np.repeat(np.arange(len(nodes)), end - start)
    posting_idx = arrays.concat_ranges(start, end - start)
    offsets = arrays.lengths_to_bounds(_low_bits(postings, _REPEAT_BITS) + 1)
    max_overlap = np.minimum(offsets[end[rows]] - offsets[posting_idx], sizes[rows])
    blocks = _low_bits(ranks[posting_idx], _ADDRESS_BITS)

    # Sets with colliding addresses are counted as one, so assign them to a block keyed by that address.
    _, inverse, counts = np.unique(addresses, return_inverse=True, return_counts=True)
    colliding = np.flatnonzero(counts[inverse] > 1)
    rows = np.append(colliding, rows)
    max_overlap = np.append(sizes[colliding], max_overlap)
    blocks = np.append(addresses[colliding], blocks)

    reach = similarity.largest_partner(max_overlap, sizes[rows])
    valid = np.flatnonzero(reach >= max_overlap)
    valid = valid[
        np.unique(rows[valid] << _ADDRESS_BITS | blocks[valid], return_index=True)[1]
    ]
    return pa.table(
        {
            "node": nodes[rows[valid]],
            "block": blocks[valid],
            "size": sizes[rows[valid]],
            "reach": reach[valid],
        }
    )
