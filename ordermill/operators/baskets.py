"""Exact frequent pair and itemset mining. The input has one row per ``basket`` and ``item``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import Lookup
from ordermill.operators.running import running
from ordermill.operators.skew import detect_hot_keys
from ordermill.sources.scratch import materialize

ITEMS_PER_CHUNK = 128
# Maximum number of baskets excluded by id from pair expansion, regardless of the support threshold. The rest are tiled.
MAX_OVERSIZED_BASKETS = 16


def frequent_pairs(
    basket_items: DataFrame, min_support: int, items_per_chunk: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least ``min_support`` baskets.

    ``both`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are the per-item counts.

    Three optimizations limit the cost of large baskets while keeping counts exact. Infrequent items
    are pruned first. The largest baskets, fewer than ``min_support`` of them, are never expanded into
    pairs: they cannot make a pair frequent on their own, so they only add to the counts of pairs found
    elsewhere. The remaining baskets are split into bounded-size tiles that are distributed across tasks.
    """
    basket_sizes = basket_items.groupBy("basket").count()
    oversized_ids = [
        row.basket
        for row in basket_sizes.orderBy(F.desc("count"), "basket").take(
            min(min_support - 1, MAX_OVERSIZED_BASKETS)
        )
    ]
    is_oversized = F.col("basket").isin(oversized_ids)
    item_support = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.collect_list(F.when(is_oversized, F.col("basket"))).alias("giants"),
    )
    frequent_items = Lookup.computed(
        item_support.where(F.col("baskets") >= min_support), ["item"]
    )

    pairs = (
        _build_pair_tiles(
            frequent_items.join(basket_items.where(~is_oversized), "semi"),
            items_per_chunk,
        )
        .select(F.explode("lower").alias("item_a"), "upper")
        .select("item_a", F.explode("upper").alias("item_b"))
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .count()
    )
    for side in ("a", "b"):
        enriched = frequent_items.join(
            pairs.withColumnRenamed(f"item_{side}", "item"), "inner"
        )
        pairs = enriched.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("item", "baskets", "giants")}
        )
    pair_support = F.col("count") + F.size(F.array_intersect("giants_a", "giants_b"))
    pair_counts = pairs.select(
        "item_a", "item_b", pair_support.alias("both"), "baskets_a", "baskets_b"
    )
    return pair_counts.where(F.col("both") >= min_support)


def _chunk_baskets(basket_items: DataFrame, items_per_chunk: int) -> DataFrame:
    """Split each multi-item basket into bounded ``items`` arrays, indexed by ``chunk`` in ascending item order."""
    numbered = running(
        basket_items,
        ["basket"],
        ["item"],
        detect_hot_keys(basket_items, ["basket"]),
        sums={"number": F.lit(1)},
        totals={"size": F.lit(1)},
    )
    chunk_index = F.expr(f"(number - 1) div {items_per_chunk}").alias("chunk")
    return (
        numbered.where("size > 1")
        .groupBy("basket", "size", chunk_index)
        .agg(F.collect_list("item").alias("items"))
    )


def _build_pair_tiles(basket_items: DataFrame, items_per_chunk: int) -> DataFrame:
    """Build tiles (pairs of ``lower`` and ``upper`` item arrays) that cover each basket's ascending pairs once."""
    chunks = materialize(_chunk_baskets(basket_items, items_per_chunk))
    lower = chunks.where(F.col("size") > items_per_chunk).selectExpr(
        "basket", "chunk", "items AS lower"
    )
    upper = chunks.where("chunk > 0").selectExpr(
        "basket", "explode(sequence(0, chunk - 1)) AS chunk", "items AS upper"
    )
    tiles = [
        chunks.selectExpr("items AS lower", "items AS upper"),
        lower.join(upper, ["basket", "chunk"]),
    ]
    # Tiles are small but expensive to expand, so repartition round-robin rather than by data size.
    return (
        union_all(tiles)
        .select("lower", "upper")
        .repartition(settings.get_shuffle_partitions(basket_items.sparkSession))
    )


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, items_per_chunk: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return all sorted itemsets of two or more ``items`` that occur in at least ``min_support`` ``baskets``.

    Starting from the frequent pairs, each iteration extends itemsets by one item, using Apriori candidate
    generation (Agrawal and Srikant, 1994). Each iteration materializes which baskets contain which candidates
    to avoid recomputation. Itemsets are joined to basket chunks so that large baskets are spread across tasks.
    """
    pairs = frequent_pairs(basket_items, min_support, items_per_chunk)
    itemsets_by_level = [
        materialize(
            pairs.selectExpr("array(item_a, item_b) AS items", "both AS baskets")
        )
    ]
    candidates = _generate_candidates(itemsets_by_level[0], itemsets_by_level[0])
    if not candidates.size_bytes:
        return itemsets_by_level[0]

    candidate_items = Lookup.computed(
        candidates.table.select(F.explode("items").alias("item")).distinct(), ["item"]
    )
    chunks = _chunk_baskets(
        candidate_items.join(basket_items, "semi"), items_per_chunk
    ).selectExpr("basket", "items AS chunk")
    chunks = Lookup.computed(chunks, ["basket"])
    singletons = chunks.table.selectExpr("basket", "explode(chunk) AS item").selectExpr(
        "basket", "array(item) AS items"
    )
    basket_itemsets = _extend_itemsets(
        singletons,
        chunks,
        Lookup.stored(itemsets_by_level[0].select("items"), ["items"]),
    )
    while True:
        basket_itemsets = _extend_itemsets(basket_itemsets, chunks, candidates)
        support_counts = basket_itemsets.groupBy("items").agg(
            F.count("*").alias("baskets")
        )
        frequent = Lookup.computed(
            support_counts.where(F.col("baskets") >= min_support), ["items"]
        )
        itemsets_by_level.append(frequent.table)
        candidates = _generate_candidates(frequent.table, itemsets_by_level[0])
        if not candidates.size_bytes:
            return union_all(itemsets_by_level)
        basket_itemsets = frequent.join(basket_itemsets, "semi")


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> Lookup:
    """Generate (k+1)-itemsets whose k-item prefix, k-item suffix and (first, last) pair are all frequent."""
    prefixes = itemsets.selectExpr(
        "items[0] AS first", "slice(items, 2, size(items)) AS middle"
    )
    suffixes = itemsets.selectExpr(
        "slice(items, 1, size(items) - 1) AS middle", "element_at(items, -1) AS last"
    )
    joined = (
        prefixes.join(suffixes, "middle")
        .withColumn("items", F.array("first", "last"))
        .join(pairs, "items", "semi")
    )
    return Lookup.computed(
        joined.selectExpr("concat(array(first), middle, array(last)) AS items"),
        ["items"],
    )


def _extend_itemsets(
    basket_itemsets: DataFrame, chunks: Lookup, candidates: Lookup
) -> DataFrame:
    """Extend each itemset with one greater item from its basket, keeping only results in ``candidates``."""
    joined = chunks.join(
        basket_itemsets.repartition(
            settings.get_shuffle_partitions(basket_itemsets.sparkSession)
        ),
        "inner",
    )
    extensions = joined.selectExpr("basket", "items", "explode(chunk) AS item").where(
        "item > element_at(items, -1)"
    )
    return materialize(
        candidates.join(
            extensions.selectExpr("basket", "array_append(items, item) AS items"),
            "semi",
        )
    )
