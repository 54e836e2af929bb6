"""Test the generic operators against brute-force implementations on skewed data."""

import itertools
import math
import statistics
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.operators import quantiles
from ordermill.operators.baskets import (
    MAX_OVERSIZED_BASKETS,
    frequent_pairs,
    frequent_itemsets,
)
from ordermill.operators.batches import split_by_arrival
from ordermill.operators.components import connected_components, build_star_edges
from ordermill.operators.id_set import IdSet
from ordermill.operators.lookup import Lookup
from ordermill.operators.picking import greatest_per_key, least_per_key
from ordermill.operators.running import running
from ordermill.operators.skew import detect_hot_keys
from ordermill.plans.marts.products import purchase_pagerank
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    configured,
    make_df,
    order,
    get_physical_plan,
)

_TYPES = {"key": "bigint", "place": "bigint", "value": "bigint"}
_BASKET_TYPES = {"basket": "bigint", "item": "bigint"}


def generate_skewed_rows(size: int = 300) -> list[tuple]:
    rng = Random(5)
    keys = [1] * 20 + [None] * 10 + list(range(2, 22))
    return [
        (rng.choice(keys), position, rng.choice([None, None, *range(-3, 9)]))
        for position in range(size)
    ]


def test_detect_hot_keys_flags_only_dominant_keys(spark):
    df = make_df(spark, generate_skewed_rows(), _TYPES)
    assert detect_hot_keys(df, ["key"]) is None
    with configured(spark, LARGE_SCALE_CONFIG):
        assert {
            row.key for row in df.where(detect_hot_keys(df, ["key"])).collect()
        } == {1, None}


def test_running_aggregates_match_brute_force(spark, either_strategy):
    rows, expected = generate_skewed_rows(), []
    for key, position, value in rows:
        key_rows = [row for row in rows if row[0] == key]
        prior = [
            other_value
            for _, other_pos, other_value in key_rows
            if other_pos < position and other_value is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(prior) + (value or 0),
                len(key_rows),
                prior[-1] if prior else None,
            )
        )
    df = make_df(spark, rows, _TYPES)
    result = running(
        df,
        ["key"],
        ["place"],
        detect_hot_keys(df, ["key"]),
        sums={"through": F.coalesce("value", F.lit(0))},
        totals={"size": F.lit(1)},
        previous={"before": F.col("value")},
    )
    assert_same_rows(result, expected)


def test_quantiles_are_exact(spark, either_strategy):
    rows, expected = generate_skewed_rows(), []
    for key in {key for key, _, value in rows if value is not None}:
        values = sorted(
            value for row_key, _, value in rows if row_key == key and value is not None
        )
        p90 = values[math.ceil(len(values) * 90 / 100) - 1]
        expected.append(
            (
                key,
                float(statistics.median(values)),
                p90,
                sum(value > 4 for value in values),
            )
        )
    distribution = quantiles.cumulative_distribution(
        make_df(spark, rows, _TYPES), ["key"], F.col("value")
    )
    result = distribution.groupBy("key").agg(
        quantiles.median(), quantiles.percentile(90), quantiles.count_rows_above(4)
    )
    assert_same_rows(result, expected)


def test_lookup_splits_hot_key_when_input_is_partitioned_by_join_key(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        df = make_df(spark, generate_skewed_rows(), _TYPES).withColumn(
            "notes", F.create_map("place", "value")
        )
        lookup = Lookup.stored(
            make_df(spark, [(1, "one")], {"key": "bigint", "name": "string"}), ["key"]
        )
        joined_df = lookup.join(df.repartition("key"), "inner")
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == sum(
        key == 1 for key, _, _ in generate_skewed_rows()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_lookup_size_includes_binary_columns(spark):
    df = spark.range(10).selectExpr(
        "id", "CAST(repeat('x', 1000) AS binary) AS `raw.bytes`"
    )
    assert Lookup.stored(df, ["id"]).size_bytes > 10_000


@pytest.mark.parametrize("null_is_a_key", [False, True])
def test_lookup_join_matches_standard_join(spark, either_strategy, null_is_a_key):
    rows = generate_skewed_rows()
    names = {1: "one", 2: "two", None: "none", 99: "unused"}
    lookup_df = make_df(spark, names.items(), {"key": "bigint", "name": "string"})
    lookup = Lookup.stored(lookup_df, ["key"], null_is_a_key)
    if not null_is_a_key:
        del names[None]
    assert_same_rows(
        lookup.join(make_df(spark, rows, _TYPES)),
        [(*row, names.get(row[0])) for row in rows],
    )
    assert_same_rows(
        lookup.join(make_df(spark, rows, _TYPES), "anti"),
        [row for row in rows if row[0] not in names],
    )


def test_string_length_counts_toward_broadcast_threshold(spark):
    df = make_df(spark, generate_skewed_rows(), _TYPES)
    with configured(spark, {settings.BROADCAST_BYTES.key: "1000"}):
        for text, is_broadcast in (("short", True), ("long" * 500, False)):
            lookup = Lookup.stored(
                make_df(spark, [(1, text)], {"key": "bigint", "name": "string"}),
                ["key"],
            )
            assert (
                "BroadcastHashJoin" in get_physical_plan(lookup.join(df))
            ) == is_broadcast


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 800, numPartitions=8).selectExpr("id DIV 1000 AS key")
    with configured(spark, LARGE_SCALE_CONFIG):
        joined_df = Lookup.stored(spark.range(3).toDF("key"), ["key"]).join(df)
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 800 and max(partition_sizes.values()) <= 400


def test_high_min_support_keeps_driver_fetch_bounded_and_counts_exact(
    spark, monkeypatch
):
    rows = [
        (basket, item)
        for basket in range(300)
        for item in (1, 2, 3)
        if basket % item == 0
    ]
    basket_items_df = make_df(spark, rows, _BASKET_TYPES)
    take_limits = []
    original_take = type(basket_items_df).take
    monkeypatch.setattr(
        type(basket_items_df),
        "take",
        lambda df, n: take_limits.append(n) or original_take(df, n),
    )
    assert_same_rows(
        frequent_pairs(basket_items_df, 100),
        [(1, 2, 150, 300, 150), (1, 3, 100, 300, 100)],
    )
    assert max(take_limits) <= max(
        MAX_OVERSIZED_BASKETS, 2 * settings.get_shuffle_partitions(spark) + 1
    )


def test_least_and_greatest_per_key_break_ties_on_remaining_columns(spark):
    df = make_df(
        spark, [(1, 5, 9), (1, 5, 2), (1, 5, 2), (None, 2, 1), (None, None, 7)], _TYPES
    )
    assert_same_rows(
        least_per_key(df, ["key"], ["place"]), [(1, 5, 2), (None, None, 7)]
    )
    assert_same_rows(
        greatest_per_key(df, ["key"], ["place"], n=F.count("*")),
        [(1, 5, 9, 3), (None, 2, 1, 2)],
    )


def test_batches_contain_each_row_once_in_arrival_order(spark):
    rows = generate_skewed_rows()
    batches = [
        batch.collect()
        for batch in split_by_arrival(make_df(spark, rows, _TYPES), F.col("value"), 3)
    ]
    assert_same_rows(itertools.chain(*batches), rows)
    arrivals = [
        [row.value for row in batch if row.value is not None] for batch in batches
    ]
    assert all(
        max(earlier) < min(later) for earlier, later in itertools.pairwise(arrivals)
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = Random(1).sample(range(100), 40)
    node_keys = [
        (node, i + offset) for i, node in enumerate(chain) for offset in (0, 1)
    ]
    node_keys += [(node, -1) for node in range(200, 260)] + [
        (300, -2),
        (301, -2),
        (400, -3),
        (401, None),
        (402, None),
    ]
    edges_df = build_star_edges(
        make_df(spark, node_keys, {"node": "bigint", "shared": "bigint"}),
        "node",
        "shared",
    )
    members = {}
    for node, component in connected_components(edges_df).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        sorted(chain),
        list(range(200, 260)),
        [300, 301],
    ]


def test_connected_components_exclude_nodes_with_only_self_loops(spark):
    components_df = connected_components(
        make_df(spark, [(1, 1)], {"a": "bigint", "b": "bigint"})
    )
    assert (components_df.columns, components_df.count()) == (["node", "component"], 0)


def generate_baskets() -> dict[int, list[int]]:
    rng = Random(3)
    sizes = [12, 12, 11, 9, 1, *[rng.randint(1, 5) for _ in range(30)]]
    return {
        basket: sorted(rng.sample(range(12), size)) for basket, size in enumerate(sizes)
    }


def create_basket_items_df(spark, items_by_basket: dict[int, list[int]]):
    return make_df(
        spark,
        [(basket, item) for basket, items in items_by_basket.items() for item in items],
        _BASKET_TYPES,
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_for_chunked_baskets(spark, min_baskets):
    item_counts = Counter(
        item for items in generate_baskets().values() for item in items
    )
    pair_counts = Counter(
        pair
        for items in generate_baskets().values()
        for pair in itertools.combinations(items, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_same_rows(
        frequent_pairs(
            create_basket_items_df(spark, generate_baskets()),
            min_baskets,
            items_per_chunk=4,
        ),
        expected,
    )


def test_frequent_itemsets_of_all_sizes_are_found(spark, either_strategy):
    itemset_counts = Counter()
    for items, size in itertools.product(generate_baskets().values(), range(2, 13)):
        itemset_counts.update(itertools.combinations(items, size))
    expected = [
        (list(items), count) for items, count in itemset_counts.items() if count >= 5
    ]
    assert max(len(items) for items, _ in expected) >= 4
    assert_same_rows(
        frequent_itemsets(
            create_basket_items_df(spark, generate_baskets()), 5, items_per_chunk=4
        ),
        expected,
    )


def test_oversized_basket_is_not_expanded_into_subsets(spark):
    # Every item is frequent, so the large basket alone has a billion pairs of frequent items.
    items_by_basket = {item: [item] for item in range(50_000)} | {
        -1: list(range(50_000)),
        -2: [3, 70, 49_999],
    }
    expected = [([3, 70], 2), ([3, 49_999], 2), ([70, 49_999], 2), ([3, 70, 49_999], 2)]
    assert_same_rows(
        frequent_itemsets(create_basket_items_df(spark, items_by_basket), 2), expected
    )


def test_purchase_pagerank_matches_closed_form_solution(spark):
    # Product 4 is a dangling node, 5 has only a self-loop, and 6 and 7 link only to each other.
    sequences = {
        1: [0, 1, 2, 0, 1, 1, 3],
        2: [2, None, 1, 4],
        3: [5, 5],
        4: [3, 0, 6, 7, 6],
        None: [0, 5],
    }
    purchases = [
        (customer, product)
        for customer, products in sequences.items()
        for product in products
    ]
    orders = [
        order(i, customer_id=customer, product_id=product)
        for i, (customer, product) in enumerate(purchases)
    ]
    weights = np.zeros((8, 8), dtype=int)
    for customer in (1, 2, 3, 4):
        for src, dst in itertools.pairwise(
            product for product in sequences[customer] if product is not None
        ):
            weights[src, dst] += src != dst
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(8, 1 / 8) for row in weights]
    )
    scores = np.linalg.solve(
        np.eye(8) - 0.85 * transition_matrix.T, np.full(8, 0.15 / 8)
    )
    expected = zip(
        range(8),
        weights.sum(axis=0).tolist(),
        weights.sum(axis=1).tolist(),
        scores.tolist(),
    )
    assert_same_rows(purchase_pagerank(make_df(spark, orders)), expected)


def test_id_set_membership_is_exact(spark, either_strategy):
    members = [-(2**63), -65, -64, -1, 0, 31, 63, 63, 64, 2**40, 2**63 - 1]
    probes = [None, *range(-130, 130), *members, 1 - 2**63, 2**40 + 32, 2**63 - 2]
    ids_df, df = (
        make_df(spark, zip(values), {"id": "bigint"})
        for values in ([None, *members], probes)
    )
    assert_same_rows(
        IdSet.of(ids_df, "id").mark(df, "held"),
        [(value, value in members) for value in probes],
    )


@pytest.mark.parametrize("members", [[], [-(2**63), 0, 63, 2**63 - 1]])
def test_id_set_write_read_round_trip(spark, tmp_path, members):
    path = str(tmp_path / "ids")
    probes = [None, -(2**63), 0, 1, 63, 2**63 - 1]
    ids_df, df = (
        make_df(spark, [(value,) for value in values], {"id": "bigint"})
        for values in (members, probes)
    )
    with pytest.raises(FileNotFoundError):
        IdSet.read(spark, path, "id")
    original = IdSet.of(ids_df, "id")
    original.write(path)
    reloaded = IdSet.read(spark, path, "id")
    assert reloaded.blocks.size_bytes == original.blocks.size_bytes
    assert_same_rows(
        reloaded.mark(df, "held"), [(value, value in members) for value in probes]
    )
