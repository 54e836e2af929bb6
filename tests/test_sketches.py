"""Compare sketch estimates with exact results on tables large enough to introduce approximation error."""

from datetime import datetime

import numpy as np
import pytest

from ordermill.operators.bloom import BloomFilter
from ordermill.plans.marts import queries, sketches
from tests.helpers import order, update, write_tables


@pytest.fixture(scope="module")
def orders(spark):
    return spark.range(60_000).selectExpr(
        "CASE WHEN id % 90 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS order_id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 != 0 THEN xxhash64(id % 25000) END AS customer_id",
        "CAST(NULL AS bigint) AS product_id",
        "CASE WHEN id = 1 THEN 'rare' WHEN id % 5 != 0 THEN 'common' END AS category",
        "make_timestamp_ntz(2024, CAST(id DIV 30000 + 1 AS int), 1, 0, 0, 0) AS order_date",
        "CAST(id % 4 + 1 AS int) AS quantity",
        "IF(id % 13 = 0, NULL, exp(pmod(hash(id), 9000) / 1000D) - 2) AS unit_price",
    )


def test_distinct_buyer_estimates_are_within_five_percent_at_every_level(orders):
    buyers_pdf = (
        orders.where("customer_id IS NOT NULL").toPandas().fillna({"category": "none"})
    )
    estimates = sketches.estimate_distinct_buyers(
        sketches.build_buyer_sketches(orders)
    ).collect()
    assert len(estimates) == 5 + 3 + 1
    for row in estimates:
        group = (
            buyers_pdf
            if row.level == "total"
            else buyers_pdf[buyers_pdf.category == (row.category or "none")]
        )
        group = (
            group[group.order_date.dt.month == row.order_month.month]
            if row.level == "month"
            else group
        )
        assert row.orders == len(group)
        assert row.approx_customers == pytest.approx(
            group.customer_id.nunique(), rel=0.05
        )


def test_quantile_rank_error_is_within_half_a_percent(orders):
    priced_pdf = (
        orders.where("unit_price IS NOT NULL").toPandas().fillna({"category": "none"})
    )
    estimates = sketches.amount_quantiles(orders).collect()
    assert len(estimates) == 3 * 5
    for row in estimates:
        amounts = (priced_pdf.quantity * priced_pdf.unit_price)[
            priced_pdf.category == (row.category or "none")
        ]
        assert row.orders == len(amounts)
        assert (
            np.mean(amounts < row.amount) - 0.005
            <= row.percent / 100
            <= np.mean(amounts <= row.amount) + 0.005
        )


def test_heavy_hitters_include_only_frequent_non_null_keys(orders):
    heavy_hitters = sketches.find_heavy_hitters(
        orders, ["order_id", "customer_id", "product_id"]
    ).collect()
    assert {(row.column_name, row.key_value) for row in heavy_hitters} == {
        ("order_id", -1),
        ("customer_id", 7),
    }
    orders_pdf = orders.toPandas()
    for column, value, estimate, total in heavy_hitters:
        assert total == orders_pdf[column].count()
        assert abs(estimate - (orders_pdf[column] == value).sum()) <= 0.005 * total


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, either_strategy, tmp_path
):
    BloomFilter.of(spark.range(-10_000, 10_000, 2), "id").save(str(tmp_path))
    results = (
        BloomFilter.load(spark, str(tmp_path))
        .probe(spark.range(-10_000, 10_000), "id", "maybe")
        .toPandas()
    )
    assert len(results) == 20_000 and results.maybe[results.id % 2 == 0].all()
    assert results.maybe[results.id % 2 == 1].mean() < 0.01


def test_approx_known_orders_has_exact_update_counts_and_no_false_negatives(
    spark, tmp_path
):
    timestamp = datetime(2025, 3, 3)
    ids = range(2**40, 2**40 + 3000)
    feed = [
        update(3 * order_id + step, order_id, timestamp)
        for order_id in ids
        for step in range(order_id % 3 + 1)
    ]
    feed += [*feed[::7], update(0, None, timestamp)]
    data_dir = write_tables(
        tmp_path, silver_orders=list(map(order, [5, *ids[::2]])), order_updates=feed
    )
    actual = queries.approx_known_orders(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (order_id, order_id % 3 + 1) for order_id in ids
    ]
    assert all(row.maybe_stored is True for row in actual if row.order_id in ids[::2])
    assert (
        sum(row.maybe_stored for row in actual if row.order_id in ids[1::2])
        <= 0.02 * 1500 + 5
    )
