"""Test that random draws are deterministic, independent and match the configured rates."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from ordermill.functions.draws import KeyedRandom
from ordermill.operators.sampling import exact_sample
from ordermill.plans.bronze.trials import DefectRates, assign_products, inject_defects
from tests.helpers import assert_same_rows, make_df, order

_CATALOG_TYPES = {"product_id": "bigint", "weight": "double"}


def assert_count_within_tolerance(count: int, expected: float) -> None:
    assert abs(count - expected) <= 4 * math.sqrt(
        expected
    ), f"{count} is too far from {expected}"


@pytest.mark.parametrize(
    "size, fraction", [(30_000, 0.05), (41, 0.05), (9, 0.05), (7, 1.0)]
)
def test_exact_sample_selects_rows_with_smallest_random_values(spark, size, fraction):
    df = spark.range(-3, size - 3)
    draws = sorted(df.select(KeyedRandom(["id"]).bits("sample"), "id").collect())
    expected = [(row_id,) for _, row_id in draws[: round(size * fraction)]]
    assert_same_rows(exact_sample(df.coalesce(1), "id", fraction), expected)


def test_exact_sample_is_uniform_and_independent_across_seeds(spark):
    df = spark.range(20_000)
    first_ids, second_ids = (
        {row.id for row in exact_sample(df, "id", 0.1, seed).collect()}
        for seed in (1, 2)
    )
    for get_stratum in (lambda row_id: row_id % 4, lambda row_id: row_id // 5000):
        for count in Counter(map(get_stratum, first_ids)).values():
            assert_count_within_tolerance(count, 500)
    assert_count_within_tolerance(len(first_ids & second_ids), 200)


def test_product_assignment_is_weighted_and_independent_of_other_customers(spark):
    catalog_df = make_df(
        spark,
        [(1, 6e300), (2, 3e300), (3, 1e300), (4, 0.0), (5, None), (6, -2.0)],
        _CATALOG_TYPES,
    )
    assignments = assign_products(
        spark.range(8000).toDF("customer_id"), catalog_df
    ).collect()
    counts = Counter((row.product_id, row.test_group) for row in assignments)
    assert (
        sorted(row.customer_id for row in assignments) == list(range(8000))
        and len(counts) == 12
    )
    for (product_id, _), count in counts.items():
        assert_count_within_tolerance(
            count, 2000 * {1: 0.6, 2: 0.3, 3: 0.1}[product_id]
        )
    subset_df = assign_products(spark.range(99, -1, -1).toDF("customer_id"), catalog_df)
    assert_same_rows(subset_df, [row for row in assignments if row.customer_id < 100])


def test_assigns_null_product_when_no_weight_is_positive(spark):
    catalog_df = make_df(spark, [(4, 0.0), (5, None)], _CATALOG_TYPES)
    assignments_df = assign_products(spark.range(2).toDF("customer_id"), catalog_df)
    assert [row.product_id for row in assignments_df.collect()] == [None, None]


def test_inject_defects_matches_rates_and_preserves_other_values(spark):
    size = 20_000
    valid_order = order(0)
    rates = DefectRates()
    rows = (
        inject_defects(make_df(spark, [order(order_id) for order_id in range(size)]))
        .toArrow()
        .to_pylist()
    )
    early_ship_dates = [
        valid_order["order_date"] - timedelta(days=days) for days in range(1, 5)
    ]
    expected_rates = {
        ("review", None): rates.lost_review,
        ("unit_price", None): rates.lost_price,
        ("quantity", -1): rates.negative_quantity,
        ("copy_no", 2): rates.repeated,
        ("customer_email", "ana at shop.example"): rates.spelt_out_email,
        ("customer_name", " Ana Lima "): rates.padded_name,
        **{
            ("shipping_date", ship_date): rates.shipped_early / 4
            for ship_date in early_ship_dates
        },
    }
    changes = Counter(
        change
        for row in rows
        for change in row.items() - order(row["order_id"], copy_no=1).items()
    )
    assert (
        changes.keys() == expected_rates.keys()
        and len(rows) == size + changes["copy_no", 2]
    )
    for change, rate in expected_rates.items():
        assert_count_within_tolerance(changes[change], rate * size)


def test_inject_defects_handles_nulls_and_cancellations_regardless_of_row_order(spark):
    orders = [
        order(order_id, status="Cancelado", customer_name=None)
        for order_id in range(40)
    ]
    rates = DefectRates(*[0.5] * 7)
    rows = inject_defects(make_df(spark, orders), rates).collect()
    assert {(row.customer_name, row.shipping_date, row.review) for row in rows} == {
        (None, None, None)
    }
    assert_same_rows(
        inject_defects(make_df(spark, orders[::-1]).coalesce(1), rates), rows
    )
