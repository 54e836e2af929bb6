"""Test the cleaning rules against hand-computed results. All names and addresses are synthetic."""

from datetime import datetime

import pytest

from ordermill.plans.silver import audit
from ordermill.plans.silver.cleaning import RawExport, clean_orders
from ordermill.plans.silver.jobs import CleaningMetrics, MergedOrders, write_cleaned
from ordermill.schema import TABLE_TYPES
from ordermill.sources.order_files import read_orders
from tests.helpers import assert_same_rows, list_parquet_files, make_df, order, update

MONDAY, TUESDAY, FRIDAY = (datetime(2025, 3, day) for day in (3, 4, 7))

RAW = [
    order(1, customer_email="ana at shop.example"),
    order(1, customer_name="  Ana Lima\t "),
    order(2, unit_price=None, customer_email=" JOÃO+z@@Shop.example"),
    order(3, unit_price=40.0, quantity=-1),
    order(3, unit_price=1000.0),
    order(4, product_id=None, unit_price=None, order_date=FRIDAY, shipping_date=MONDAY),
    order(5, product_id=None, unit_price=8.0, order_date=None),
    order(6, product_id=9, unit_price=None, customer_email="rui at shop.example"),
    order(None, product_id=9, unit_price=None, review=""),
    order(None, product_id=9, unit_price=None, review=""),
]
CLEANED_ORDERS = [
    order(1, customer_name="Ana Lima\t"),
    order(2, unit_price=25.0, customer_email="jooz@shop.example"),
    order(4, product_id=None, unit_price=8.0, order_date=MONDAY, shipping_date=FRIDAY),
    order(None, product_id=9, unit_price=None, review=None),
]


def test_write_cleaned_applies_all_rules_and_returns_metrics(
    spark, either_strategy, tmp_path
):
    metrics = write_cleaned(make_df(spark, RAW), str(tmp_path))
    assert metrics == CleaningMetrics(
        rows_in=10, rows_dedup=7, null_prices_left=2, rows_out=4
    )
    assert_same_rows(read_orders(spark, str(tmp_path)), make_df(spark, CLEANED_ORDERS))


def test_cleaning_is_independent_of_input_order_and_duplicates(spark):
    assert_same_rows(
        clean_orders(make_df(spark, RAW[::-1] * 2).coalesce(1)),
        make_df(spark, CLEANED_ORDERS),
    )


def test_cleaning_is_idempotent(spark):
    assert_same_rows(
        clean_orders(make_df(spark, CLEANED_ORDERS)), make_df(spark, CLEANED_ORDERS)
    )


def test_audit_reports_reason_for_every_rejected_row(spark):
    expected = [(1, "duplicate"), (3, "duplicate"), (None, "duplicate")]
    expected += [(3, "quantity"), (5, "order_date"), (6, "email")]
    assert_same_rows(
        audit.rejected_orders(make_df(spark, RAW)).select("order_id", "reason"),
        expected,
    )


def test_merge_handles_late_and_replayed_updates(spark, tmp_path):
    def merge_updates(*updates: dict) -> None:
        table.merge_batch(make_df(spark, updates, TABLE_TYPES["order_updates"]))

    other_bucket_order = order(1_000_000, unit_price=30.0)
    table = MergedOrders(spark, str(tmp_path))
    table.start_from(
        make_df(spark, [order(1), order(2, product_id=4), other_bucket_order])
    )
    initial_files = list_parquet_files(tmp_path / "orders")
    newer_update = update(11, 1, TUESDAY, unit_price=None, review=None)
    merge_updates(
        newer_update, update(12, 3, MONDAY), update(13, 2, FRIDAY, quantity=0)
    )
    merge_updates(newer_update, update(20, 1, MONDAY, quantity=9))

    expected = [
        order(1, unit_price=20.0, review=None),
        order(2, product_id=4),
        order(3),
        other_bucket_order,
    ]
    assert_same_rows(table.read(), make_df(spark, expected))
    assert len(initial_files & list_parquet_files(tmp_path / "orders")) == 1


def test_merge_into_uninitialized_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        MergedOrders(spark, str(tmp_path)).merge_batch(
            make_df(spark, [], TABLE_TYPES["order_updates"])
        )


def test_imputed_price_is_identical_regardless_of_input_order(spark):
    orders = [
        order(order_id, unit_price=price)
        for order_id, price in enumerate([0.1, 0.2, 0.3, None])
    ]
    for rows in (orders, orders[::-1]):
        cleaned_df = RawExport(
            make_df(spark, rows).coalesce(1), is_columnar=False
        ).cleaned()
        assert (
            cleaned_df.where("order_id = 3").first().unit_price == (0.1 + 0.2 + 0.3) / 3
        )
