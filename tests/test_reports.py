"""Boundary tests for report queries, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from ordermill.plans.gold import queries as gold
from ordermill.plans.marts import queries as marts
from ordermill.plans.quality import queries as quality
from ordermill.plans.silver import queries as silver
from tests.helpers import assert_same_rows, order, update, write_tables

SATURDAY = datetime(2025, 3, 1, 10)
MARCH = date(2025, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path / query.__name__, **tables)
    )


def offset_timestamp(**duration: float) -> datetime:
    return SATURDAY + timedelta(**duration)


def test_growth_is_null_when_comparison_month_is_missing(run):
    prices = {
        (2024, 3): 5.0,
        (2024, 12): 0.0,
        (2025, 1): 8.0,
        (2025, 3): 20.0,
        (2025, 4): 30.0,
    }
    orders = [
        order(i, order_date=datetime(*month, 9), unit_price=prices[month])
        for i, month in enumerate(prices)
    ]
    actual = run(
        marts.category_monthly_growth,
        silver_orders=[*orders, order(9, category=None, unit_price=60.0)],
    )
    expected = [
        ("Casa", date(2024, 3, 1), 1, 5.0, None, None, 1.0),
        ("Casa", date(2024, 12, 1), 1, 0.0, None, None, None),
        ("Casa", date(2025, 1, 1), 1, 8.0, None, None, 1.0),
        ("Casa", MARCH, 1, 20.0, None, 4.0, 0.25),
        ("Casa", date(2025, 4, 1), 1, 30.0, 1.5, None, 1.0),
        (None, MARCH, 1, 60.0, None, None, 0.75),
    ]
    assert_same_rows(actual, expected)


def test_rolling_window_spans_seven_days_and_ytd_resets(run):
    orders = [
        order(1, order_date=datetime(2024, 12, 31, 23)),
        order(2, order_date=datetime(2025, 1, 7), quantity=2),
    ]
    expected = [
        ("Casa", date(2024, 12, 31), 1, 10.0, 10.0, 10.0),
        ("Casa", date(2025, 1, 7), 1, 20.0, 20.0, 20.0),
    ]
    expected += [("Casa", date(2025, 1, day), 0, 0.0, 10.0, 0.0) for day in range(1, 7)]
    assert_same_rows(run(marts.daily_value_trend, silver_orders=orders), expected)


def test_top_products_break_ties_by_lowest_product_id(run):
    orders = [order(product_id, product_id=product_id) for product_id in range(1, 7)]
    orders += [
        order(7, product_id=6, unit_price=None),
        order(8, product_id=None, quantity=9),
    ]
    expected = [
        (2025, 1, "Casa", 1, 6, 2, 10.0),
        *[(2025, 1, "Casa", i + 1, i, 1, 10.0) for i in range(1, 5)],
    ]
    assert_same_rows(
        run(marts.top_products_per_category, silver_orders=orders), expected
    )


def test_cube_distinguishes_null_status_from_total(run):
    cube = run(
        marts.payment_status_cube,
        silver_orders=[order(1), order(2, status=None, unit_price=None, quantity=3)],
    )
    expected = [
        (6, "Entregue", 1, 1, 1, 10.0),
        (6, None, 1, 3, 1, None),
        (7, None, 2, 4, 1, 10.0),
    ]
    assert_same_rows(
        cube.where("rolled_up >= 6").drop("year", "payment_method"), expected
    )
    assert cube.count() == 12


def test_rollup_attributes_orders_to_latest_customer_location(run):
    orders = [order(1), order(2, customer_city="Lins"), order(3, customer_id=None)]
    expected = [
        ("city", "SP", "Lins", 2, 1, 20.0),
        ("city", None, None, 1, 0, 10.0),
        ("total", None, None, 3, 1, 30.0),
    ]
    expected += [("state", "SP", None, 2, 1, 20.0), ("state", None, None, 1, 0, 10.0)]
    assert_same_rows(run(marts.location_value_rollup, silver_orders=orders), expected)


def test_weekday_matrix_counts_calendar_days_ignoring_time_of_day(run):
    shipping_dates = [
        offset_timestamp(hours=14),
        offset_timestamp(days=8),
        None,
        offset_timestamp(hours=13),
    ]
    orders = [
        order(i, shipping_date=timestamp) for i, timestamp in enumerate(shipping_dates)
    ]
    expected = [
        ("Sunday", 2, 0.5, 4.5),
        (None, 1, 0.25, None),
        ("Saturday", 1, 0.25, 0.0),
    ]
    expected = [("Saturday", weekday, True, *metrics) for weekday, *metrics in expected]
    assert_same_rows(
        run(marts.order_ship_weekday_matrix, silver_orders=orders), expected
    )


def test_shipping_at_exactly_168_hours_is_not_late(run):
    orders = [
        order(i, shipping_date=offset_timestamp(hours=hours))
        for i, hours in enumerate([-0.5, 24, 168, 168.5])
    ]
    orders.append(
        order(9, shipping_date=None, status="Cancelado", review=None, customer_id=None)
    )
    lead_times = run(marts.shipping_lead_times, silver_orders=orders)
    assert_same_rows(lead_times, [("SP", MARCH, 4, 90.0, 24.0, 168.5, 168.5, 1)])
    scorecard = run(marts.supplier_scorecard, silver_orders=orders)
    assert_same_rows(scorecard, [("Oleiro", 2025, 5, 1, 1, 50.0, 0.2, 0.8, 0.25)])


def test_order_is_open_until_ship_date_and_overdue_after_seven_days(run):
    orders = [
        order(1, shipping_date=offset_timestamp(days=9), quantity=3),
        order(2, shipping_date=offset_timestamp(hours=1)),
    ]
    orders.append(
        order(
            3,
            order_date=offset_timestamp(days=9),
            shipping_date=None,
            status="Cancelado",
        )
    )
    expected = [
        ("Oleiro", date(2025, 3, day), 1, 3, int(day == 9)) for day in range(1, 10)
    ]
    expected.append(("Oleiro", date(2025, 3, 10), 0, 0, 0))
    assert_same_rows(run(marts.unshipped_backlog_daily, silver_orders=orders), expected)


@pytest.mark.parametrize(
    ("query", "attribute"),
    [
        (gold.gold_dim_customer_history, "customer_city"),
        (gold.gold_dim_product_history, "supplier"),
    ],
)
def test_scd2_keeps_zero_duration_versions_and_adds_version_on_revert(
    run, query, attribute
):
    changes = [(0, "A"), (1, "A"), (2, None), (2, "A")]
    orders = [
        order(i, order_date=offset_timestamp(days=day), **{attribute: value})
        for i, (day, value) in enumerate(changes)
    ]
    versions = run(query, silver_orders=orders)
    expected = [
        (1, "A", SATURDAY, offset_timestamp(days=2), False, 2),
        (2, None, offset_timestamp(days=2), offset_timestamp(days=2), False, 1),
    ]
    expected.append((3, "A", offset_timestamp(days=2), None, True, 1))
    assert_same_rows(
        versions.select(
            "version", attribute, "valid_from", "valid_to", "is_current", "orders"
        ),
        expected,
    )


def test_as_of_join_includes_exact_timestamp_and_skips_incomplete_locations(run):
    epoch = int((SATURDAY - datetime(1970, 1, 1)).total_seconds())
    orders = [
        {"order_id": i, "customer_id": 7, "order_epoch": epoch + offset}
        for i, offset in enumerate([-1, 0, 99])
    ]
    history = [
        order(1),
        order(2, order_date=offset_timestamp(seconds=5), customer_city=None),
    ]
    expected = [
        (0, 7, None, None, None),
        (1, 7, "Santos", "SP", SATURDAY),
        (2, 7, "Santos", "SP", SATURDAY),
    ]
    assert_same_rows(
        run(gold.orders_location_as_of, source_orders=orders, silver_orders=history),
        expected,
    )


def test_profile_counts_code_points_and_treats_empty_string_as_non_null(run):
    raw = [order(1, review=text, supplier=None) for text in ("", "é😀 ", "é😀 ", None)]
    profile = run(quality.quality_column_profile, raw_orders=raw)
    actual = profile.where(
        "table_name = 'raw_orders' AND column_name IN ('order_id', 'review', 'supplier')"
    )
    expected = [
        ("order_id", 4, 0, 1, 4, None, None),
        ("supplier", 4, 4, 0, 0, None, None),
    ]
    expected.append(("review", 4, 1, 2, 2, 0, 3))
    assert_same_rows(actual.drop("table_name"), expected)


def test_drift_is_smoothed_over_values_from_both_distributions(run):
    drift = run(
        quality.quality_distribution_drift,
        raw_orders=[order(1, status=None)],
        silver_orders=[order(2)],
    )
    expected = [
        (MARCH, name, 1, 0, 0.0)
        for name in ("payment_method", "customer_state", "category")
    ]
    assert_same_rows(drift, [*expected, (MARCH, "status", 1, 1, math.log(3))])


def test_suggests_corrections_only_for_case_space_and_unicode_form_differences(run):
    raw = [
        order(1, status=text)
        for text in (" EM TRÂNSITO", "\tEntregue", "\tEntregue", "", "Entregue")
    ]
    expected = [
        ("status", " EM TRÂNSITO", 1, "Em trânsito"),
        ("status", "\tEntregue", 2, None),
    ]
    assert_same_rows(run(quality.quality_unexpected_values, raw_orders=raw), expected)


def test_catalog_comparison_is_null_safe(run):
    catalog = [{"product_id": 3, "product_name": "Vaso", "category": "Casa"}]
    raw = [
        order(1),
        order(2, supplier=None, category=None, order_date=None),
        order(3, product_id=4, category="?"),
    ]
    expected = [
        (3, "supplier", "Oleiro", None, 1, SATURDAY),
        (3, "category", None, "Casa", 1, None),
    ]
    assert_same_rows(
        run(
            quality.quality_catalog_mismatches, raw_orders=raw, product_catalog=catalog
        ),
        expected,
    )


def test_price_at_exactly_triple_or_one_third_of_median_is_not_an_outlier(run):
    orders = [
        order(i, unit_price=price)
        for i, price in enumerate([3.0, 4.0, 10.0, 14.0, 36.0, 48.0])
    ]
    orders += [
        order(10 + i, product_id=4, unit_price=price)
        for i, price in enumerate([0.0, 0.0, 9.0])
    ]
    expected = [(0, 3, 3.0, 12.0, 0.25), (5, 3, 48.0, 12.0, 4.0)]
    assert_same_rows(
        run(quality.quality_price_outliers, silver_orders=orders), expected
    )


def test_detects_single_id_and_very_large_gaps(run):
    raw = [order(order_id) for order_id in (-1, 0, 0, 2, None, 2**40)]
    assert_same_rows(
        run(quality.quality_order_id_gaps, raw_orders=raw),
        [(1, 1, 1), (3, 2**40 - 1, 2**40 - 3)],
    )


def test_double_submission_window_includes_exactly_600_seconds(run):
    orders = [
        order(i, order_date=offset_timestamp(seconds=offset))
        for i, offset in enumerate([0, 0, 600, 1200.000001])
    ]
    actual = run(
        quality.quality_double_submissions,
        silver_orders=[*orders, order(9, quantity=2)],
    )
    assert_same_rows(actual, [(1, 0, 7, 3, 0.0), (2, 1, 7, 3, 600.0)])


def test_feed_delay_of_24_hours_is_not_late_and_updates_are_deduplicated(run):
    feed = [
        update(i, 1, offset_timestamp(hours=-hours)) | {"received_at": SATURDAY}
        for i, hours in enumerate([1, 24, 24.5])
    ]
    actual = run(quality.quality_feed_delays, order_updates=[*feed, feed[2]])
    assert_same_rows(actual, [(MARCH, 3, 24.0, 24.5, 24.5, 1)])


def test_recovery_prefers_repaired_order_email_over_account_email(run):
    raw = [
        order(1, customer_email="Ana AT shop.example"),
        order(2, customer_email=None),
        order(3),
    ]
    raw += [
        order(4, customer_email=None, quantity=0),
        order(5, customer_email="none", customer_id=8),
    ]
    accounts = [
        {"customer_id": 7, "customer_email": "Lima@shop.example"},
        {"customer_id": 8, "customer_email": "a@b"},
    ]
    expected = [(1, 7, "Ana AT shop.example", "ana@shop.example", "order")]
    expected.append((2, 7, None, "lima@shop.example", "account"))
    assert_same_rows(
        run(
            silver.silver_recoverable_orders, raw_orders=raw, customer_accounts=accounts
        ),
        expected,
    )


def test_fact_references_correct_dimension_version_when_timestamps_tie(run):
    orders = [
        order(1),
        order(2, customer_state="RJ"),
        order(3, customer_state=None),
        order(4, customer_id=None),
    ]
    facts = run(gold.gold_publish_history_star, silver_orders=orders)
    keys = {
        version: sha256(f"7|{version}".encode()).hexdigest() for version in (1, 2, 3)
    }
    expected = [
        (1, keys[1], "SP", None),
        (2, keys[2], "RJ", None),
        (3, keys[3], None, None),
        (4, None, None, None),
    ]
    assert_same_rows(
        facts.select("order_id", "customer_version_sk", "state_then", "state_now"),
        expected,
    )


def test_order_date_change_restates_both_months_and_stale_update_is_ignored(run):
    redated = update(
        2, 1, offset_timestamp(days=2), order_date=datetime(2025, 2, 9), unit_price=0.1
    )
    feed = [
        redated,
        redated,
        update(1, 1, offset_timestamp(days=1))
        | {"received_at": offset_timestamp(days=3)},
        update(3, 2, offset_timestamp(days=4)),
    ]
    restatements = run(
        gold.gold_revenue_restatements, silver_orders=[order(1)], order_updates=feed
    )
    expected = [
        (date(2025, 3, 3), MARCH, 1, 1, 0, 10.0, 0.0),
        (date(2025, 3, 3), date(2025, 2, 1), 1, 0, 1, 0.0, 0.1),
    ]
    assert_same_rows(
        restatements, [*expected, (date(2025, 3, 5), MARCH, 1, 0, 1, 0.0, 10.0)]
    )
