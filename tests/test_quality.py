"""Tests for expectations, failure thresholds, the daily quality gate and learned rules, using synthetic data."""

from datetime import date, datetime, timedelta

import pytest

from ordermill.operators import expectations as expect
from ordermill.plans.quality import suggestions, suite
from ordermill.plans.quality.jobs import (
    ValidationResult,
    gate_deliveries,
    report_quality,
)
from ordermill.schema import TABLE_TYPES
from tests.helpers import assert_same_rows, make_df, order, update

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)
_REPORT_COLUMNS = (
    "expectation",
    "column_name",
    "element_count",
    "missing_count",
    "unexpected_count",
    "success",
)


def collect_counts_by_label(report) -> dict[str, tuple]:
    return {
        f"{name}:{column}": tuple(counts)
        for name, column, *counts in report.select(*_REPORT_COLUMNS).collect()
    }


def test_nulls_count_as_missing_and_conditional_checks_filter_rows(spark):
    orders = [
        order(1, customer_name="Ana\u00a0", customer_email="ana@shop.example\n"),
        order(1, customer_name="", status="Cancelado", review=None),
        order(None, status=None, order_date=None),
        order(None, shipping_date=None),
    ]
    counts = collect_counts_by_label(suite.order_report(make_df(spark, orders)))
    assert len(counts) == 19
    assert counts["unique:order_id"] == (4, 2, 2, False)
    assert counts["not_null:customer_name"] == (4, 0, 1, False)
    assert counts["no_padding:customer_name"] == (4, 1, 1, False)
    assert counts["email_format:customer_email"] == (4, 0, 1, False)
    assert counts["in_set:status"] == (4, 1, 0, True)
    assert counts["null_if_cancelled:shipping_date"] == (1, 0, 1, False)
    assert counts["null_if_cancelled:review"] == (1, 0, 0, True)
    assert counts["after_order:shipping_date"] == (3, 0, 1, False)


def test_report_from_precomputed_counts_matches_full_scan(spark):
    orders = [
        order(1, customer_name=" Ana", quantity=0),
        order(1, status="Cancelado"),
        order(2, customer_id=None),
    ]
    orders += [
        order(None, status=None, order_date=None),
        order(None, customer_id=None, customer_email="ana"),
    ]
    checks = [
        *suite.ORDER_SUITE,
        expect.unique("customer_id").where("status = 'Entregue'"),
    ]
    df = make_df(spark, orders)
    tally = expect.Tally.of(df, checks)
    precomputed_report = expect.build_validation_report(df, checks, tally=tally)
    scanned_report = expect.build_validation_report(df, checks)
    assert precomputed_report.dtypes == scanned_report.dtypes
    assert_same_rows(precomputed_report, scanned_report)
    assert_same_rows(tally.rows, df)
    assert_same_rows(tally.repeated[suite.ID_CHECK].table, [(1,), (None,)])


@pytest.mark.parametrize(
    "free_orders, failures", [(1, []), (2, ["at_least:unit_price"])]
)
def test_check_fails_only_when_failure_rate_exceeds_threshold(
    spark, free_orders, failures
):
    orders = make_df(
        spark,
        [order(i, unit_price=0.0 if i < free_orders else 0.01) for i in range(20)],
    )
    assert report_quality(orders, "RAW") == ValidationResult(
        "raw", not failures, 19, len(failures), failures
    )


def test_unknown_layer_raises(spark):
    with pytest.raises(ValueError, match="unknown layer"):
        report_quality(make_df(spark, []), "gold")


def test_suite_round_trips_through_json():
    assert expect.suite_from_json(expect.suite_to_json(suite.ORDER_SUITE)) == list(
        suite.ORDER_SUITE
    )


def test_column_names_and_values_are_not_interpreted_as_sql(spark):
    values = ["it's", "back\\slash", "${spark.master}", "') OR true --"]
    df = make_df(
        spark, [(value,) for value in [*values, "other"]], {"odd name": "string"}
    )
    counts = collect_counts_by_label(
        expect.build_validation_report(df, [expect.in_set("odd name", values)])
    )
    assert counts == {"in_set:odd name": (5, 0, 1, False)}


def test_failure_examples_are_most_frequent_invalid_values(spark):
    states = ["sp", "XX", "sp", "AA", "", "SP"]
    orders = [order(min(i, 3), customer_state=state) for i, state in enumerate(states)]
    orders += [order(None, quantity=-1), order(None)]
    expected = [
        ("in_set", "customer_state", 1, "sp", 2),
        ("in_set", "customer_state", 2, "AA", 1),
        ("unique", "order_id", 1, "3", 3),
        ("not_null", "order_id", 1, None, 2),
        ("at_least", "quantity", 1, "-1", 1),
    ]
    assert_same_rows(
        suite.failure_examples(make_df(spark, orders), per_check=2), expected
    )


def run_gate_and_collect_ids(spark, root, updates: list[dict]) -> list[list[int]]:
    """Run the quality gate and return the sorted update IDs in the accepted and held tables."""
    accepted_path, held_path, verdicts_path = (
        str(root / name) for name in ("accepted", "held", "verdicts")
    )
    gate_deliveries(
        make_df(spark, updates, TABLE_TYPES["order_updates"]),
        accepted_path,
        held_path,
        verdicts_path,
    )
    dfs = [
        spark.read.schema("update_id bigint").parquet(path)
        for path in (accepted_path, held_path)
    ]
    return [sorted(row.update_id for row in df.collect()) for df in dfs]


def test_gate_routes_whole_days_without_duplicates(spark, tmp_path):
    updates = [
        update(1, 1, MONDAY),
        update(1, 1, MONDAY),
        update(2, 2, TUESDAY, unit_price=0.0),
        update(3, 3, TUESDAY),
    ]
    assert run_gate_and_collect_ids(spark, tmp_path, updates) == [[1], [2, 3]]
    rest_of_tuesday = [update(i, i, TUESDAY) for i in range(4, 22)]
    assert run_gate_and_collect_ids(spark, tmp_path, updates + rest_of_tuesday) == [
        list(range(1, 22)),
        [],
    ]
    daily_results = spark.read.parquet(f"{tmp_path}/verdicts").select(
        "received_day", "updates", "released"
    )
    assert_same_rows(
        daily_results, [(date(2025, 3, 3), 1, True), (date(2025, 3, 4), 20, True)]
    )


def test_gate_validates_new_delivery_together_with_stored_updates(spark, tmp_path):
    assert run_gate_and_collect_ids(
        spark, tmp_path, [update(1, 1, MONDAY), update(2, 2, TUESDAY)]
    ) == [[1, 2], []]
    assert run_gate_and_collect_ids(
        spark, tmp_path, [update(3, 3, TUESDAY + timedelta(hours=20))]
    ) == [[1, 2, 3], []]
    assert run_gate_and_collect_ids(spark, tmp_path, [update(2, 2, TUESDAY)]) == [
        [1, 2, 3],
        [],
    ]
    assert run_gate_and_collect_ids(
        spark, tmp_path, [update(4, 4, TUESDAY, unit_price=0.0)]
    ) == [[1], [2, 3, 4]]
    daily_results = spark.read.parquet(f"{tmp_path}/verdicts").select(
        "received_day", "updates", "released"
    )
    assert_same_rows(
        daily_results, [(date(2025, 3, 3), 1, True), (date(2025, 3, 4), 3, False)]
    )


def test_learns_allowed_values_regardless_of_cardinality_or_pattern(
    spark, either_strategy
):
    types = {"shapes": "string", "codes": "string", "free": "string"}
    history = [
        ("a" + "-" * (i % 13), f"C{i % 300:03}", f"note {i:04}") for i in range(3900)
    ]
    rules = suggestions.learn_rules(make_df(spark, history, types), identifiers=[])
    report = suggestions.evaluate_rules(
        rules, make_df(spark, [*history[:300], ("b-", "C300", "note 9999")], types)
    )
    counts = collect_counts_by_label(
        report.where("expectation IN ('in_set', 'matches')")
    )
    one_violation = (301, 0, 1, False)
    no_violations = (301, 0, 0, True)
    assert counts == {
        "in_set:shapes": one_violation,
        "in_set:codes": one_violation,
        "matches:free": no_violations,
    }


def test_learned_rules_pass_on_history_and_detect_new_violations(spark):
    def make_typical_order(order_id: int, **overrides) -> dict:
        order_date = datetime(2025, 1, 1) + timedelta(hours=order_id)
        defaults = {
            "order_date": order_date,
            "shipping_date": order_date + timedelta(days=2),
            "quantity": order_id % 4 + 1,
            "status": "?" if order_id == 7 else ("Entregue", "Cancelado")[order_id % 2],
            "customer_email": f"user{order_id:04}@shop.example",
            "review": None if order_id % 2 else "Bom",
            "supplier": None,
        }
        return order(order_id, **{**defaults, **overrides})

    def get_failed_checks(orders: list[dict]) -> set[str]:
        report = collect_counts_by_label(
            suggestions.evaluate_rules(rules, make_df(spark, orders))
        )
        return {label for label, (*_, success) in report.items() if not success}

    history = [make_typical_order(i) for i in range(400)]
    rules = suggestions.learn_rules(make_df(spark, history), identifiers=["order_id"])
    assert get_failed_checks(history) == set()
    invalid_orders = [
        make_typical_order(1),
        make_typical_order(500, quantity=90),
        make_typical_order(501, category=None),
    ]
    invalid_orders += [make_typical_order(502, shipping_date=datetime(2020, 1, 1))]
    invalid_orders += [make_typical_order(503, customer_email="user0503 shop.example")]
    invalid_orders += [
        make_typical_order(i, status="Devolvido") for i in range(600, 620)
    ]
    assert get_failed_checks(history + invalid_orders) == {
        "unique:order_id",
        "between:quantity",
        "not_null:category",
        "after_order_date:shipping_date",
        "matches:customer_email",
        "in_set:status",
    }
