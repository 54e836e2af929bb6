"""Tests for restarting the medallion pipeline after a failure. All order and customer data is synthetic."""

from pathlib import Path

import pytest

from ordermill.plans.gold.jobs import read_star, write_star
from ordermill.plans.medallion.jobs import (
    SimulatedOutageError,
    Layout,
    make_failing_writer,
    run_all_layers,
)
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources.order_files import write_orders
from ordermill.sources.tables import load_table
from tests.helpers import assert_same_rows, make_df, order, write_tables

EDGE_CASE_ORDERS = [
    order(1),
    order(1),
    order(None),
    order(None, quantity=2),
    order(0, unit_price=None, category=""),
]
EDGE_CASE_ORDERS += [
    order(2, customer_id=None, customer_name=None, product_id=None),
    dict.fromkeys(ORDER_COLUMNS),
]


def raw_orders(spark, base_dir: Path, orders: list[dict]):
    return load_table(
        spark, write_tables(base_dir / "tables", raw_orders=orders), "raw_orders"
    )


def list_part_files(root: Path, *layers: str) -> set[Path]:
    return {path for layer in layers for path in (root / layer).rglob("part-*")}


@pytest.mark.parametrize(
    ("orders", "tables_written"), [(EDGE_CASE_ORDERS, 3), ([], 0)], ids=["odd", "empty"]
)
def test_retry_rewrites_only_gold_layer(spark, tmp_path, orders, tables_written):
    source = raw_orders(spark, tmp_path, orders)
    root = tmp_path / "lake"
    baseline_root = tmp_path / "uninterrupted"
    write_star(make_df(spark, [order(9, customer_id=9)]), str(root / "gold"))
    with pytest.raises(SimulatedOutageError):
        run_all_layers(
            source,
            str(root),
            write_gold_table=make_failing_writer(tables_written),
            run_id="monday",
        )
    upstream_files = list_part_files(root, "bronze", "silver", "quality")
    partial_gold_files = list_part_files(root, "gold")

    assert run_all_layers(source, str(root), run_id="monday") == run_all_layers(
        source, str(baseline_root)
    )
    assert list_part_files(root, "bronze", "silver", "quality") == upstream_files
    assert not list_part_files(root, "gold") & partial_gold_files
    resumed, expected = (
        read_star(spark, str(lake_root / "gold")) for lake_root in (root, baseline_root)
    )
    for name, expected_df in expected.items():
        assert_same_rows(resumed[name], expected_df)


@pytest.mark.parametrize(
    "since", ["other_id", "no_id", "new_source", "new_silver", "success"]
)
def test_rebuilds_potentially_stale_layers(spark, tmp_path, since):
    source = raw_orders(spark, tmp_path, [order(1)])
    root = tmp_path / "lake"
    with pytest.raises(SimulatedOutageError):
        run_all_layers(
            source, str(root), write_gold_table=make_failing_writer(0), run_id="monday"
        )
    if since == "new_source":
        source = raw_orders(spark, tmp_path, [order(2)])
    elif since == "new_silver":
        write_orders(make_df(spark, [order(3)]), Layout(str(root)).silver, "parquet")
    elif since == "success":
        run_all_layers(source, str(root), run_id="monday")
    previous_files = list_part_files(root, "bronze", "silver", "quality")

    run_all_layers(
        source,
        str(root),
        run_id={"other_id": "tuesday", "no_id": None}.get(since, "monday"),
    )
    assert not list_part_files(root, "bronze", "silver", "quality") & previous_files
    assert_same_rows(
        read_star(spark, str(root / "gold"))["fact_order"].select("order_id"),
        source.select("order_id"),
    )
