"""Test the scans and shuffles in the core jobs' physical plans, which determine their cost at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from ordermill import settings
from ordermill.plans.bronze.assembly import assemble_orders
from ordermill.plans.bronze.queries import ASSEMBLY_TABLES
from ordermill.plans.gold import star
from ordermill.plans.gold.jobs import publish_star
from ordermill.plans.medallion.jobs import run_all_layers
from ordermill.plans.medallion.queries import orders_erase_expired_customers
from ordermill.plans.quality.suite import order_report
from ordermill.plans.silver import cleaning
from ordermill.plans.silver.jobs import MergedOrders, clean_bronze
from ordermill.schema import TABLE_TYPES
from ordermill.sources.order_files import write_orders
from ordermill.sources.tables import load_table
from ordermill.streaming.feed import FeedCleaner
from tests.helpers import (
    assert_same_rows,
    configured,
    list_parquet_files,
    make_df,
    order,
    get_physical_plan,
    update,
    write_tables,
)


@pytest.fixture
def table(spark, data_root):
    return lambda name: load_table(spark, str(data_root / "sf0.001"), name)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written after this fixture is set up."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def count_scans_and_shuffles(df) -> tuple[int, int]:
    plan = get_physical_plan(df)
    return plan.count("FileScan"), len(re.findall(r"\bExchange ", plan))


def test_facts_need_no_shuffle_and_dimensions_share_one_shuffle(table):
    assert count_scans_and_shuffles(star.build_facts(table("silver_orders"))) == (1, 0)
    assert count_scans_and_shuffles(star.find_members(table("silver_orders"))) == (1, 1)


def test_dimension_scan_prunes_unused_columns(table):
    assert "ReadSchema: struct<status:string>" in get_physical_plan(
        star.DIM_ORDER_STATUS.build(table("silver_orders"))
    )


def test_quality_checks_share_one_scan(table):
    assert count_scans_and_shuffles(order_report(table("raw_orders"))) == (1, 2)


def test_assembly_avoids_shuffle_when_accounts_table_is_small(table):
    assert count_scans_and_shuffles(assemble_orders(*map(table, ASSEMBLY_TABLES))) == (
        3,
        0,
    )


def test_cleaning_deduplicates_map_side_before_single_shuffle(table):
    cleaned_df = cleaning.clean_orders(table("raw_orders"))
    assert count_scans_and_shuffles(cleaned_df) == (2, 1)
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*partial_min",
        get_physical_plan(cleaned_df),
    )


def test_cleaning_and_publishing_parse_csv_once(spark, table, tmp_path, written_plans):
    write_orders(table("raw_orders"), f"{tmp_path}/bronze")
    clean_bronze(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")
    assert "".join(written_plans).count("FileScan csv") == 1
    assert "".join(written_plans).count("Exchange hashpartitioning(order_id") == 1
    publish_star(spark, f"{tmp_path}/silver", f"{tmp_path}/gold")
    assert "".join(written_plans).count("FileScan csv") == 2


def test_pipeline_parses_bronze_once_and_counts_ids_once_per_layer(
    spark, tmp_path, written_plans
):
    run_all_layers(make_df(spark, [order(1), order(1), order(2)]), str(tmp_path))
    plans = "".join(written_plans)
    assert plans.count("FileScan csv") == 1
    assert plans.count("functions=[partial_count(1)]") == 2


def test_expired_customers_are_computed_once_for_erasure_and_report(
    spark, tmp_path, written_plans, either_strategy
):
    # Synthetic customers: -1 is long inactive, 2 has no dated order, and 3 is active only in silver.
    expired = {"customer_id": -1, "order_date": datetime(2020, 1, 1)}
    raw = [
        order(1, **expired),
        order(1, **expired),
        order(None, customer_id=2, order_date=None, customer_email=""),
    ]
    raw += [
        order(3, **expired | {"customer_id": 3}),
        order(4, **expired | {"customer_id": None}, customer_email=""),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=raw,
        silver_orders=[order(5, customer_id=3), order(6, **expired)],
    )
    result = orders_erase_expired_customers(spark, data_dir)

    erased = ("erased@erased.invalid", True)
    retained = ("ana@shop.example", False)
    expected = [
        ("raw_orders", *row)
        for row in [(-1, *erased)] * 2
        + [(2, *erased), (3, *retained), (None, None, False)]
    ]
    expected += [
        (name, *row)
        for name in ("silver_orders", "dim_customer")
        for row in [(-1, *erased), (3, *retained)]
    ]
    assert_same_rows(
        result.select("table_name", "customer_id", "customer_email", "erased"), expected
    )
    assert "".join(written_plans).count("partial_max") == 1


def test_merge_shuffles_and_writes_existing_orders_once(
    spark, table, tmp_path, written_plans
):
    merged_orders = MergedOrders(spark, str(tmp_path))
    merged_orders.start_from(table("silver_orders"))
    written_plans.clear()
    merged_orders.merge_batch(table("order_updates"))
    with configured(spark, {settings.HOT_KEY_ROWS.key: "1"}):
        merged_orders.merge_batch(table("order_updates"))
    small_batch_plan, large_batch_plan = (
        plan for plan in written_plans if "Union" in plan
    )
    assert re.findall(r"\bExchange \w+\(([a-z_]+)", small_batch_plan) == ["bucket"]
    assert re.findall(r"\bExchange \w+\(([a-z_]+)", large_batch_plan) == [
        "bucket",
        "order_id",
    ]
    assert re.search(
        r"(?s)FileScan.*Exchange hashpartitioning\(order_id.*partial_max",
        large_batch_plan,
    )
    assert not list_parquet_files(tmp_path / "orders" / "_loads")


def test_feed_cleaner_avoids_python_udfs_and_deduplicates_map_side(
    spark, tmp_path, written_plans
):
    job = FeedCleaner(spark, str(tmp_path), make_df(spark, [order(1)]))
    skewed_updates = [
        update(update_id, 1, datetime(2025, 3, 3)) for update_id in [7] * 5000 + [8]
    ]
    skewed_updates += [update(9, None, datetime(2025, 3, 3))] * 2
    batch_df = job.transform(
        make_df(spark, skewed_updates, TABLE_TYPES["order_updates"])
    )
    written_plans.clear()
    for batch_id in (0, 1):
        job.store(batch_df, batch_id)
    assert sorted(row.update_id for row in job.result().collect()) == [7, 8]
    for plan in written_plans:
        assert re.search(
            r"Exchange hashpartitioning\(update_id.*\n.*partial_first", plan
        )
        assert not re.search("Python|Arrow|Pandas", plan)
