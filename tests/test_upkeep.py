"""Test the table load, compaction and erasure jobs. All personal data and files are synthetic."""

import gzip
from datetime import date, datetime, timedelta
from random import Random

import pytest

from ordermill.plans.bronze.jobs import load_export
from ordermill.plans.gold.jobs import publish_history_star, read_history_star, read_star
from ordermill.plans.medallion import retention
from ordermill.plans.medallion.jobs import SimulatedOutageError, Layout, run_all_layers
from ordermill.plans.silver.jobs import clean_delivery
from ordermill.plans.silver.queries import silver_compact_files
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources import compaction, files
from ordermill.sources.order_files import read_orders, write_orders
from ordermill.sources.partitioned import PartitionedTable, monthly_orders
from tests.helpers import (
    assert_same_rows,
    configured,
    list_parquet_files,
    make_df,
    order,
    write_tables,
)


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(97, 10_000), (1500, 3)])
def test_multiline_records_stay_intact_across_input_splits(
    spark, tmp_path, split_bytes, batch_rows
):
    rng = Random(split_bytes)
    tokens = ["\n", "\r\n", "\r", '"', ",", "\\", " ", "é😀", "1,2025-03-01"]
    reviews = ["".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in range(40)]
    orders_df = make_df(
        spark,
        [
            order(1, review=text, supplier=text[::-1])
            for text in [*reviews, "long\n" * 400] * 2
        ],
    )
    write_orders(orders_df, f"{tmp_path}/export", as_one_file=True)
    options = {
        "files.maxPartitionBytes": split_bytes,
        "execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with configured(
        spark, {f"spark.sql.{key}": str(value) for key, value in options.items()}
    ):
        actual_df = read_orders(spark, f"{tmp_path}/export")
        assert actual_df.rdd.getNumPartitions() > 10
        assert_same_rows(actual_df, orders_df)


def test_unterminated_quote_fails_load_and_preserves_table(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    bronze_path = str(tmp_path / "bronze")
    export_path.write_bytes(b'order_id,review\r\n1,"two\r\nlines"\r\n2,')
    load_export(spark, str(export_path), bronze_path)
    export_path.write_bytes(b'order_id,review\n3,"cut\noff')
    with pytest.raises(ValueError, match="still open"):
        load_export(spark, str(export_path), bronze_path)
    bronze_df = monthly_orders(spark, bronze_path).read()
    assert_same_rows(
        bronze_df.select("order_id", "review"), [(1, "two\r\nlines"), (2, None)]
    )


def test_extra_columns_pass_through_to_silver_without_affecting_deduplication(
    spark, tmp_path
):
    header = "order_id,quantity,order_date,customer_email"
    values = "1,2025-03-01 10:00:00,ana@shop.example"
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "a.csv").write_text(
        f'{header},gift.note,,gift.note,unused\n1,{values},"z, z",x,second,\ncut off\n'
    )
    (delivery_dir / "b.csv").write_text(
        f"Status,gift.note,{header}\nnew,a,1,{values}\nold,,2,{values}\n"
    )
    check_results = clean_delivery(spark, str(delivery_dir), f"{tmp_path}/silver")

    silver_df = spark.read.parquet(f"{tmp_path}/silver/orders").drop(*ORDER_COLUMNS[1:])
    assert silver_df.columns == [
        "order_id",
        "file_name",
        "line_no",
        "extras",
        "extra_Status",
        "gift.note",
        "unused",
    ]
    row_a = (1, "a.csv", 2, ["gift.note=z, z"], None, "z, z")
    row_b = (2, "b.csv", 3, ["Status=old"], "old", None)
    assert_same_rows(silver_df, [(*row_a, None), (*row_b, None)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/silver/quarantine"),
        [("a.csv", 3, "cut off", "structure", None)],
    )
    assert ["unique:order_id" in result.failures for result in check_results] == [
        True,
        False,
    ]


@pytest.fixture
def daily_files(spark, tmp_path) -> PartitionedTable:
    """Create a table with eight files in the January partition and one in February."""
    for month, num_files in ((1, 8), (2, 1)):
        orders_df = make_df(
            spark,
            [
                order(100 * month + n, order_date=datetime(2025, month, 1))
                for n in range(80)
            ],
        )
        orders_df.repartition(num_files).write.parquet(
            f"{tmp_path}/order_month=2025-0{month}-01"
        )
    return monthly_orders(spark, str(tmp_path))


def test_compaction_recovers_from_failure_and_skips_compacted_partitions(
    daily_files, tmp_path, monkeypatch
):
    def raise_outage(*_) -> None:
        raise SimulatedOutageError("made-up outage")

    expected = daily_files.read().collect()
    february_files = list_parquet_files(tmp_path / "order_month=2025-02-01")
    target_bytes = (
        sum(
            path.stat().st_size
            for path in list_parquet_files(tmp_path / "order_month=2025-01-01")
        )
        // 2
        + 1
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedOutageError):
        patch.setattr(files, "move", raise_outage)
        compaction.compact(daily_files, "order_id", target_bytes)
    compaction.compact(daily_files, "order_id", target_bytes)
    assert_same_rows(daily_files.read(), expected)
    assert (
        february_files < list_parquet_files(tmp_path)
        and len(list_parquet_files(tmp_path)) <= 3
    )


def test_compaction_keeps_original_files_when_staged_data_is_incomplete(
    daily_files, tmp_path, monkeypatch
):
    stage = PartitionedTable._stage
    original_files = list_parquet_files(tmp_path)
    monkeypatch.setattr(
        PartitionedTable,
        "_stage",
        lambda table, df: stage(table, df.where("order_id != 107")),
    )
    with pytest.raises(RuntimeError, match="do not hold its rows"):
        compaction.compact(daily_files, "order_id")
    daily_files.finish_load()
    assert (
        original_files <= list_parquet_files(tmp_path)
        and daily_files.read().count() == 160
    )


def test_null_partition_can_be_compacted_and_dropped(daily_files, spark, tmp_path):
    null_partition = tmp_path / "order_month=__HIVE_DEFAULT_PARTITION__"
    make_df(spark, [order(n, order_date=None) for n in range(30)]).repartition(
        3
    ).write.parquet(str(null_partition))
    expected = daily_files.read().collect()
    assert compaction.compact(daily_files, "order_id") == [date(2025, 1, 1), None]
    assert_same_rows(daily_files.read(), expected)
    assert len(list_parquet_files(null_partition)) == 1

    daily_files.revise(lambda: ([None], daily_files.read([])))
    assert not null_partition.exists() and daily_files.read().count() == 160


def test_compacts_daily_files_into_one_per_month(spark, tmp_path):
    orders = [
        order(n, order_date=datetime(2025, 1, 1) + timedelta(hours=12 * n), quantity=2)
        for n in range(66)
    ]
    report_df = silver_compact_files(
        spark, write_tables(tmp_path, silver_orders=orders)
    )
    expected = [
        (date(2025, 1, 1), 62, 31, 124, 31, 1),
        (date(2025, 2, 1), 4, 2, 8, 2, 1),
    ]
    assert_same_rows(report_df.drop("bytes_before"), expected)


def test_erasure_recovers_from_failure_removes_all_copies_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    latest_date = datetime(2025, 3, 1)
    expired = {
        "customer_id": 1,
        "order_date": latest_date - timedelta(days=179, seconds=1),
        "review": "Segredo",
    }
    orders = [
        order(1, customer_name="Segredo A", **expired),
        order(2, customer_name="Segredo B", **expired),
    ]
    orders += [
        order(3, customer_id=2, order_date=latest_date - timedelta(days=179)),
        order(4, customer_id=None),
    ]
    run_all_layers(make_df(spark, orders), root)
    layout = Layout(root)
    fact_files = list_parquet_files(tmp_path / "gold" / "fact_order")
    publish_history_star(read_orders(spark, layout.silver, "parquet"), layout.gold)

    def truncate_silver_and_fail(df, location, file_format) -> None:
        write_orders(
            df.limit(0) if location == layout.silver else df, location, file_format
        )
        if location == layout.silver:
            raise SimulatedOutageError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(SimulatedOutageError):
        patch.setattr(retention, "write_orders", truncate_silver_and_fail)
        retention.erase_expired(spark, root)
    retention.erase_expired(spark, root)

    erased_pii = (None, "erased@erased.invalid")
    retained_pii = ("Ana Lima", "ana@shop.example")
    for layer_df in (
        read_orders(spark, layout.bronze),
        read_orders(spark, layout.silver, "parquet"),
    ):
        assert_same_rows(
            layer_df.select(*retention.ERASED_VALUES),
            [(*erased_pii, None), (*retained_pii, "Bom")] * 2,
        )
    customers_df = read_star(spark, layout.gold)["dim_customer"]
    assert_same_rows(
        customers_df.select("customer_name", "customer_email"),
        [erased_pii, retained_pii],
    )
    versioned_facts_df, customer_versions_df, _ = read_history_star(spark, layout.gold)
    joined_df = versioned_facts_df.join(customer_versions_df, "customer_version_sk")
    expected = [(1, *erased_pii), (2, *erased_pii), (3, *retained_pii)]
    assert_same_rows(
        joined_df.select("order_id", "customer_name", "customer_email"), expected
    )
    file_contents = [
        spark.read.parquet(str(path)).collect() for path in list_parquet_files(tmp_path)
    ]
    file_contents += [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.csv.gz")
    ]
    assert "Segredo" not in repr(
        [file_contents, [path.read_text() for path in tmp_path.rglob("*.csv")]]
    )

    table_files = {
        path for path in list_parquet_files(tmp_path) if "_erasure" not in path.parts
    }
    retention.erase_expired(spark, root)
    assert fact_files <= table_files <= list_parquet_files(tmp_path)
