"""Test the shuffle and write volume of jobs that span all layers. All orders and customers are synthetic."""

import gzip
from datetime import datetime
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from ordermill import settings
from ordermill.plans.gold.jobs import write_star
from ordermill.plans.medallion import retention
from ordermill.plans.medallion.jobs import SimulatedOutageError, Layout, run_all_layers
from ordermill.plans.quality.suite import order_report
from ordermill.plans.silver import cleaning
from ordermill.plans.silver.jobs import clean_bronze
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources import files
from ordermill.sources.order_files import read_orders, write_orders
from tests.helpers import (
    assert_same_rows,
    configured,
    list_parquet_files,
    make_df,
    order,
    get_physical_plan,
    collect_sorted_rows,
)

EXPIRED_ORDER_DATE = datetime(2020, 1, 1)
STORED_ORDERS = [
    order(0),
    *[
        order(order_id, customer_id=1, order_date=EXPIRED_ORDER_DATE)
        for order_id in range(1, 9)
    ],
]
ORDERS_AFTER_ERASURE = [
    STORED_ORDERS[0],
    *[row | retention.ERASED_VALUES for row in STORED_ORDERS[1:]],
]


def test_pipeline_shuffles_full_rows_only_for_duplicate_orders(
    spark, tmp_path, monkeypatch
):
    shuffled_ids = []
    original_least_per_key = cleaning.least_per_key

    def spy_least_per_key(df, *args, **kwargs):
        shuffled_ids.extend(row.order_id for row in df.collect())
        return original_least_per_key(df, *args, **kwargs)

    monkeypatch.setattr(cleaning, "least_per_key", spy_least_per_key)
    summary = run_all_layers(
        make_df(spark, [order(order_id) for order_id in [*range(50), 7, 7, 9]]),
        str(tmp_path),
    )
    assert sorted(shuffled_ids) == [7, 7, 7, 9, 9]
    assert (
        summary.cleaning.rows_in,
        summary.cleaning.rows_dedup,
        summary.cleaning.rows_out,
    ) == (53, 50, 50)


def test_cleaning_results_match_for_text_and_columnar_exports(spark, either_strategy):
    orders = [
        order(None),
        order(0, unit_price=30.0),
        order(1, unit_price=None, review=""),
    ]
    orders += [order(2, unit_price=20.0), order(2, unit_price=90.0), order(3), order(3)]
    for rows, dedup_count in (
        (orders, 5),
        ([order(None), order(None, quantity=2), order(1)], 2),
    ):
        text, columnar = (
            cleaning.RawExport(make_df(spark, rows), is_columnar)
            for is_columnar in (False, True)
        )
        assert_same_rows(text.cleaned(), columnar.cleaned())
        assert text.input_counts() == {
            "rows_in": len(rows),
            "rows_dedup": dedup_count,
            "null_prices_left": 0,
        }


@pytest.mark.parametrize(
    "orders",
    [
        [
            order(None),
            order(None, customer_name=""),
            order(0),
            order(1),
            order(1),
            order(2, unit_price=None),
        ],
        [
            dict.fromkeys(ORDER_COLUMNS),
            order(0, product_id=None, unit_price=None),
            order(-1, product_id=None),
        ],
        [
            order(0, unit_price=0.1),
            order(0),
            order(1, unit_price=0.2, review=""),
            order(2, unit_price=None),
        ],
        [],
    ],
    ids=["two_without_id", "one_without_id", "zero_twice", "empty"],
)
def test_pipeline_cleaning_and_report_match_standalone_jobs(
    spark, tmp_path, either_strategy, orders
):
    layout = Layout(str(tmp_path / "lake"))
    standalone = str(tmp_path / "apart")
    summary = run_all_layers(make_df(spark, orders), str(tmp_path / "lake"))
    assert summary.cleaning == clean_bronze(
        spark, layout.bronze, standalone, output_format="parquet"
    )
    assert collect_sorted_rows(
        spark.read.parquet(layout.silver)
    ) == collect_sorted_rows(spark.read.parquet(standalone))
    assert_same_rows(
        spark.read.parquet(layout.raw_report),
        order_report(read_orders(spark, layout.bronze)),
    )


def test_pipeline_compresses_every_layer(spark, tmp_path):
    run_all_layers(
        make_df(spark, [order(order_id) for order_id in range(500)]), str(tmp_path)
    )
    bronze_contents = [
        path.read_bytes() for path in (tmp_path / "bronze").rglob("part-*")
    ]
    assert 3 * sum(map(len, bronze_contents)) < sum(
        len(gzip.decompress(content)) for content in bronze_contents
    )
    parquet_files = list_parquet_files(tmp_path / "silver") | list_parquet_files(
        tmp_path / "gold"
    )
    non_empty_footers = [
        footer for footer in map(pq.read_metadata, parquet_files) if footer.num_rows
    ]
    assert {
        footer.row_group(0).column(0).compression for footer in non_empty_footers
    } == {"ZSTD"}


@pytest.mark.parametrize("as_one_file", [False, True])
def test_gzip_csv_round_trip_is_lossless(spark, tmp_path, as_one_file):
    reviews = [f' "é😀",\\\r\n{sha256(bytes(i)).hexdigest()}\n' for i in range(300)]
    orders_df = make_df(spark, [order(1, review=text) for text in reviews])
    write_orders(orders_df.repartition(3), str(tmp_path), "csv-gzip", as_one_file)
    assert len(list(tmp_path.glob("*.csv.gz"))) == (1 if as_one_file else 3)
    assert_same_rows(read_orders(spark, str(tmp_path)), orders_df)


def write_layers(spark, root, bronze_format: str) -> Layout:
    layout = Layout(str(root))
    orders_df = make_df(spark, STORED_ORDERS).repartition(3)
    write_orders(orders_df, layout.bronze, bronze_format)
    write_orders(orders_df, layout.silver, "parquet")
    write_star(orders_df, layout.gold)
    return layout


@pytest.mark.parametrize(
    ("bronze_format", "suffix"), [("csv", ".csv"), ("csv-gzip", ".gz")]
)
def test_erasure_writes_each_order_once_in_original_format(
    spark, tmp_path, monkeypatch, bronze_format, suffix
):
    layout = write_layers(spark, tmp_path, bronze_format)
    written_counts = []

    def spy_write_orders(df, location, file_format) -> None:
        written_counts.append(df.count())
        write_orders(df, location, file_format)

    monkeypatch.setattr(retention, "write_orders", spy_write_orders)
    retention.erase_expired(spark, str(tmp_path))
    assert list(filter(None, written_counts)) == [
        len(STORED_ORDERS),
        len(STORED_ORDERS),
    ]
    assert {path.suffix for path in (tmp_path / "bronze").rglob("part-*")} == {suffix}
    assert_same_rows(
        read_orders(spark, layout.bronze), make_df(spark, ORDERS_AFTER_ERASURE)
    )


@pytest.mark.parametrize(
    ("files_moved", "is_reloaded"), [(0, False), (2, False), (2, True)]
)
def test_erasure_recovers_from_failed_move_without_data_loss(
    spark, tmp_path, monkeypatch, files_moved, is_reloaded
):
    layout = write_layers(spark, tmp_path, "csv-gzip")
    original_move = files.move
    move_quota = iter(range(files_moved))

    def move_or_fail(spark, source, target) -> None:
        if target.startswith(layout.bronze) and next(move_quota, None) is None:
            raise SimulatedOutageError("made-up outage")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedOutageError):
        patch.setattr(files, "move", move_or_fail)
        retention.erase_expired(spark, str(tmp_path))
    new_orders = [order(9)] if is_reloaded else []
    if is_reloaded:
        write_orders(
            make_df(spark, STORED_ORDERS + new_orders), layout.bronze, "csv-gzip"
        )
    retention.erase_expired(spark, str(tmp_path))
    assert_same_rows(
        read_orders(spark, layout.bronze),
        make_df(spark, ORDERS_AFTER_ERASURE + new_orders),
    )
    staging_files = (tmp_path / "bronze" / "_erasure").rglob("part-*")
    assert not any(
        b"Vaso" in gzip.decompress(path.read_bytes()) for path in staging_files
    )


def test_erasure_avoids_shuffle_when_plain_id_list_exceeds_broadcast_threshold(spark):
    orders_df = make_df(
        spark,
        [
            order(0),
            *[
                order(n, customer_id=n, order_date=EXPIRED_ORDER_DATE)
                for n in range(10, 3010, 3)
            ],
        ],
    )
    with configured(spark, {settings.BROADCAST_BYTES.key: "8000"}):
        erased_df = retention._erase_personal_data(
            orders_df, retention.find_expired_customers(orders_df)
        )
    assert "Exchange hashpartitioning" not in get_physical_plan(erased_df)
    assert erased_df.where("customer_name IS NULL").count() == 1000
