"""Tests for the star schema: surrogate keys, publishing, dimension appends and incremental refreshes."""

from datetime import date, datetime
from hashlib import sha256

import pytest

from ordermill.plans.gold import jobs, star
from ordermill.plans.gold.audit import count_rows
from ordermill.plans.medallion.jobs import SimulatedOutageError, make_failing_writer
from ordermill.streaming.jobs import follow
from tests.helpers import assert_same_rows, list_parquet_files, make_df, order


def key(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def sizes(spark, root) -> list[int]:
    """Return stored row counts for facts, dates, statuses, payment methods, products, customers and locations."""
    counts = dict(count_rows(jobs.read_star(spark, str(root))).collect())
    return [counts[name] for name in star.TABLE_KEYS]


def test_fact_surrogate_keys_hash_raw_string_values(spark):
    null_columns = (
        "shipping_date",
        "customer_id",
        "product_id",
        "status",
        "unit_price",
    )
    orders = [
        order(
            1,
            quantity=3,
            customer_id=2**62,
            payment_method="Cartão de crédito",
            status="entregue ",
        ),
        order(2, payment_method="", **dict.fromkeys(null_columns)),
    ]
    natural_keys = [
        "2025-03-01",
        "2025-03-03",
        str(2**62),
        "3",
        "Cartão de crédito",
        "entregue ",
    ]
    expected = [
        (1, *map(key, natural_keys), 3, 10.0, 30.0),
        (2, key("2025-03-01"), *[None] * 5, 1, None, None),
    ]
    assert_same_rows(star.build_facts(make_df(spark, orders)), expected)


def test_incomplete_location_has_surrogate_key_but_no_dimension_row(spark):
    orders = make_df(
        spark,
        [
            order(1),
            order(2, customer_city=""),
            order(3, customer_city=None, customer_state=None),
        ],
    )
    expected = [(key(text),) for text in ("Santos|SP", "SP", "")]
    assert_same_rows(star.DIM_CUSTOMER.build(orders).select("location_sk"), expected)
    assert_same_rows(
        star.DIM_LOCATION.build(orders), [("Santos", "SP", key("Santos|SP"))]
    )


def test_date_dimension_includes_order_and_shipping_dates(spark):
    expected = [
        (date(2025, 3, 1), 1, 3, "March", 1, 2025, "Saturday", True, key("2025-03-01")),
        (date(2025, 3, 3), 3, 3, "March", 1, 2025, "Monday", False, key("2025-03-03")),
    ]
    assert_same_rows(
        star.DIM_DATE.build(make_df(spark, [order(1), order(2, shipping_date=None)])),
        expected,
    )


def test_reading_partially_published_star_raises_until_publish_completes(
    spark, tmp_path
):
    orders = make_df(spark, [order(1), order(2, customer_id=8)])
    with pytest.raises(SimulatedOutageError):
        jobs.write_star(orders, str(tmp_path), make_failing_writer(2))
    with pytest.raises(jobs.IncompleteStarError):
        jobs.read_star(spark, str(tmp_path))
    jobs.write_star(orders, str(tmp_path))
    assert sizes(spark, tmp_path) == [2, 2, 1, 1, 1, 2, 1]


def test_extend_dimensions_appends_each_member_once_after_failure(
    spark, tmp_path, monkeypatch
):
    def simulate_outage(*_) -> None:
        raise SimulatedOutageError(
            "stopped between registering members and appending them"
        )

    jobs.write_star(make_df(spark, [order(1, category=None)]), str(tmp_path))
    initial_files = list_parquet_files(tmp_path)
    new_orders = make_df(
        spark,
        [
            order(2, category=None, status="Cancelado"),
            order(3, category=None, customer_city="Lins"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedOutageError):
        patch.setattr(jobs, "side_by_side", simulate_outage)
        jobs.extend_dimensions(spark, new_orders, str(tmp_path))
    jobs.extend_dimensions(spark, new_orders, str(tmp_path))
    assert sizes(spark, tmp_path) == [1, 2, 2, 1, 1, 2, 2]

    files_after_append = list_parquet_files(tmp_path)
    assert not any(jobs.extend_dimensions(spark, new_orders, str(tmp_path)).values())
    assert initial_files < files_after_append == list_parquet_files(tmp_path)


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path):
    facts = jobs.MonthlyFacts(spark, str(tmp_path))
    facts.rebuild(
        make_df(
            spark,
            [order(month, order_date=datetime(2025, month, 9)) for month in (1, 2, 3)],
        )
    )
    march_files = list_parquet_files(tmp_path / "order_month=2025-03-01")
    rewritten_months = facts.refresh(
        make_df(spark, [order(1, order_date=datetime(2025, 2, 1))])
    )

    assert rewritten_months == [date(2025, 1, 1), date(2025, 2, 1)]
    expected = [(1, date(2025, 2, 1)), (2, date(2025, 2, 1)), (3, date(2025, 3, 1))]
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("order_id", "order_month"), expected
    )
    assert list_parquet_files(tmp_path / "order_month=2025-03-01") == march_files
    assert not (tmp_path / "order_month=2025-01-01").exists()


def test_streaming_into_published_star_raises_and_preserves_facts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "gold")
    jobs.write_star(make_df(spark, [order(1), order(2), order(3)]), root)
    make_df(spark, [order(4)]).write.parquet(landing)
    with pytest.raises(ValueError, match="holds a published star"):
        follow(spark, "star", landing, root)
    assert_same_rows(
        jobs.read_star(spark, root)[star.FACT_TABLE].select("order_id"),
        [(1,), (2,), (3,)],
    )
