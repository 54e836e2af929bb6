"""Streaming jobs must come out right when a batch fails after it was stored, and is handed over again."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.schema import TABLE_TYPES
from ordermill.statements import load_statement
from ordermill.streaming import queries
from ordermill.streaming.base import StreamJob
from ordermill.streaming.jobs import follow
from ordermill.streaming.orders import OverdueShipments
from ordermill.streaming.sessions import CustomerSessions
from tests.catalog import STATEMENTS
from tests.helpers import (
    FEW_PARTITIONS_CONFIG,
    assert_same_rows,
    configured,
    make_df,
    connect_duckdb,
    update,
    write_tables,
)
from tests.odd_tables import generate_edge_case_tables

STREAM_QUERIES = [query for query in STATEMENTS if query.__module__ == queries.__name__]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, FEW_PARTITIONS_CONFIG):
        yield


@pytest.mark.parametrize("query", STREAM_QUERIES, ids=lambda query: query.__name__)
def test_a_repeated_batch_loses_and_doubles_nothing(
    spark, tmp_path, monkeypatch, query: Callable
):
    on_batch = StreamJob._on_batch
    catch_up = StreamJob.catch_up
    stored_batches = []

    def fail_once_after_storing(job, batch, batch_id):
        on_batch(job, batch, batch_id)
        stored_batches.append(batch_id)
        if stored_batches == [0, 1]:
            raise ConnectionError("made-up outage")

    def restart_on_failure(job, stream):
        try:
            catch_up(job, stream)
        except StreamingQueryException:
            catch_up(job, stream)

    monkeypatch.setattr(StreamJob, "_on_batch", fail_once_after_storing)
    monkeypatch.setattr(StreamJob, "catch_up", restart_on_failure)
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=2))
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(load_statement(STATEMENTS[query])).fetchall(),
        )
    assert stored_batches == [0, 1, 1, 2]


def test_a_hidden_file_that_lands_while_the_stream_runs_is_reported(
    spark, tmp_path, monkeypatch, caplog
):
    def wait_for(condition: Callable) -> None:
        deadline = time.monotonic() + 60
        while not condition() and time.monotonic() < deadline:
            time.sleep(0.1)

    landing = tmp_path / "landing"
    landing.mkdir()
    monkeypatch.setattr("ordermill.streaming.jobs.HIDDEN_FILE_SEARCH_SECONDS", 1)
    with ThreadPoolExecutor() as pool:
        following = pool.submit(
            follow,
            spark,
            "deliveries",
            str(landing),
            str(tmp_path / "root"),
            "1 second",
        )
        wait_for(lambda: spark.streams.active or following.done())
        (landing / "_late.csv").write_text("order_id\n1\n")
        wait_for(lambda: "_late.csv" in caplog.text or following.done())
        for running in spark.streams.active:
            running.stop()
        following.result()
    assert "_late.csv" in caplog.text


def test_an_order_falls_due_without_news_of_it_and_is_withdrawn_when_it_ships(
    spark, tmp_path
):
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "root")
    placed = datetime(2025, 3, 1, 10)

    def overdue_after(change: dict) -> list[tuple]:
        make_df(spark, [change], TABLE_TYPES["order_updates"]).write.mode(
            "append"
        ).parquet(landing)
        follow(spark, "overdue", landing, root)
        return (
            OverdueShipments(spark, root)
            .result()
            .select("order_id", "overdue_hours")
            .collect()
        )

    assert overdue_after(update(1, 1, placed, shipping_date=None)) == []
    assert overdue_after(update(2, None, placed + timedelta(days=8))) == [(1, 24.0)]
    assert overdue_after(update(3, 1, placed + timedelta(days=2))) == []


def test_a_late_order_joins_two_stored_sessions_across_partitions(spark, tmp_path):
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "root")
    boundary = 32 * 86400 * 600

    def session_sizes_after(*offsets: int) -> list[int]:
        orders = [
            {"order_id": at, "customer_id": 7, "order_epoch": boundary + at}
            for at in offsets
        ]
        make_df(spark, orders, TABLE_TYPES["source_orders"]).write.mode(
            "append"
        ).parquet(landing)
        follow(spark, "sessions", landing, root)
        return sorted(
            row.orders for row in CustomerSessions(spark, root).result().collect()
        )

    assert session_sizes_after(-6000, -2400, -600, 1200) == [1, 3]
    assert session_sizes_after(-4200) == [5]
