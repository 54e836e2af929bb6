"""Streaming queries over a directory of input tables.

Each query replays a whole table through its job in several batches and returns the job's final
output. The job stops after each batch and resumes from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import epoch_micros
from ordermill.sources.scratch import new_folder
from ordermill.sources.tables import load_table
from ordermill.streaming.base import StreamJob
from ordermill.streaming.deliveries import DeliveryLoader
from ordermill.streaming.feed import FeedCleaner, QualityMonitor
from ordermill.streaming.orders import (
    DailyOrderValue,
    LatestOrderState,
    OverdueShipments,
)
from ordermill.streaming.replay import replay_files, replay_rows
from ordermill.streaming.sessions import CustomerSessions
from ordermill.streaming.star import StarLoader


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    updates_df = load_table(job.spark, data_dir, "order_updates")
    replay_rows(
        job,
        updates_df,
        epoch_micros(F.col("received_at")),
        new_folder(job.spark, "landing"),
    )
    return job.result()


def _replay_orders(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    replay_rows(
        job,
        load_table(job.spark, data_dir, table),
        F.col("order_id"),
        new_folder(job.spark, "landing"),
    )
    return job.result()


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file into bronze exactly once as it lands, and return a summary row per file."""
    job = DeliveryLoader(spark, new_folder(spark, "bronze"))
    replay_files(
        job,
        load_table(spark, data_dir, "order_csv_lines"),
        new_folder(spark, "landing"),
    )
    return job.result()


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the change feed as it arrives, imputing prices from the order history."""
    history_df = load_table(spark, data_dir, "silver_orders")
    return _replay_feed(
        FeedCleaner(spark, new_folder(spark, "silver"), history_df), data_dir
    )


def stream_latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's current state from the change feed."""
    return _replay_feed(
        LatestOrderState(spark, new_folder(spark, "order-state")), data_dir
    )


def stream_daily_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts and revenue per day and status, using only the latest version of each order."""
    return _replay_feed(
        DailyOrderValue(spark, new_folder(spark, "daily-value")), data_dir
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's quality violations over sliding windows, alerting when a tolerance is exceeded."""
    return _replay_feed(QualityMonitor(spark, new_folder(spark, "monitor")), data_dir)


def stream_overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the orders that are neither shipped nor cancelled seven days after they were placed."""
    return _replay_feed(OverdueShipments(spark, new_folder(spark, "overdue")), data_dir)


def stream_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty star schema from a stream of cleaned orders, and return row counts for its seven tables."""
    return _replay_orders(
        StarLoader(spark, new_folder(spark, "gold")), data_dir, "silver_orders"
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's source orders using a 30-minute inactivity gap."""
    return _replay_orders(
        CustomerSessions(spark, new_folder(spark, "sessions")),
        data_dir,
        "source_orders",
    )
