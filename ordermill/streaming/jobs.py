"""Registry and entry point for running streaming jobs by name."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.runner import job
from ordermill.schema import TABLE_TYPES, ddl
from ordermill.sources.deliveries import find_hidden_files, watch_files
from ordermill.streaming.deliveries import DeliveryLoader
from ordermill.streaming.feed import FeedCleaner, QualityMonitor
from ordermill.streaming.orders import (
    DailyOrderValue,
    LatestOrderState,
    OverdueShipments,
)
from ordermill.streaming.sessions import CustomerSessions
from ordermill.streaming.star import StarLoader

# Maps each job name to its class and Parquet source table; None means the job reads delivered CSV files.
STREAM_JOBS = {
    "deliveries": (DeliveryLoader, None),
    "clean-feed": (FeedCleaner, "order_updates"),
    "feed-quality": (QualityMonitor, "order_updates"),
    "order-state": (LatestOrderState, "order_updates"),
    "daily-value": (DailyOrderValue, "order_updates"),
    "overdue": (OverdueShipments, "order_updates"),
    "star": (StarLoader, "silver_orders"),
    "sessions": (CustomerSessions, "source_orders"),
}

# Files whose names Spark treats as hidden never trigger a batch, so the landing directory is polled for them.
HIDDEN_FILE_SEARCH_SECONDS = 600


@job
def follow(
    spark: SparkSession,
    name: str,
    landing: str,
    root: str,
    interval: str | None = None,
    history: DataFrame | None = None,
) -> None:
    """Stream from a landing directory into the tables under ``root``, every ``interval`` or once if it is omitted."""
    job_class, source_table = STREAM_JOBS[name]
    if (job_class is FeedCleaner) != (history is not None):
        raise ValueError(
            "the stored orders are needed by clean-feed, and by no other job"
        )
    stream_job = (
        job_class(spark, root) if history is None else job_class(spark, root, history)
    )
    if source_table is None:
        stream_df = watch_files(spark, landing)
    else:
        stream_df = spark.readStream.schema(ddl(TABLE_TYPES[source_table])).parquet(
            landing
        )
    query = stream_job.start(stream_df, interval)
    while not query.awaitTermination(HIDDEN_FILE_SEARCH_SECONDS):
        if source_table is None:
            find_hidden_files(spark, landing)
