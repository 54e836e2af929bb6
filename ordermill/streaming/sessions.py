"""Incremental sessionization of customer orders.

Spark's session windows either need a watermark, which drops late orders, or emit every session in
every batch. Instead, sessions are stored in a table partitioned by session end time. Each batch
rewrites only the partitions its orders can affect, no matter how late they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.times import from_epoch
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.streaming.base import StreamJob

SESSION_GAP_SECONDS = 1800

SESSION_TYPES = {
    "customer_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "orders": "bigint",
    "units": "bigint",
}


def _gap() -> Column:
    return F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")


def build_partial_sessions(orders_df: DataFrame) -> DataFrame:
    """Aggregate each customer's orders into gap-sized time buckets; orders in one bucket share a session."""
    time_bucket = F.floor(F.col("order_epoch") / SESSION_GAP_SECONDS)
    return (
        orders_df.dropna(subset=["customer_id", "order_epoch"])
        .groupBy("customer_id", time_bucket)
        .agg(
            from_epoch(F.min("order_epoch")).alias("session_start"),
            from_epoch(F.max("order_epoch")).alias("session_end"),
            F.count("*").alias("orders"),
            coalesce_zero(F.sum("quantity")).alias("units"),
        )
        .select(*SESSION_TYPES)
    )


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each customer's stored and partial sessions that overlap or are within the session gap of each other.

    A customer has at most one of each per time bucket, so window partitions stay small even for hot keys.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~(F.col("session_start") <= max_previous_end + _gap()).eqNullSafe(
        True
    )
    return (
        sessions_df.withColumn(
            "opening", F.when(is_new_session, F.col("session_start"))
        )
        .withColumn("opening", F.max("opening").over(customer_window))
        .groupBy("customer_id", F.col("opening").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
        )
    )


class CustomerSessions(StreamJob):
    """Maintains ``sessions``: one row per session, with its first and last order time, order count and units."""

    def __init__(self, spark: SparkSession, root: str, days_per_partition: int = 32):
        super().__init__(spark, root)
        self._days_per_partition = days_per_partition
        schema = {**SESSION_TYPES, "period": "int"}
        self._sessions = PartitionedTable(
            spark, self.location("sessions"), schema, "period"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("customer_id", "order_epoch", "quantity")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df, metrics = materialize_with_metrics(
            build_partial_sessions(batch_df),
            before=F.collect_set(self._period(F.col("session_start") - _gap())),
            after=F.collect_set(self._period(F.col("session_end") + _gap())),
        )
        affected_periods = {*metrics["before"], *metrics["after"]}

        def rebuild_partitions() -> tuple[Sequence, DataFrame]:
            periods = sorted(
                affected_periods | self._periods_reaching_back_into(affected_periods)
            )
            merged_df = merge_sessions(
                self._sessions.read(periods)
                .drop("period")
                .unionByName(partial_sessions_df)
            )
            return periods, merged_df.withColumn(
                "period", self._period(F.col("session_end"))
            )

        if affected_periods:
            self._sessions.revise(rebuild_partitions, load_id=f"batch-{batch_id}")

    def result(self) -> DataFrame:
        return self._sessions.read().drop("period")

    def _period(self, timestamp: Column) -> Column:
        return F.floor(
            F.unix_date(timestamp.cast("date")) / self._days_per_partition
        ).cast("int")

    def _periods_reaching_back_into(self, periods: set[int]) -> set[int]:
        """Return the later periods that contain a session overlapping any of ``periods``."""
        later_sessions_df = self._sessions.read().where(F.col("period") > min(periods))
        period_ranges = (
            later_sessions_df.groupBy("period")
            .agg(self._period(F.min("session_start")))
            .collect()
        )
        return {
            end
            for end, start in period_ranges
            if any(start <= period < end for period in periods)
        }
