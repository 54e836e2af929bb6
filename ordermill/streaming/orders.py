"""Change feed jobs that track each order's latest update, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.measures import SHIPPING_LIMIT_DAYS, amount, is_cancelled
from ordermill.functions.times import day_of, hours_between, add_days
from ordermill.plans.silver.cleaning import has_valid_quantity
from ordermill.schema import VERSION_TYPES, order_types
from ordermill.sources import files
from ordermill.sources.order_table import OrderTable
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.tables import read_or_empty, replace_table
from ordermill.streaming.base import StreamJob
from ordermill.streaming.feed import append_first_deliveries


class LatestOrderState(StreamJob):
    """Maintains ``orders``: each order's latest raw values, first change time and update count.

    ``changes`` stores the deduplicated updates so that a redelivered update is not counted twice.
    """

    _VALUES = order_types("status", "shipping_date", "quantity", "unit_price")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = {
            **VERSION_TYPES,
            **self._VALUES,
            "first_changed_at": "timestamp_ntz",
            "updates": "bigint",
        }
        self._orders = OrderTable(spark, root, "orders", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.isnotnull("order_id")).select(
            "order_id", *VERSION_TYPES, *self._VALUES
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_updates_df = append_first_deliveries(self, batch_df, "changes", batch_id)
        self._orders.upsert(
            new_updates_df.selectExpr(
                "*", "changed_at AS first_changed_at", "1L AS updates"
            ),
            totals={
                "first_changed_at": F.min("first_changed_at"),
                "updates": F.sum("updates"),
            },
            load_id=f"batch-{batch_id}",
        )

    def result(self) -> DataFrame:
        return self._orders.read().drop("bucket")


class DailyOrderValue(StreamJob):
    """Maintains ``totals``: orders, units and revenue per order day and status.

    ``contributions`` stores each order's measures, and ``subtotals`` aggregates them per bucket (a range
    of order ids). Each batch recomputes the affected buckets. This retracts an order's previous
    contribution without subtraction, so rounding errors cannot accumulate over time.
    """

    _GROUP = {"order_day": "date", "status": "string"}
    _SUMS = {"orders": "bigint", "units": "bigint", "revenue": "double"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = {**self._GROUP, **self._SUMS}
        self._contributions = OrderTable(spark, root, "contributions", schema)
        self._subtotals = PartitionedTable(
            spark, self.location("subtotals"), {**schema, "bucket": "int"}, "bucket"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # An order excluded from the totals keeps its row, with a null day, so it still supersedes older updates.
        return stream_df.where(F.isnotnull("order_id")).select(
            "order_id",
            *VERSION_TYPES,
            F.when(has_valid_quantity(), day_of("order_date")).alias("order_day"),
            "status",
            F.lit(1).cast("bigint").alias("orders"),
            F.col("quantity").cast("bigint").alias("units"),
            amount().alias("revenue"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in self._SUMS]
        buckets = self._contributions.upsert(batch_df)["touched"]
        self._subtotals.replace(
            self._contributions.read(buckets)
            .groupBy("bucket", *self._GROUP)
            .agg(*sum_exprs)
        )
        valid_subtotals_df = self._subtotals.read().where(F.isnotnull("order_day"))
        replace_table(
            valid_subtotals_df.groupBy(*self._GROUP).agg(*sum_exprs),
            self.location("totals"),
        )

    def result(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.location("totals"), {**self._GROUP, **self._SUMS}
        )


class OverdueShipments(StreamJob):
    """Maintains ``overdue``: the orders that are neither shipped nor cancelled a week after they were placed.

    The as-of time is the latest arrival time seen, never the wall clock. ``deadlines`` stores every order, with
    a due time while it is open. Every batch compares the due times with the as-of time, so an order can become
    overdue without a new update. Parquet statistics let the scan skip row groups with no open orders.
    """

    _DETAILS = {**order_types("customer_id", "supplier"), "due_at": "timestamp_ntz"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._deadlines = OrderTable(
            spark, root, "deadlines", {**self._DETAILS, "received_at": "timestamp_ntz"}
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_open = F.isnull("shipping_date") & ~is_cancelled()
        due_at = F.when(
            is_open, add_days(F.col("order_date"), SHIPPING_LIMIT_DAYS)
        ).alias("due_at")
        return stream_df.select(
            "order_id", *VERSION_TYPES, "customer_id", "supplier", due_at, "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        max_time = F.max("received_at")
        metrics = self._deadlines.upsert(
            batch_df, totals={"received_at": max_time}, clock=max_time.cast("string")
        )
        # Batches alternate between two marker files so that a failed write cannot lose the as-of time.
        previous_marker, current_marker = (
            self.location(f"_clock_{i % 2}") for i in (batch_id - 1, batch_id)
        )
        if latest_arrival := max(
            files.read_marker(self.spark, previous_marker), metrics["clock"] or ""
        ):
            files.write_marker(self.spark, current_marker, latest_arrival)
            as_of = F.lit(latest_arrival).cast("timestamp_ntz")
            due_at = F.col("due_at")
            late_df = (
                self._deadlines.read()
                .where(due_at < as_of)
                .select("order_id", *self._DETAILS)
            )
            replace_table(
                late_df.withColumn("overdue_hours", hours_between(due_at, as_of)),
                self.location("overdue"),
            )

    def result(self) -> DataFrame:
        schema = {"order_id": "bigint", **self._DETAILS, "overdue_hours": "double"}
        return read_or_empty(self.spark, self.location("overdue"), schema)
