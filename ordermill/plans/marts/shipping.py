"""Shipping marts: lead times, backlog and supplier performance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.measures import (
    SHIPPING_LIMIT_DAYS,
    SHIPPING_LIMIT_HOURS,
    amount,
    is_cancelled,
    lead_time_hours,
)
from ordermill.functions.times import day_of, is_weekend, month_of, weekday_name
from ordermill.operators import quantiles
from ordermill.operators.frames import union_all
from ordermill.plans.marts.calendar import build_date_spine, get_order_date_range


def weekday_matrix(orders: DataFrame) -> DataFrame:
    """Aggregate orders by order weekday and shipping weekday.

    Both dates use the same attributes as the date dimension. These can be derived from the date itself,
    so they are computed once per date pair instead of joining to the dimension.
    """
    date_pairs = orders.groupBy(
        day_of("order_date").alias("placed"), day_of("shipping_date").alias("shipped")
    ).count()
    matrix = date_pairs.groupBy(
        weekday_name(F.col("placed")).alias("order_weekday"),
        weekday_name(F.col("shipped")).alias("shipping_weekday"),
        is_weekend(F.col("placed")).alias("ordered_on_weekend"),
    ).agg(
        F.sum("count").alias("orders"),
        F.sum(F.datediff("shipped", "placed") * F.col("count")).alias("days"),
    )
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("order_weekday"))
    return matrix.withColumns(
        {"share": share, "mean_days": F.col("days") / F.col("orders")}
    ).drop("days")


def lead_times(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of shipping lead time in hours, by state and month."""
    group_cols = ["customer_state", "order_month"]
    shipped_orders = orders.where(F.isnotnull("shipping_date")).withColumn(
        "order_month", month_of("order_date")
    )
    return (
        quantiles.cumulative_distribution(shipped_orders, group_cols, lead_time_hours())
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("shipped"),
            (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias(
                "mean_hours"
            ),
            *[
                quantiles.percentile(percent).alias(f"p{percent}_hours")
                for percent in (50, 90, 99)
            ],
            quantiles.count_rows_above(SHIPPING_LIMIT_HOURS).alias("late_orders"),
        )
    )


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Compute the daily backlog of unshipped orders per supplier, excluding cancelled orders.

    To avoid exploding each order into one row per open day, deltas are emitted on the dates it is placed,
    becomes overdue and ships. A running sum over a date spine then gives the backlog.
    """
    start_date, end_date = get_order_date_range(orders)
    non_cancelled = orders.where(~is_cancelled())
    backlog_intervals = (
        non_cancelled.groupBy(
            "supplier",
            day_of("order_date").alias("placed"),
            day_of("shipping_date").alias("shipped"),
        )
        .agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
        .where("shipped IS NULL OR shipped > placed")
        .withColumn("overdue_from", F.date_add("placed", SHIPPING_LIMIT_DAYS + 1))
        .withColumn("late", F.expr("IF(shipped <= overdue_from, 0, orders)"))
    )
    deltas = backlog_intervals.selectExpr(
        "supplier",
        """stack(3,
            placed, orders, units, 0L,
            overdue_from, 0L, 0L, late,
            shipped, -orders, -units, -late) AS (backlog_day, open_orders, open_units, overdue_orders)""",
    ).where(F.col("backlog_day") <= end_date)
    cumulative_window = Window.partitionBy("supplier").orderBy("backlog_day")
    metric_cols = ("open_orders", "open_units", "overdue_orders")
    return (
        union_all(
            [
                deltas,
                build_date_spine(
                    non_cancelled.select("supplier"),
                    start_date,
                    end_date,
                    "backlog_day",
                ),
            ]
        )
        .groupBy("supplier", "backlog_day")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(cumulative_window))
                for name in metric_cols
            }
        )
    )


def supplier_scorecard(orders: DataFrame) -> DataFrame:
    """Summarize each supplier's yearly sales, product and customer counts, and cancellation, review and late rates."""

    def share_of(condition: Column) -> Column:
        return F.avg(condition.cast("double"))

    return orders.groupBy("supplier", F.year("order_date").alias("year")).agg(
        F.count("*").alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(amount()).alias("revenue"),
        share_of(is_cancelled()).alias("cancelled_share"),
        share_of(F.isnotnull("review")).alias("reviewed_share"),
        share_of(lead_time_hours() > SHIPPING_LIMIT_HOURS).alias("late_share"),
    )
