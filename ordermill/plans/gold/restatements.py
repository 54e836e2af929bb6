"""Restatements of reported monthly order counts and revenue caused by daily updates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.measures import amount
from ordermill.functions.times import day_of, month_of
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import Lookup
from ordermill.plans.silver import cleaning
from ordermill.plans.silver.updates import compute_mean_prices
from ordermill.schema import UPDATE_VERSION, VERSION_TYPES
from ordermill.sources.scratch import materialize

_SUMS = ("orders", "priced", "revenue")


def build_restatement_journal(
    stored_orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each affected month's order count and revenue before and after each day's updates.

    An update takes effect only if it supersedes all previously received versions of the order. Each change subtracts
    the order from its old month and adds it to its new month. Running sums of these deltas give the totals for every
    day without building full daily snapshots.
    """
    baseline = stored_orders.groupBy(month_of("order_date").alias("order_month")).agg(
        F.count("*").alias("orders"),
        F.count(amount()).alias("priced"),
        F.sum(amount()).alias("revenue"),
    )
    deltas = _compute_monthly_deltas(stored_orders, updates).groupBy(
        "received_day", "order_month"
    )
    deltas = deltas.agg(
        *[F.sum(name).alias(name) for name in ("touched_orders", *_SUMS)]
    )
    month_window = Window.partitionBy("order_month").orderBy("received_day")

    def running_total(name: str, frame_end: int) -> Column:
        return coalesce_zero(
            F.sum(name).over(
                month_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
        )

    def running_revenue(frame_end: int) -> Column:
        # Return exactly zero when a month has no priced orders left, avoiding floating-point residue.
        return F.when(
            running_total("priced", frame_end) > 0, running_total("revenue", frame_end)
        ).otherwise(0.0)

    journal = union_all([deltas, baseline]).select(
        "received_day",
        "order_month",
        "touched_orders",
        running_total("orders", -1).alias("orders_before"),
        running_total("orders", 0).alias("orders_after"),
        running_revenue(-1).alias("revenue_before"),
        running_revenue(0).alias("revenue_after"),
    )
    return journal.where(F.isnotnull("received_day"))


def _order_snapshot() -> Column:
    return F.struct(
        *UPDATE_VERSION, month_of("order_date").alias("month"), amount().alias("amount")
    )


def _compute_monthly_deltas(stored_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the deltas that add each changed order to its new month and subtract it from its old month."""
    prices = cleaning.build_price_lookup(compute_mean_prices(stored_orders))
    clean_updates = cleaning.clean_deduplicated(
        updates.where(F.isnotnull("order_id")), prices
    )
    # Deduplicate to the latest version per order and received day.
    daily_updates = clean_updates.groupBy(
        "order_id", day_of("received_at").alias("received_day")
    )
    daily_updates = materialize(
        daily_updates.agg(F.max(_order_snapshot()).alias("new"))
    )
    affected_orders = Lookup.stored(
        daily_updates.select("order_id"), ["order_id"]
    ).join(stored_orders, "semi")
    unversioned = affected_orders.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in VERSION_TYPES.items()}
    )

    prior_window = (
        Window.partitionBy("order_id")
        .orderBy("received_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshots = union_all(
        [daily_updates, unversioned.select("order_id", _order_snapshot().alias("new"))]
    )
    changes = snapshots.withColumn("old", F.max("new").over(prior_window))
    changes = changes.where("received_day IS NOT NULL AND (old IS NULL OR old < new)")
    addition_sql = "new.month, 1, 1, int(new.amount IS NOT NULL), new.amount"
    reversal_sql = "old.month, int(old.month != new.month), -1, -int(old.amount IS NOT NULL), -old.amount"
    stack_expr = f"stack(2, {addition_sql}, {reversal_sql}) AS (order_month, touched_orders, {', '.join(_SUMS)})"
    return changes.selectExpr("received_day", stack_expr).where(
        F.isnotnull("order_month")
    )
