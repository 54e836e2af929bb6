"""Change feed processing. Each row is a full image of an order and may arrive late or more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import matching_condition_names
from ordermill.functions.times import hours_between
from ordermill.operators.lookup import Lookup
from ordermill.operators.picking import greatest_per_key
from ordermill.operators.running import running
from ordermill.operators.skew import detect_hot_keys
from ordermill.plans.silver import cleaning
from ordermill.schema import ORDER_COLUMNS, UPDATE_VERSION, VERSION_TYPES

# Floating-point means vary slightly with summation order, which must not count as a price change.
PRICE_TOLERANCE = 0.000001


def compute_mean_prices(stored_orders: DataFrame) -> DataFrame:
    """Compute the mean price per product, used to impute prices in updates. Null product ids form one group."""
    return stored_orders.groupBy("product_id").agg(
        F.avg("unit_price").alias("mean_price")
    )


def clean_updates(updates: DataFrame, price_lookup: Lookup) -> DataFrame:
    """Return the valid updates, with the same repairs and price imputation as a raw export."""
    updates_with_id = updates.where(F.isnotnull("order_id"))
    return cleaning.clean_deduplicated(updates_with_id, price_lookup).select(
        *VERSION_TYPES, *ORDER_COLUMNS
    )


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that :func:`clean_updates` drops, unmodified, with the rejection ``reason``."""
    reason = F.when(F.isnull("order_id"), "order_id").otherwise(
        cleaning.rejection_reason()
    )
    return updates.withColumn("reason", reason).where(F.isnotnull("reason"))


def get_latest_per_order(versions: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each order's latest version regardless of arrival time, with any extra aggregates over its versions."""
    return greatest_per_key(versions, ["order_id"], UPDATE_VERSION, **extra_aggs)


def get_latest_clean_orders(updates: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return the final state of each order that has a valid update, after applying the whole feed."""
    cleaned = clean_updates(
        updates, cleaning.build_price_lookup(compute_mean_prices(stored_orders))
    )
    return get_latest_per_order(cleaned).select(*ORDER_COLUMNS)


def diff_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the orders in ``after`` that are new or differ from ``before``, with their changed columns."""
    old_orders = before.select("order_id", F.struct(*ORDER_COLUMNS[1:]).alias("old"))
    is_matched = F.isnotnull("old")
    return (
        after.join(old_orders, "order_id", "left")
        .select(
            "order_id",
            F.when(is_matched, "update").otherwise("insert").alias("change_type"),
            matching_condition_names(
                {name: is_matched & _differs(name) for name in ORDER_COLUMNS[1:]}
            ).alias("changed_columns"),
            F.col("old.status").alias("old_status"),
            F.col("status").alias("new_status"),
        )
        .where("change_type = 'insert' OR size(changed_columns) > 0")
    )


def _differs(col_name: str) -> Column:
    is_distinct_sql = f"{col_name} IS DISTINCT FROM old.{col_name}"
    if col_name == "unit_price":
        return F.coalesce(
            F.expr(f"abs({col_name} - old.{col_name})") >= PRICE_TOLERANCE,
            F.expr(is_distinct_sql),
        )
    return F.expr(is_distinct_sql)


def status_transitions(updates: DataFrame) -> DataFrame:
    """Compute the count, mean duration and number of out-of-order arrivals for each status transition."""
    changes = updates.where(F.isnotnull("order_id")).select(
        "order_id", *UPDATE_VERSION, "received_at", "status"
    )
    with_previous = running(
        changes.distinct(),
        ["order_id"],
        UPDATE_VERSION,
        detect_hot_keys(changes, ["order_id"]),
        previous={"before": F.struct("status", "changed_at", "received_at")},
    )
    return (
        with_previous.where(F.isnotnull("before"))
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
            F.avg(hours_between(F.col("before.changed_at"), F.col("changed_at"))).alias(
                "mean_hours"
            ),
            F.count_if(F.col("received_at") < F.col("before.received_at")).alias(
                "out_of_order"
            ),
        )
    )
