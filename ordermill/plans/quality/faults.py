"""Cross-row anomaly detection for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import seconds_between
from ordermill.operators import quantiles
from ordermill.operators.lookup import Lookup
from ordermill.operators.running import running, running_overall
from ordermill.operators.skew import detect_hot_keys


def price_outliers(orders: DataFrame, factor: float = 3) -> DataFrame:
    """Find orders priced more than ``factor`` times above or below their product's exact median, if it is positive."""
    priced_orders = orders.select("order_id", "product_id", "unit_price").dropna(
        subset=["product_id", "unit_price"]
    )
    medians = (
        quantiles.cumulative_distribution(
            priced_orders, ["product_id"], F.col("unit_price")
        )
        .groupBy("product_id")
        .agg(quantiles.median().alias("median_price"))
        .where("median_price > 0")
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        Lookup.computed(medians, ["product_id"])
        .join(priced_orders, "inner")
        .where((price > median * factor) | (price < median / factor))
        .select(
            "order_id", "product_id", price, median, (price / median).alias("ratio")
        )
    )


def double_submissions(orders: DataFrame, within_seconds: float = 600) -> DataFrame:
    """Find orders placed at most ``within_seconds`` after one with the same customer, product and quantity."""
    purchase_keys = ["customer_id", "product_id", "quantity"]
    orders = orders.dropna(subset=["customer_id", "product_id"]).select(
        *purchase_keys, "order_date", "order_id"
    )
    with_previous = running(
        orders,
        purchase_keys,
        ["order_date", "order_id"],
        detect_hot_keys(orders, purchase_keys),
        previous={"before": F.struct("order_id", "order_date")},
    )
    return with_previous.select(
        "order_id",
        F.col("before.order_id").alias("previous_order_id"),
        "customer_id",
        "product_id",
        seconds_between(F.col("before.order_date"), F.col("order_date")).alias(
            "gap_seconds"
        ),
    ).where(F.col("gap_seconds") <= within_seconds)


def order_id_gaps(orders: DataFrame) -> DataFrame:
    """Find the ranges of missing IDs between the minimum and maximum order ID.

    IDs are first packed into 64-bit bitmaps, one bit per ID. This deduplicates them and, for a dense
    sequence, cuts the rows to shuffle and sort by a factor of 64. Missing IDs are never enumerated.
    """
    bitmaps = (
        orders.where(F.isnotnull("order_id"))
        .groupBy(F.expr("order_id & -64").alias("base"))
        .agg(
            F.expr("bit_or(shiftleft(1L, CAST(order_id & 63 AS int)))").alias("bits"),
            F.max("order_id").alias("last"),
        )
    )
    return (
        running_overall(bitmaps, ["base"], previous={"last": F.col("last")})
        .selectExpr(
            "last",
            "transform(filter(sequence(0, 63), n -> getbit(bits, n) = 1), n -> base + n) AS ids",
        )
        .selectExpr(
            "inline(arrays_zip(array_prepend(ids, last), ids)) AS (before, after)"
        )
        .where("before < after - 1")
        .selectExpr(
            "before + 1 AS gap_start",
            "after - 1 AS gap_end",
            "after - 1 - before AS missing_ids",
        )
    )
