"""Approximate aggregations using bounded-size sketches, for cases where an exact result is not worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.measures import amount
from ordermill.functions.times import month_of
from ordermill.operators.bloom import BloomFilter
from ordermill.operators.frames import union_all

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch of this size has a count error below 0.1% of the rows.
_KEYS_TRACKED = 4000


def build_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month. Sketches merge without rescanning the orders."""
    return (
        orders.where(F.isnotnull("customer_id"))
        .groupBy("category", month_of("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _HLL_REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, per category, and in total."""
    approx_buyers = coalesce_zero(
        F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    ).alias("approx_customers")
    grouping_sets = {
        "month": ["category", "order_month"],
        "category": ["category"],
        "total": [],
    }
    return union_all(
        sketches.groupBy(*keys)
        .agg(coalesce_zero(F.sum("orders")).alias("orders"), approx_buyers)
        .select(F.lit(level).alias("level"), "*")
        for level, keys in grouping_sets.items()
    )


def amount_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of the order amount per category."""
    quantiles = F.percentile_approx(
        amount(), [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        orders.where(F.isnotnull("unit_price"))
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("amounts"),
        )
        .select("category", "orders", F.explode("amounts").alias("percent", "amount"))
        .select("category", "percent", "orders", "amount")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of each id column's non-null rows, in a single scan.

    Values slightly below ``min_share`` may also be reported, but none below half of it.
    """
    threshold = 0.75 * min_share
    # At most 1 / threshold values can reach the threshold; reserve one extra slot for null.
    top_k = int(1 / threshold) + 1
    max_tracked = max(_KEYS_TRACKED, 30 * top_k)
    summaries = df.selectExpr(
        *[
            f"struct(count({name}) AS total, approx_top_k({name}, {top_k}, {max_tracked}) AS top) AS {name}"
            for name in columns
        ]
    )
    return (
        summaries.unpivot([], list(columns), "column_name", "summary")
        .selectExpr(
            "column_name",
            "inline(summary.top) AS (key_value, approx_rows)",
            "summary.total AS total_rows",
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= F.col("total_rows") * threshold)
        )
    )


def flag_possibly_stored(updates: DataFrame, stored_ids: BloomFilter) -> DataFrame:
    """Count distinct updates per order and flag orders that may already be stored, according to the Bloom filter."""
    per_order = updates.where(F.isnotnull("order_id")).groupBy("order_id")
    return stored_ids.probe(
        per_order.agg(F.count_distinct("update_id").alias("updates")),
        "order_id",
        "maybe_stored",
    )
