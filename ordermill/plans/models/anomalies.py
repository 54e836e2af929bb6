"""Histogram-based outlier scores for orders (Goldstein and Dengel, 2012).

Each signal assigns an order to one of a few bins, mostly by comparing it with the baseline for its
product, supplier or customer. An order's surprisal for a signal is the negative log of the fraction
of orders in bins at most twice as frequent as its own, which makes signals comparable regardless of
how many common bins they have. The anomaly score is the sum of the surprisals.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.measures import is_cancelled, lead_time_hours
from ordermill.functions.times import day_of
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize

# Ratios are binned on a log2 scale from -20 to 20; sentinel bins cover cases that have no ratio.
_MAX_LOG2_RATIO = 20
_NOT_POSITIVE = 100
_NOT_SHIPPED = 101
_SHIPPED_THOUGH_CANCELLED = 102


def anomaly_scores(orders: DataFrame) -> DataFrame:
    """Return each order's ``anomaly_score``, its top contributor (``main_signal``), and the surprisal per signal."""
    binned = materialize(_bin_orders(orders))
    signals = binned.columns[1:]
    histogram = (
        binned.unpivot([], signals, "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
        .collect()
    )

    surprisal_cols = {}
    for signal in signals:
        bin_counts = {
            row.bin: row["count"] for row in histogram if row.signal == signal
        }
        surprisals = _compute_surprisals(list(bin_counts.values()))
        by_bin = F.map_from_arrays(
            F.lit(list(bin_counts)).cast("array<int>"),
            F.lit(surprisals).cast("array<double>"),
        )
        surprisal_cols[f"{signal}_surprise"] = coalesce_zero(
            F.try_element_at(by_bin, signal)
        )

    score = sum(F.col(name) for name in surprisal_cols)
    top_contributor = F.greatest(
        *[
            F.struct(
                F.col(f"{signal}_surprise").alias("surprise"),
                F.lit(signal).alias("signal"),
            )
            for signal in signals
        ]
    )
    main_signal = F.when(score > 0, top_contributor["signal"]).alias("main_signal")
    return binned.withColumns(surprisal_cols).select(
        "order_id", score.alias("anomaly_score"), main_signal, *surprisal_cols
    )


def _compute_surprisals(bin_counts: list[int]) -> list[float]:
    tail_counts = [
        sum(other for other in bin_counts if other <= 2 * count) for count in bin_counts
    ]
    return [math.log(sum(bin_counts) / tail_count) for tail_count in tail_counts]


def _bin_orders(orders: DataFrame) -> DataFrame:
    orders = orders.select(
        *(
            "order_id",
            "order_date",
            "customer_id",
            "product_id",
            "supplier",
            "quantity",
            "unit_price",
        ),
        day_of("order_date").alias("day"),
        lead_time_hours().alias("hours"),
        is_cancelled().alias("is_cancelled"),
    )
    products = orders.groupBy("product_id").agg(
        F.avg(F.log2("unit_price")).alias("usual_price")
    )
    suppliers = orders.groupBy("supplier").agg(
        F.avg(F.log2("hours")).alias("usual_hours")
    )
    customers = _compute_customer_baselines(orders)
    for baseline, join_keys in (
        (products, ["product_id"]),
        (suppliers, ["supplier"]),
        (customers, ["customer_id", "day"]),
    ):
        orders = Lookup.computed(baseline, join_keys).join(orders)

    shipping_bin = (
        F.when(
            F.col("is_cancelled"),
            F.when(F.isnotnull("hours"), _SHIPPED_THOUGH_CANCELLED),
        )
        .when(F.isnull("hours"), _NOT_SHIPPED)
        .otherwise(_rounded_log2_ratio("hours", "usual_hours"))
    )
    return orders.select(
        "order_id",
        _rounded_log2_ratio("unit_price", "usual_price").alias("price"),
        _rounded_log2_ratio("quantity", "usual_quantity").alias("quantity"),
        shipping_bin.alias("shipping"),
        F.hour("order_date").alias("hour"),
        _rounded_log2_ratio("daily_orders", "usual_daily_orders").alias("burst"),
    )


def _compute_customer_baselines(orders: DataFrame) -> DataFrame:
    """Count orders per customer and day, and add the customer's log2 baselines for quantity and daily orders."""
    daily_stats = orders.groupBy("customer_id", "day").agg(
        F.count("*").alias("daily_orders"),
        F.avg(F.log2("quantity")).alias("usual_quantity"),
    )
    customer_window = Window.partitionBy("customer_id")
    return daily_stats.withColumns(
        {
            "usual_quantity": F.avg("usual_quantity").over(customer_window),
            "usual_daily_orders": F.avg(F.log2("daily_orders")).over(customer_window),
        }
    )


def _rounded_log2_ratio(value_col: str, log2_baseline_col: str) -> Column:
    """Return the rounded, clamped log2 ratio of a value to its baseline, or a sentinel bin for non-positive values."""
    log2_ratio = F.rint(F.log2(value_col) - F.col(log2_baseline_col))
    clamped = (
        F.signum(log2_ratio) * F.least(F.abs(log2_ratio), F.lit(_MAX_LOG2_RATIO))
    ).cast("int")
    return F.when(F.col(value_col) <= 0, _NOT_POSITIVE).otherwise(clamped)
