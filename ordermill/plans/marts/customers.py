"""Customer marts: value segmentation, retention, order history and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import amount, amount_cents
from ordermill.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    epoch_micros,
    month_number,
    month_of,
)
from ordermill.operators import quantiles
from ordermill.operators.components import connected_components, build_star_edges
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import Lookup
from ordermill.operators.picking import least_per_key
from ordermill.operators.running import running, running_overall
from ordermill.operators.skew import detect_hot_keys
from ordermill.plans.marts.calendar import get_order_date_range
from ordermill.sources.scratch import materialize

# A customer is class A if higher-ranked customers account for less than 80% of total value, or B if less than 95%.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

_RECENT_MICROS = 30 * SECONDS_PER_DAY * 1_000_000


def _filter_known_customers(orders: DataFrame) -> DataFrame:
    return orders.where(F.isnotnull("customer_id"))


def customer_activity(orders: DataFrame, spend_agg: Column) -> DataFrame:
    """Compute each customer's recency in days (as of the table's latest order), order count and ``spend_agg``."""
    _, end_date = get_order_date_range(orders)
    recency = F.datediff(end_date, F.max(day_of("order_date"))).alias("recency_days")
    return (
        _filter_known_customers(orders)
        .groupBy("customer_id")
        .agg(recency, F.count("*").alias("orders"), spend_agg)
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 by quintile of recency, frequency and monetary value (RFM).

    A score rises by one for each 20% of customers that rank strictly lower, i.e. each quintile cutoff exceeded.
    Twelve exact cutoffs therefore replace three global rankings, and ties get equal scores.
    """
    customers = materialize(
        customer_activity(orders, F.sum(amount_cents()).alias("value_cents"))
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("value_cents"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = dict(
        quantiles.cumulative_distribution(unpivoted, ["score"], F.col("merit"))
        .groupBy("score")
        .agg(F.array(*[quantiles.percentile(percent) for percent in (20, 40, 60, 80)]))
        .collect()
    )
    return customers.withColumns(
        {
            score: sum(
                (
                    (value > quintile).cast("int")
                    for quintile in quintiles.get(score, [])
                ),
                F.lit(1),
            )
            for score, value in metrics.items()
        }
    )


def value_pareto(orders: DataFrame) -> DataFrame:
    """Rank customers with positive total spend by that spend, adding cumulative share and ABC class."""
    customer_totals = (
        _filter_known_customers(orders)
        .groupBy("customer_id")
        .agg(F.sum(amount_cents()).alias("value_cents"))
    )
    value = F.col("value_cents")
    ranked = running_overall(
        customer_totals.where(value > 0),
        [value.desc(), "customer_id"],
        sums={"position": F.lit(1), "through": value},
        totals={"total": value},
    )

    def is_prior_share_below(percent: int) -> Column:
        return (F.col("through") - value).cast("decimal(19)") * 100 < F.col(
            "total"
        ).cast("decimal(19)") * percent

    abc_class = (
        F.when(is_prior_share_below(CLASS_A_PERCENT), "A")
        .when(is_prior_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    share = (F.col("through") / F.col("total")).alias("cumulative_share")
    return ranked.select(
        "customer_id", value, "position", share, abc_class.alias("abc_class")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    active_months = (
        _filter_known_customers(orders)
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(F.sum(amount()).alias("revenue"))
    )
    # In both windows, each partition has at most one row per month.
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Compute customer history metrics for each order.

    Returns the sequence number, days since the previous order, cumulative units, order count in the
    prior 30 days, and whether this is the customer's first purchase of the product.
    """
    orders = _filter_known_customers(orders).select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        day_of("order_date").alias("day"),
        epoch_micros(F.col("order_date")).alias("moment"),
    )
    is_hot_key = detect_hot_keys(orders, ["customer_id"])
    if is_hot_key is None:
        sequenced = _sequence_by_windows(orders)
    else:
        sequenced = union_all(
            [
                _sequence_by_windows(orders.where(~is_hot_key)),
                _sequence_by_slices(orders.where(is_hot_key)),
            ]
        )
    return sequenced.select(
        "order_id",
        "customer_id",
        "order_number",
        F.datediff("day", "previous_day").alias("days_since_previous"),
        "units_so_far",
        (F.col("orders_before") - F.col("orders_long_before")).alias(
            "orders_prior_30d"
        ),
        F.when(F.isnotnull("product_id"), F.col("is_first")).alias("first_of_product"),
    )


def _sequence_by_windows(orders: DataFrame) -> DataFrame:
    """Compute order sequence metrics with window functions in a single shuffle.

    The 30-day order count is derived from two cumulative counts, since a sliding window count is quadratic.
    """
    time_window = Window.partitionBy("customer_id").orderBy("moment")
    sequence_window = time_window.orderBy("moment", "order_id")
    cumulative_window = sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    return orders.withColumns(
        {
            "order_number": F.count("*").over(cumulative_window),
            "units_so_far": F.sum("quantity").over(cumulative_window),
            "previous_day": F.lag("day").over(sequence_window),
            "orders_before": F.count("*").over(
                time_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "orders_long_before": F.count("*").over(
                time_window.rangeBetween(Window.unboundedPreceding, -_RECENT_MICROS - 1)
            ),
        }
    ).withColumn(
        "is_first",
        F.row_number().over(sequence_window.partitionBy("customer_id", "product_id"))
        == 1,
    )


def _sequence_by_slices(orders: DataFrame) -> DataFrame:
    """Compute order sequence metrics for hot keys: customers with too many orders for one task.

    Each order adds two marker rows to its customer's timeline, one just before its timestamp and one just
    before its 30-day lookback window. The running count at a marker is the number of earlier orders.
    """
    stack_expr = f"stack(3, 0, moment - {_RECENT_MICROS}, 1, moment, 2, moment) AS (stop, moment)"
    is_order = F.col("stop") == 2
    timeline = running(
        orders.selectExpr(
            "order_id", "customer_id", "product_id", "quantity", "day", stack_expr
        ),
        ["customer_id"],
        ["moment", "stop", "order_id"],
        hot=F.lit(True),
        sums={
            "order_number": is_order.cast("int"),
            "units_so_far": F.when(is_order, F.col("quantity")).otherwise(0),
        },
        previous={"previous_day": F.when(is_order, F.col("day"))},
    )
    sequenced = timeline.groupBy("order_id", "customer_id", "product_id", "day").agg(
        *[
            F.max_by(name, "stop").alias(name)
            for name in ("order_number", "units_so_far", "previous_day")
        ],
        F.max(F.when(F.col("stop") == 1, F.col("order_number"))).alias("orders_before"),
        F.min("order_number").alias("orders_long_before"),
    )
    first_orders = least_per_key(
        orders.drop("quantity", "day"),
        ["customer_id", "product_id"],
        ["moment", "order_id"],
    )
    return sequenced.join(
        first_orders.selectExpr("order_id", "true AS is_first"), "order_id", "left"
    ).fillna(False)


def identity_clusters(orders: DataFrame) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by shared email addresses."""
    customer_emails = materialize(
        _filter_known_customers(orders)
        .select("customer_id", "customer_email")
        .distinct()
    )
    components = connected_components(
        build_star_edges(customer_emails, "customer_id", "customer_email")
    )
    # Customers sharing an email are in the same cluster, so count each email once, under its lowest customer id.
    emails = customer_emails.groupBy("customer_email").agg(
        F.min("customer_id").alias("customer_id"), F.lit(1).alias("emails")
    )
    customers = materialize(
        union_all([customer_emails, emails])
        .groupBy("customer_id")
        .agg(F.count("emails").alias("emails"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
    )
    linked = customers.where(F.isnotnull("component"))
    clusters = linked.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum("emails").alias("cluster_emails"),
    )
    singletons = customers.where(F.isnull("component")).selectExpr(
        "customer_id",
        "customer_id AS cluster_id",
        "1L AS cluster_size",
        "emails AS cluster_emails",
    )
    return singletons.unionByName(
        Lookup.computed(clusters, ["component"])
        .join(linked)
        .select(*singletons.columns)
    )
