"""Estimate an order's unit price from the prices paid around the same time.

List prices stay constant for months and then change abruptly, while paid prices include discounts and
outliers from data entry errors. All three bias the mean. The time-weighted mode of the product's
prices around the order date is robust to them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import day_of
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize_with_metrics

PERIOD_DAYS = 14
# A price contributes to this many periods before and after its own, with its weight halving per period.
NEIGHBOR_PERIODS = 4


def _period() -> Column:
    return F.floor(F.unix_date(day_of("order_date")) / PERIOD_DAYS).alias("period")


def estimate_prices(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Add an ``estimated_price`` to ``orders``, based on the positive prices in ``history``.

    If no nearby period has a price, fall back to the product's geometric mean, then to the global geometric mean.
    """
    geometric_mean = F.exp(F.sum(F.ln("unit_price") * F.col("count")) / F.sum("count"))
    price_counts = (
        history.where(F.col("unit_price") > 0)
        .groupBy("product_id", _period(), "unit_price")
        .count()
    )
    price_counts, metrics = materialize_with_metrics(price_counts, price=geometric_mean)

    period_modes = (
        price_counts.withColumn(
            "step",
            F.explode(F.sequence(F.lit(-NEIGHBOR_PERIODS), F.lit(NEIGHBOR_PERIODS))),
        )
        .groupBy(
            "product_id",
            (F.col("period") + F.col("step")).alias("period"),
            "unit_price",
        )
        .agg(F.sum(F.col("count") * F.pow(F.lit(0.5), F.abs("step"))).alias("votes"))
        .groupBy("product_id", "period")
        .agg(F.max(F.struct("votes", "unit_price"))["unit_price"].alias("nearby_price"))
    )
    product_means = price_counts.groupBy("product_id").agg(
        geometric_mean.alias("product_price")
    )

    joined = Lookup.computed(period_modes, ["product_id", "period"]).join(
        orders.select("*", _period())
    )
    joined = Lookup.computed(product_means, ["product_id"]).join(joined)
    estimate = F.coalesce("nearby_price", "product_price", F.lit(metrics["price"]))
    return joined.select(*orders.columns, estimate.alias("estimated_price"))


def estimate_on_holdout_days(orders: DataFrame, every_nth_day: int = 5) -> DataFrame:
    """Estimate missing prices, plus the prices on every n-th day of the month, which are held out for validation."""
    valid_orders = orders.select(
        "order_id", "product_id", "order_date", "unit_price"
    ).dropna(subset=["product_id", "order_date"])
    is_holdout = F.dayofmonth("order_date").isin(
        *range(every_nth_day, 32, every_nth_day)
    )
    return estimate_prices(
        valid_orders.where(~is_holdout),
        valid_orders.where(is_holdout | F.isnull("unit_price")),
    )
