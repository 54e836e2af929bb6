"""Quality gate for update batches, using the suite's two tolerance checks, and arrival latency metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import day_of, hours_between
from ordermill.operators import quantiles
from ordermill.operators.expectations import within_tolerance
from ordermill.plans.quality.suite import DATE_CHECK, PRICE_CHECK


def tolerance_counts() -> list[Column]:
    """Return aggregate expressions for the update count and each check's evaluated and failed row counts."""
    return [
        F.count("*").alias("updates"),
        F.count_if(F.expr(PRICE_CHECK.evaluated)).alias("priced"),
        F.count_if(F.expr(PRICE_CHECK.unexpected)).alias("bad_prices"),
        F.count_if(F.expr(DATE_CHECK.evaluated)).alias("shipped"),
        F.count_if(F.expr(DATE_CHECK.unexpected)).alias("bad_dates"),
    ]


def is_tolerable() -> Column:
    """Return whether the counts from :func:`tolerance_counts` are within tolerance for both checks."""
    prices_pass = within_tolerance(
        F.col("bad_prices"), F.col("priced"), PRICE_CHECK.mostly
    )
    return prices_pass & within_tolerance(
        F.col("bad_dates"), F.col("shipped"), DATE_CHECK.mostly
    )


def daily_deliveries(updates: DataFrame) -> DataFrame:
    """Add ``received_day`` and deduplicate updates by ``update_id`` within each day."""
    return updates.withColumn("received_day", day_of("received_at")).dropDuplicates(
        ["update_id", "received_day"]
    )


def daily_verdicts(deliveries: DataFrame) -> DataFrame:
    """Return the failure counts for each daily batch and whether it passes the gate (``released``)."""
    return (
        deliveries.groupBy("received_day")
        .agg(*tolerance_counts())
        .withColumn("released", is_tolerable())
    )


def daily_delays(deliveries: DataFrame, late_after_hours: float = 24) -> DataFrame:
    """Compute exact percentiles of change-to-arrival latency, in hours, for each daily batch."""
    delays = quantiles.cumulative_distribution(
        deliveries,
        ["received_day"],
        hours_between(F.col("changed_at"), F.col("received_at")),
    )
    return delays.groupBy("received_day").agg(
        F.sum("count").alias("updates"),
        *[
            quantiles.percentile(percent).alias(f"p{percent}_hours")
            for percent in (50, 99)
        ],
        F.max("value").alias("max_hours"),
        quantiles.count_rows_above(late_after_hours).alias("late_updates"),
    )
