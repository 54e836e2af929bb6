"""Forecast daily orders per category.

The forecast is level x weekday factor x category share. Weekday factors and the level are estimated
across all categories, which is far less noisy than a single category's low daily counts. The level
is a median, so a week of sales campaigns does not inflate the forecast for the following weeks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.times import day_of
from ordermill.operators.frames import union_all
from ordermill.plans.marts.calendar import build_date_spine, get_order_date_range
from ordermill.sources.scratch import materialize

LEVEL_DAYS = 84
SHARE_HALF_LIFE_DAYS = 90


def backtest_demand(orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast the table's last ``horizon_days`` days from earlier data and return forecasts alongside actuals."""
    _, last_day = get_order_date_range(orders)
    cutoff_date = F.date_sub(last_day, horizon_days)
    categorised = orders.where(F.isnotnull("category"))
    daily_counts = materialize(
        categorised.groupBy("category", day_of("order_date").alias("order_day")).count()
    )
    forecast = forecast_demand(
        daily_counts.where(F.col("order_day") <= cutoff_date), cutoff_date, horizon_days
    )
    return forecast.join(daily_counts, ["category", "order_day"], "left").select(
        "category",
        "order_day",
        coalesce_zero("count").alias("actual_orders"),
        "forecast_orders",
    )


def forecast_demand(
    daily_counts: DataFrame, cutoff_date: Column, horizon_days: int
) -> DataFrame:
    """Compute ``forecast_orders`` for the days after ``cutoff_date`` from a ``count`` per category and order day."""
    age = F.datediff(cutoff_date, "order_day")
    decayed_count = F.sum(
        F.col("count") * F.pow(F.lit(0.5), age / SHARE_HALF_LIFE_DAYS)
    )
    weights = daily_counts.groupBy("category").agg(decayed_count.alias("weight"))
    shares = weights.select(
        "category",
        F.try_divide("weight", daily_counts.agg(decayed_count).scalar()).alias("share"),
    )

    date_range = daily_counts.agg(
        F.sequence(F.min("order_day"), cutoff_date).alias("days")
    )
    totals = union_all(
        [daily_counts, date_range.select(F.explode("days").alias("order_day"))]
    ).groupBy("order_day")
    totals = materialize(
        totals.agg(coalesce_zero(F.sum("count")).alias("orders")).withColumn(
            "weekday", F.weekday("order_day")
        )
    )
    weekday_means = totals.groupBy("weekday").agg(F.avg("orders").alias("usual"))
    recent_totals = totals.where(age < LEVEL_DAYS).join(weekday_means, "weekday")
    level = recent_totals.agg(F.median(F.try_divide("orders", "usual"))).scalar()
    weekday_factor = F.coalesce("usual", totals.agg(F.avg("orders")).scalar())

    return (
        build_date_spine(
            shares,
            F.date_add(cutoff_date, 1),
            F.date_add(cutoff_date, horizon_days),
            "order_day",
        )
        .withColumn("weekday", F.weekday("order_day"))
        .join(weekday_means, "weekday", "left")
        .select(
            "category",
            "order_day",
            coalesce_zero(level * weekday_factor * F.col("share")).alias(
                "forecast_orders"
            ),
        )
    )
