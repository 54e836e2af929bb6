"""Date range and date spine helpers for order tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import day_of


def get_order_date_range(orders: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest order dates as literal columns; both are null if there are no orders."""
    bounds = orders.agg(
        F.min(day_of("order_date")), F.max(day_of("order_date"))
    ).first()
    start_date, end_date = (
        F.lit(day and day.isoformat()).cast("date") for day in bounds
    )
    return start_date, end_date


def build_date_spine(
    keys: DataFrame, start_date: Column, end_date: Column, date_col: str
) -> DataFrame:
    """Repeat each distinct row of ``keys`` for every date from ``start_date`` to ``end_date``, inclusive."""
    return keys.distinct().withColumn(
        date_col, F.explode(F.sequence(start_date, end_date))
    )
