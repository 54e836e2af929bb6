"""Order-level measures, shared so that all jobs use the same definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.times import hours_between
from ordermill.schema import CANCELLED

# Shipping SLA, measured from the time an order is placed.
SHIPPING_LIMIT_DAYS = 7
SHIPPING_LIMIT_HOURS = SHIPPING_LIMIT_DAYS * 24


def amount() -> Column:
    """Return quantity times unit price, unrounded, or null if the price is missing."""
    return F.col("quantity") * F.col("unit_price")


def amount_cents() -> Column:
    """Return the amount in integer cents, or 0 if the price is missing. Exact sums keep rankings deterministic."""
    return F.coalesce(F.floor(amount() * 100 + 0.5), F.lit(0))


def is_cancelled() -> Column:
    return F.col("status").eqNullSafe(CANCELLED)


def lead_time_hours() -> Column:
    """Return the hours from order to shipment, or null if the order has not shipped."""
    return hours_between(F.col("order_date"), F.col("shipping_date"))
