"""SCD Type 2 history and point-in-time lookups for customers and products."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.keys import composite_key
from ordermill.functions.times import from_epoch
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import Lookup
from ordermill.operators.running import running
from ordermill.operators.skew import detect_hot_keys


def build_scd2_dimension(
    orders: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension with validity periods for the non-null values of ``key``.

    A version starts at each order whose attributes differ from the previous order for the same key,
    and is valid until the next version starts. Reverting to earlier values creates a new version.
    """
    orders = orders.where(F.isnotnull(key)).select(
        key, "order_date", "order_id", F.struct(*attributes).alias("attributes")
    )
    is_hot_key = detect_hot_keys(orders, [key])
    version_starts = running(
        orders,
        [key],
        ["order_date", "order_id"],
        is_hot_key,
        sums={"order_number": F.lit(1)},
        totals={"all_orders": F.lit(1)},
        previous={"before": F.col("attributes")},
    ).where("attributes IS DISTINCT FROM before")
    # In descending order, the previous row is the next version, so the lag acts as a lead.
    versions = running(
        version_starts.drop("before"),
        [key],
        [F.desc("order_number")],
        is_hot_key,
        sums={"from_the_end": F.lit(1)},
        totals={"all_versions": F.lit(1)},
        previous={"next": F.struct("order_date", "order_number")},
    )
    return versions.selectExpr(
        key,
        "CAST(all_versions - from_the_end + 1 AS int) AS version",
        "attributes.*",
        "order_date AS valid_from",
        "next.order_date AS valid_to",
        "next IS NULL AS is_current",
        "coalesce(next.order_number, all_orders + 1) - order_number AS orders",
    )


def version_key(key: str, version_col: str = "version") -> Column:
    """Return the surrogate key of a customer or product version, or null if the version is null."""
    return F.when(F.isnotnull(version_col), composite_key(key, version_col))


def assign_order_versions(
    orders: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Assign each order with a non-null ``key`` its ``version``, as numbered by :func:`build_scd2_dimension`.

    Uses a running count of changes, since the order time alone cannot distinguish versions with the same timestamp.
    """
    orders = orders.where(F.isnotnull(key)).select(
        key, "order_date", "order_id", F.struct(*attributes).alias("now")
    )
    apply_window = partial(
        running,
        keys=[key],
        order=["order_date", "order_id"],
        hot=detect_hot_keys(orders, [key]),
    )
    flagged = apply_window(orders, previous={"before": F.col("now")})
    flagged = flagged.selectExpr(
        key, "order_date", "order_id", "int(now IS DISTINCT FROM before) AS starts"
    )
    return apply_window(flagged, sums={"version": F.col("starts")}).select(
        "order_id", key, "version"
    )


def add_historical_and_current_attribute(
    facts: DataFrame, versions: DataFrame, entity: str, attribute: str, prefix: str
) -> DataFrame:
    """Enrich facts with their ``entity`` version and the historical and current values of ``attribute``."""
    key = f"{entity}_id"
    version_sk = f"{entity}_version_sk"
    current = Lookup.stored(
        versions.where("is_current").selectExpr(key, f"{attribute} AS {prefix}_now"),
        [key],
    )
    version_attributes = current.join(versions).selectExpr(
        version_sk,
        f"version AS {entity}_version",
        f"{attribute} AS {prefix}_then",
        f"{prefix}_now",
    )
    return Lookup.computed(version_attributes, [version_sk]).join(facts)


def locations_as_of(source_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Return the customer's latest complete location in ``history`` at or before each source order.

    This as-of join unions location records and orders into one timeline per customer and
    forward-fills the location, so an order never matches more than one location record.
    """
    location_events = history.dropna(
        subset=["customer_id", "customer_city", "customer_state"]
    ).selectExpr(
        "customer_id",
        "order_date AS moment",
        "false AS is_question",
        "order_id",
        "struct(customer_city AS city, customer_state AS state, order_date AS seen_at) AS location",
    )
    order_events = source_orders.select(
        "customer_id",
        from_epoch(F.col("order_epoch")).alias("moment"),
        F.lit(True).alias("is_question"),
        "order_id",
    )
    timeline = union_all([location_events, order_events])
    forward_filled = running(
        timeline,
        ["customer_id"],
        ["moment", "is_question", "order_id"],
        detect_hot_keys(timeline, ["customer_id"]),
        previous={"location": F.col("location")},
    )
    return forward_filled.where("is_question").select(
        "order_id", "customer_id", "location.*"
    )
