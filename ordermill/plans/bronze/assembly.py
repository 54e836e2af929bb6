"""Join source orders to accounts and the catalog to build the denormalized order table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import is_cancelled
from ordermill.functions.times import from_epoch, add_days
from ordermill.operators.lookup import Lookup
from ordermill.schema import CUSTOMER_ATTRIBUTES, ORDER_COLUMNS, PRODUCT_ATTRIBUTES


def assemble_orders(
    source_orders: DataFrame, accounts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the 17 order columns for orders with a matching customer and product, without cleaning."""
    customers = Lookup.stored(
        accounts.select("customer_id", *CUSTOMER_ATTRIBUTES), ["customer_id"]
    )
    products = Lookup.stored(
        catalog.select("product_id", *PRODUCT_ATTRIBUTES, "unit_price"), ["product_id"]
    )
    # Accounts can exceed the broadcast threshold, so join them first, while the rows are still narrow.
    joined = products.join(customers.join(source_orders, "inner"), "inner")
    ordered_at = from_epoch(F.col("order_epoch"))
    date_cols = {
        "order_date": ordered_at,
        "shipping_date": add_days(ordered_at, F.col("shipping_days")),
    }
    return mask_cancelled(joined.withColumns(date_cols)).select(*ORDER_COLUMNS)


def mask_cancelled(orders: DataFrame) -> DataFrame:
    """Set ``shipping_date`` and ``review`` to null for cancelled orders."""
    return orders.withColumns(
        {
            name: F.when(~is_cancelled(), F.col(name))
            for name in ("shipping_date", "review")
        }
    )


def unmatched_orders(
    source_orders: DataFrame, accounts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the orders dropped by :func:`assemble_orders`, flagging the missing customer or product."""
    orders = source_orders.select("order_id", "customer_id", "product_id")
    for table, entity in ((accounts, "customer"), (catalog, "product")):
        known_ids = table.select(
            f"{entity}_id", F.lit(False).alias(f"{entity}_missing")
        )
        orders = Lookup.stored(known_ids, [f"{entity}_id"]).join(orders)
    return (
        orders.fillna(True)
        .where("customer_missing OR product_missing")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "customer_missing",
            "product_missing",
        )
    )
