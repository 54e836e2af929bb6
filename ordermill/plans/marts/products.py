"""Product marts: market basket analysis and PageRank over purchase sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.operators.baskets import frequent_pairs, frequent_itemsets
from ordermill.operators.pagerank import pagerank
from ordermill.operators.running import running
from ordermill.operators.skew import detect_hot_keys
from ordermill.sources.scratch import materialize


def filter_known_purchases(orders: DataFrame) -> DataFrame:
    """Keep orders with non-null customer and product ids."""
    return orders.where("customer_id IS NOT NULL AND product_id IS NOT NULL")


def _build_baskets(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct (basket, item) rows and the basket count, with one basket for all of a customer's purchases."""
    basket_items = materialize(
        filter_known_purchases(orders)
        .selectExpr("customer_id AS basket", "product_id AS item")
        .distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()


def copurchase_pairs(orders: DataFrame, min_customers: int = 3) -> DataFrame:
    """Find product pairs with at least ``min_customers`` buyers in common, and compute their lift."""
    basket_items, customer_count = _build_baskets(orders)
    pairs = frequent_pairs(basket_items, min_customers)
    product_pairs = pairs.toDF(
        "product_a", "product_b", "customers_both", "customers_a", "customers_b"
    )
    lift_denominator = F.col("customers_a").cast("double") * F.col("customers_b")
    return product_pairs.withColumn(
        "lift", F.col("customers_both") * float(customer_count) / lift_denominator
    )


def frequent_bundles(
    orders: DataFrame, min_percent: int = 1, min_customers: int = 10
) -> DataFrame:
    """Find itemsets of two or more products whose support meets both ``min_percent`` and ``min_customers``."""
    basket_items, customer_count = _build_baskets(orders)
    min_support_count = max(min_customers, -(-customer_count * min_percent // 100))
    return frequent_itemsets(basket_items, min_support_count).select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("customers"),
        (F.col("baskets") / customer_count).alias("support"),
    )


def purchase_pagerank(orders: DataFrame) -> DataFrame:
    """Compute product PageRank, with edges between a customer's consecutive purchases of different products."""
    purchases = filter_known_purchases(orders).select(
        "customer_id", "order_date", "order_id", F.col("product_id").alias("target")
    )
    transitions = running(
        purchases,
        ["customer_id"],
        ["order_date", "order_id"],
        detect_hot_keys(purchases, ["customer_id"]),
        previous={"source": F.col("target")},
    )
    # First purchases and self-loops have zero weight, but are kept so that every product appears as a target.
    edges = materialize(
        transitions.groupBy("source", "target").agg(
            F.count_if(F.expr("source != target")).alias("weight")
        )
    )
    products = materialize(
        edges.selectExpr(
            "stack(2, target, weight, NULL, source, NULL, weight) AS (node, in_weight, out_weight)"
        )
        .where(F.isnotnull("node"))
        .groupBy("node")
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("in_weight", "out_weight")
            ]
        )
    )
    return products.join(
        pagerank(products, edges.where("weight > 0")), "node"
    ).withColumnRenamed("node", "product_id")
