"""Report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.bloom import BloomFilter
from ordermill.plans.marts import customers, products, sales, shipping, sketches
from ordermill.sources.scratch import new_folder
from ordermill.sources.tables import load_table, replace_table


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "silver_orders")


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios per category."""
    return sales.monthly_growth(_load_silver(spark, data_dir))


def daily_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per category, with rolling seven-day and year-to-date totals."""
    return sales.daily_trend(_load_silver(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and quarter."""
    return sales.top_products(_load_silver(spark, data_dir))


def payment_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by year, payment method and status, with all subtotals."""
    return sales.payment_status_cube(_load_silver(spark, data_dir))


def location_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by each customer's current city and state, including a grand total."""
    return sales.location_rollup(_load_silver(spark, data_dir))


def order_ship_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by order weekday and shipping weekday."""
    return shipping.weekday_matrix(_load_silver(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of shipping lead time by state and month."""
    return shipping.lead_times(_load_silver(spark, data_dir))


def unshipped_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unshipped orders per supplier."""
    return shipping.daily_backlog(_load_silver(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's yearly sales, product and customer counts, and cancellation, late and review rates."""
    return shipping.supplier_scorecard(_load_silver(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(_load_silver(spark, data_dir))


def customer_value_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total spend and assign ABC classes by cumulative share."""
    return customers.value_pareto(_load_silver(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(_load_silver(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, adding days since the previous order, recent activity and cumulative units."""
    return customers.order_sequence(_load_silver(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked by shared email addresses."""
    return customers.identity_clusters(_load_silver(spark, data_dir))


def product_copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least three buyers in common, and compute their lift."""
    return products.copurchase_pairs(_load_silver(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products as candidates for bundles."""
    return products.frequent_bundles(_load_silver(spark, data_dir))


def product_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product PageRank over customers' purchase sequences."""
    return products.purchase_pagerank(_load_silver(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer sketches per category and month, and use them to estimate distinct buyers at each level."""
    buyer_sketches = replace_table(
        sketches.build_buyer_sketches(_load_silver(spark, data_dir)),
        new_folder(spark, "buyers"),
    )
    return sketches.estimate_distinct_buyers(buyer_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the order amount for each category."""
    return sketches.amount_quantiles(_load_silver(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: order, customer and product ids that appear in at least 1% of raw export rows."""
    return sketches.find_heavy_hitters(
        load_table(spark, data_dir, "raw_orders"),
        ["order_id", "customer_id", "product_id"],
    )


def approx_known_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of stored order ids, and use only the filter to flag updates as new or possibly stored."""
    filter_dir = new_folder(spark, "stored-ids")
    BloomFilter.of(_load_silver(spark, data_dir), "order_id").save(filter_dir)
    return sketches.flag_possibly_stored(
        load_table(spark, data_dir, "order_updates"),
        BloomFilter.load(spark, filter_dir),
    )
