"""Gold queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans.bronze.queries import export_as_csv
from ordermill.plans.gold import audit, history, jobs, star
from ordermill.plans.silver.cleaning import clean_orders
from ordermill.plans.silver.updates import get_latest_clean_orders
from ordermill.schema import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from ordermill.sources.scratch import new_folder
from ordermill.sources.tables import load_table


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "silver_orders")


def gold_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per order, with six hashed dimension keys and the total amount."""
    return star.build_facts(_load_silver(spark, data_dir))


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct order and shipping dates."""
    return star.DIM_DATE.build(_load_silver(spark, data_dir))


def gold_dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order status dimension from all observed values, including unrecognized ones."""
    return star.DIM_ORDER_STATUS.build(_load_silver(spark, data_dir))


def gold_dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method dimension from all observed values, including unrecognized ones."""
    return star.DIM_PAYMENT_METHOD.build(_load_silver(spark, data_dir))


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per product and attribute combination."""
    return star.DIM_PRODUCT.build(_load_silver(spark, data_dir))


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per customer and attribute combination, with a location foreign key."""
    return star.DIM_CUSTOMER.build(_load_silver(spark, data_dir))


def gold_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with a composite key of city and state."""
    return star.DIM_LOCATION.build(_load_silver(spark, data_dir))


def gold_publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job from silver CSV to seven Parquet tables, and count the rows and keys written."""
    output_dir = new_folder(spark, "gold")
    jobs.publish_star(
        spark, export_as_csv(spark, data_dir, "silver_orders"), output_dir
    )
    return audit.count_keys(jobs.read_star(spark, output_dir))


def gold_foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and check each foreign key for nulls, orphans and multiple matches."""
    output_dir = new_folder(spark, "gold")
    jobs.write_star(_load_silver(spark, data_dir), output_dir)
    return audit.foreign_key_audit(jobs.read_star(spark, output_dir))


def gold_dim_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with duplicate dimension keys caused by attribute changes."""
    return audit.key_violations(_load_silver(spark, data_dir))


def gold_dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer dimension with validity periods and one current row per customer."""
    return history.build_scd2_dimension(
        _load_silver(spark, data_dir), "customer_id", CUSTOMER_ATTRIBUTES
    )


def gold_dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 product dimension with validity periods and one current row per product."""
    return history.build_scd2_dimension(
        _load_silver(spark, data_dir), "product_id", PRODUCT_ATTRIBUTES
    )


def gold_publish_history_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish facts with point-in-time customer and product keys, and return historical and current attributes."""
    output_dir = new_folder(spark, "gold")
    jobs.publish_history_star(_load_silver(spark, data_dir), output_dir)
    facts, customers, products = jobs.read_history_star(spark, output_dir)
    facts = history.add_historical_and_current_attribute(
        facts, customers, "customer", "customer_state", "state"
    )
    facts = history.add_historical_and_current_attribute(
        facts, products, "product", "category", "category"
    )
    version_cols = [
        "customer_version",
        "customer_version_sk",
        "product_version",
        "product_version_sk",
    ]
    attribute_cols = ["state_then", "state_now", "category_then", "category_now"]
    return facts.select("order_id", *version_cols, *attribute_cols, "total_amount")


def gold_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the journal of daily restatements to monthly order counts and revenue."""
    journal_dir = new_folder(spark, "restatements")
    jobs.publish_restatements(
        _load_silver(spark, data_dir),
        load_table(spark, data_dir, "order_updates"),
        journal_dir,
    )
    return spark.read.parquet(journal_dir)


def orders_location_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer's location as of each source order, based on the available history."""
    return history.locations_as_of(
        load_table(spark, data_dir, "source_orders"), _load_silver(spark, data_dir)
    )


def gold_append_dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dimensions from silver, append new members from the cleaned export, and count rows before and after."""
    output_dir = new_folder(spark, "gold")
    counts_before = jobs.extend_dimensions(
        spark, _load_silver(spark, data_dir), output_dir
    )
    jobs.extend_dimensions(
        spark, clean_orders(load_table(spark, data_dir, "raw_orders")), output_dir
    )
    tables = jobs.read_star(spark, output_dir)
    rows_before = F.map_from_arrays(
        F.lit(list(counts_before)), F.lit(list(counts_before.values()))
    )[F.col("table_name")]
    return audit.count_rows({name: tables[name] for name in counts_before}).select(
        "table_name",
        rows_before.cast("bigint").alias("rows_before"),
        (F.col("row_count") - rows_before).alias("rows_added"),
        F.col("row_count").alias("rows_after"),
    )


def gold_refresh_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts by month, overwrite the partitions affected by the change feed, and return monthly totals."""
    stored_orders = _load_silver(spark, data_dir)
    facts = jobs.MonthlyFacts(spark, new_folder(spark, "facts"))
    facts.rebuild(stored_orders)
    rewritten = facts.refresh(
        get_latest_clean_orders(
            load_table(spark, data_dir, "order_updates"), stored_orders
        )
    )
    return (
        facts.read()
        .groupBy("order_month")
        .agg(
            F.count("*").alias("fact_rows"), F.sum("total_amount").alias("total_amount")
        )
        .withColumn("rewritten", F.col("order_month").isin(rewritten))
    )
