"""Silver queries over a folder of input tables."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.functions.times import day_of, epoch_micros, month_of
from ordermill.operators.batches import split_by_arrival
from ordermill.plans.bronze.queries import export_as_csv
from ordermill.plans.silver import audit, cleaning, updates
from ordermill.plans.silver.jobs import (
    MergedOrders,
    clean_bronze,
    clean_delivery,
    quarantine_rejected,
    write_cleaned,
)
from ordermill.runner import side_by_side
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources import compaction, files
from ordermill.sources.deliveries import unpack_lines
from ordermill.sources.order_files import read_orders
from ordermill.sources.partitioned import monthly_orders
from ordermill.sources.scratch import new_folder, materialize
from ordermill.sources.tables import load_table

MERGE_BATCHES = 3

_MONTH_DAYS = 31


def silver_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job from bronze CSV to silver CSV and return the written orders."""
    silver_dir = new_folder(spark, "silver")
    clean_bronze(spark, export_as_csv(spark, data_dir, "raw_orders"), silver_dir)
    return read_orders(spark, silver_dir)


def silver_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean delivered CSV files with differing headers, keeping each order's lineage and extra fields."""
    delivery_dir = new_folder(spark, "delivery")
    silver_dir = new_folder(spark, "silver")
    unpack_lines(load_table(spark, data_dir, "order_csv_lines"), delivery_dir)
    clean_delivery(spark, delivery_dir, silver_dir)
    return spark.read.parquet(files.join(silver_dir, "orders")).select(
        *ORDER_COLUMNS, "file_name", "line_no", "extras"
    )


def silver_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders as daily files, compact them, and report row and file counts per month."""
    table = monthly_orders(spark, new_folder(spark, "silver"))
    orders = load_table(spark, data_dir, "silver_orders").withColumn(
        "order_month", month_of("order_date")
    )
    # Each task handles one day of the month, so every output file contains a single day.
    buckets_per_day = settings.get_shuffle_partitions(spark) // (8 * _MONTH_DAYS) + 1
    partition_id = (
        F.dayofmonth("order_date")
        - 1
        + _MONTH_DAYS * F.pmod(F.hash("order_id"), F.lit(buckets_per_day))
    )
    orders.repartitionById(
        _MONTH_DAYS * buckets_per_day, partition_id
    ).write.partitionBy("order_month").parquet(table.location)

    files_before = materialize(
        compaction.file_sizes(table).toDF("order_month", "files_before", "bytes_before")
    )
    compaction.compact(table, "order_id")
    files_after = compaction.file_sizes(table).selectExpr(
        "order_month", "files AS files_after"
    )
    monthly_stats = table.read().groupBy("order_month")
    order_days = F.count_distinct(day_of("order_date")).alias("order_days")
    monthly_stats = monthly_stats.agg(
        F.count("*").alias("row_count"), order_days, F.sum("quantity").alias("units")
    )
    return monthly_stats.join(files_before, "order_month").join(
        files_after, "order_month"
    )


def silver_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the raw orders, and return the run's four monitoring metrics."""
    metrics = write_cleaned(
        load_table(spark, data_dir, "raw_orders"),
        new_folder(spark, "silver"),
        "parquet",
    )
    return spark.range(1).select(
        *[
            F.lit(count).cast("bigint").alias(name)
            for name, count in asdict(metrics).items()
        ]
    )


def silver_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected raw row with its rejection reason, and return the quarantine table."""
    quarantine_dir = new_folder(spark, "quarantine")
    quarantine_rejected(load_table(spark, data_dir, "raw_orders"), quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def silver_recoverable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recoverable orders rejected only for an invalid email, each with a valid replacement."""
    accounts = load_table(spark, data_dir, "customer_accounts")
    return audit.recoverable_orders(load_table(spark, data_dir, "raw_orders"), accounts)


def silver_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which values cleaning changed in each repaired order."""
    return audit.get_applied_repairs(load_table(spark, data_dir, "raw_orders"))


def silver_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate orders and their conflicting columns."""
    return audit.duplicate_conflicts(load_table(spark, data_dir, "raw_orders"))


def silver_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's mean price for imputation, its supporting statistics and the number of missing prices."""
    return cleaning.price_statistics(load_table(spark, data_dir, "raw_orders")).drop(
        "raw_rows"
    )


def silver_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report normalized emails that have multiple raw spellings or are shared by multiple customers."""
    return audit.email_collisions(load_table(spark, data_dir, "raw_orders"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts and amounts between the raw export and the facts derived from it."""
    return audit.reconcile_months(load_table(spark, data_dir, "raw_orders"))


def silver_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the stored orders in batches ordered by arrival time, and return the table."""
    table = MergedOrders(spark, new_folder(spark, "silver"))
    stored_orders, change_feed = (
        load_table(spark, data_dir, name) for name in ("silver_orders", "order_updates")
    )
    split_feed = partial(
        split_by_arrival, change_feed, epoch_micros(F.col("received_at")), MERGE_BATCHES
    )
    _, batches = side_by_side(
        spark, [partial(table.start_from, stored_orders), split_feed]
    )
    for batch in batches:
        table.merge_batch(batch)
    return table.read()


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the change feed inserts or modifies, so that consumers reprocess only those."""
    stored_orders = load_table(spark, data_dir, "silver_orders")
    change_feed = load_table(spark, data_dir, "order_updates")
    return updates.diff_orders(
        stored_orders, updates.get_latest_clean_orders(change_feed, stored_orders)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean duration and out-of-order arrivals of each status transition in the change feed."""
    return updates.status_transitions(load_table(spark, data_dir, "order_updates"))
