"""Bronze queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.sampling import exact_sample
from ordermill.plans.bronze import assembly, ingest, trials
from ordermill.plans.bronze.jobs import (
    compute_control_totals,
    deliver_bronze,
    ingest_delivery,
    load_export,
)
from ordermill.sources.deliveries import unpack_lines
from ordermill.sources.order_files import read_orders, write_orders
from ordermill.sources.scratch import new_folder, materialize
from ordermill.sources.tables import load_table, ensure_parallelism

ASSEMBLY_TABLES = ("source_orders", "customer_accounts", "product_catalog")
AUDIT_SAMPLE_FRACTION = 0.05


def export_as_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export an order table to a scratch directory as CSV input for a job, and return the path."""
    export_dir = new_folder(spark, table)
    write_orders(
        ensure_parallelism(load_table(spark, data_dir, table)), export_dir, "csv"
    )
    return export_dir


def _load_assembly_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in ASSEMBLY_TABLES]


def bronze_assemble_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join source orders to accounts and the catalog, and write the denormalized table as CSV."""
    source_orders, accounts, catalog = _load_assembly_inputs(spark, data_dir)
    orders = materialize(
        assembly.assemble_orders(ensure_parallelism(source_orders), accounts, catalog)
    )
    deliver_bronze(orders, new_folder(spark, "bronze"))
    return orders


def bronze_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source orders dropped during assembly because their customer or product has no match."""
    return assembly.unmatched_orders(*_load_assembly_inputs(spark, data_dir))


def bronze_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw orders as CSV and read them back in a lossless round trip."""
    return read_orders(spark, export_as_csv(spark, data_dir, "raw_orders"))


def bronze_load_large_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a single-file CSV export in parallel into a month-partitioned table and return its control totals."""
    export_dir = new_folder(spark, "export")
    bronze_dir = new_folder(spark, "bronze")
    write_orders(
        load_table(spark, data_dir, "raw_orders"), export_dir, as_one_file=True
    )
    load_export(spark, export_dir, bronze_dir)
    return compute_control_totals(spark, bronze_dir)


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered CSV files with differing headers into one typed table, quarantining bad lines."""
    delivery_dir, bronze_dir, quarantine_dir = (
        new_folder(spark, name) for name in ("delivery", "bronze", "quarantine")
    )
    unpack_lines(load_table(spark, data_dir, "order_csv_lines"), delivery_dir)
    ingest_delivery(spark, delivery_dir, bronze_dir, quarantine_dir)
    return spark.read.parquet(bronze_dir)


def bronze_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV lines with the rejection reason, so that their senders can correct them."""
    return ingest.rejected_lines(
        ingest.parse_lines(
            ensure_parallelism(load_table(spark, data_dir, "order_csv_lines"))
        )
    )


def bronze_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to expose schema drift, such as IDs written as 1.0."""
    return ingest.infer_column_types(
        ensure_parallelism(load_table(spark, data_dir, "order_csv_lines"))
    )


def catalog_weight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's share of the catalog's total popularity weight."""
    return trials.weight_shares(load_table(spark, data_dir, "product_catalog"))


def assign_products_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each customer a product by weight and a uniformly sampled test group."""
    accounts = load_table(spark, data_dir, "customer_accounts")
    return trials.assign_products(
        accounts, load_table(spark, data_dir, "product_catalog")
    )


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic audit sample of exactly 5% of the silver orders."""
    return exact_sample(
        load_table(spark, data_dir, "silver_orders"), "order_id", AUDIT_SAMPLE_FRACTION
    )


def inject_order_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver orders with defects injected at known rates, to test cleaning and data quality checks."""
    return trials.inject_defects(load_table(spark, data_dir, "silver_orders"))
