"""End-to-end queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.frames import empty_text_as_null, union_all
from ordermill.operators.id_set import IdSet
from ordermill.plans.gold.audit import count_rows
from ordermill.plans.gold.jobs import read_star, write_star
from ordermill.plans.gold.star import sales_by_month_and_category
from ordermill.plans.medallion.jobs import (
    SimulatedOutageError,
    Layout,
    make_failing_writer,
    run_all_layers,
)
from ordermill.plans.medallion.retention import erase_expired
from ordermill.sources.order_files import read_orders, write_orders
from ordermill.sources.scratch import new_folder
from ordermill.sources.tables import load_table, ensure_parallelism

TABLES_BEFORE_OUTAGE = 3


def orders_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw orders, then report monthly revenue by category from the gold tables."""
    root = new_folder(spark, "layers")
    run_all_layers(ensure_parallelism(load_table(spark, data_dir, "raw_orders")), root)
    return sales_by_month_and_category(read_star(spark, Layout(root).gold))


def orders_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure while overwriting existing gold tables, restart the run, and return row counts per table."""
    root = new_folder(spark, "layers")
    layout = Layout(root)
    raw = ensure_parallelism(load_table(spark, data_dir, "raw_orders"))
    write_star(load_table(spark, data_dir, "silver_orders"), layout.gold)
    try:
        run_all_layers(
            raw,
            root,
            write_gold_table=make_failing_writer(TABLES_BEFORE_OUTAGE),
            run_id="drill",
        )
    except SimulatedOutageError:
        run_all_layers(raw, root, run_id="drill")
    else:
        raise RuntimeError("the drill's outage did not reach the caller")
    return count_rows(
        {
            "clean_orders": read_orders(spark, layout.silver, "parquet"),
            **read_star(spark, layout.gold),
        }
    )


def orders_erase_expired_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers, erase the PII of customers inactive for 180 days, and return all customers' PII columns."""
    root = new_folder(spark, "layers")
    layout = Layout(root)
    raw, silver = (
        load_table(spark, data_dir, name) for name in ("raw_orders", "silver_orders")
    )
    write_orders(ensure_parallelism(raw), layout.bronze, "csv-gzip")
    write_orders(empty_text_as_null(silver), layout.silver, "parquet")
    write_star(silver, layout.gold)
    expired_ids_path = new_folder(spark, "expired")
    erase_expired(spark, root, ids_output=expired_ids_path)

    tables = {
        "raw_orders": read_orders(spark, layout.bronze),
        "silver_orders": read_orders(spark, layout.silver, "parquet"),
        "dim_customer": read_star(spark, layout.gold)["dim_customer"],
    }
    combined = union_all(
        table.withColumn("table_name", F.lit(name)) for name, table in tables.items()
    )
    flagged = IdSet.read(spark, expired_ids_path, "customer_id").mark(
        combined, "erased"
    )
    return flagged.select(
        "table_name",
        "order_id",
        "customer_id",
        "customer_name",
        "customer_email",
        "review",
        "erased",
    )
