"""Jobs that load the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.times import month_of
from ordermill.plans.bronze import ingest
from ordermill.runner import job, side_by_side
from ordermill.schema import ORDER_TYPES
from ordermill.sources.deliveries import find_hidden_files, read_lines
from ordermill.sources.order_files import read_orders, write_orders
from ordermill.sources.partitioned import monthly_orders
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import replace_table


@job
def deliver_bronze(
    orders: DataFrame, location: str, is_compressed: bool = False
) -> None:
    """Overwrite the bronze CSV files in a directory or at an object store URI."""
    write_orders(orders, location, "csv-gzip" if is_compressed else "csv")


@job
def load_export(spark: SparkSession, source: str, bronze: str) -> None:
    """Overwrite a month-partitioned bronze table with an export of any size, reading files in parallel splits."""
    orders = read_orders(spark, source, "csv-split")
    monthly_orders(spark, bronze).create(
        orders.withColumn("order_month", month_of("order_date"))
    )


def compute_control_totals(spark: SparkSession, bronze: str) -> DataFrame:
    """Compute monthly control totals for a bronze table to detect missing, duplicated or split records."""
    row_text = F.concat_ws(
        "", *[name for name, dtype in ORDER_TYPES.items() if dtype == "string"]
    )
    orders = monthly_orders(spark, bronze).read()
    return orders.groupBy("order_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(row_text.contains("\r") | row_text.contains("\n")).alias(
            "multi_line_rows"
        ),
        F.sum(F.length(row_text)).alias("characters"),
        coalesce_zero(F.sum("quantity")).alias("units"),
    )


@job
def ingest_delivery(
    spark: SparkSession, folder: str, bronze: str, quarantine: str
) -> None:
    """Load a directory of delivered CSV files into a bronze table, writing errors to a quarantine table."""
    parsed = materialize(
        ingest.drop_accepted_text(ingest.parse_lines(read_lines(spark, folder))).drop(
            "extras"
        )
    )
    tables = {
        bronze: ingest.select_accepted_orders(parsed),
        quarantine: get_ingestion_errors(parsed, folder),
    }
    side_by_side(
        spark, [partial(replace_table, df, location) for location, df in tables.items()]
    )


def get_ingestion_errors(parsed_lines: DataFrame, folder: str) -> DataFrame:
    """Return a delivery's rejected lines, plus a row with reason ``hidden`` for each skipped hidden file."""
    spark = parsed_lines.sparkSession
    file_name = F.explode(F.lit(find_hidden_files(spark, folder)).cast("array<string>"))
    skipped = spark.range(1, numPartitions=1).select(
        file_name.alias("file_name"), F.lit("hidden").alias("reason")
    )
    return ingest.rejected_lines(parsed_lines).unionByName(
        skipped, allowMissingColumns=True
    )
