"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import month_of
from ordermill.operators.frames import empty_text_as_null, union_all
from ordermill.plans.bronze.queries import export_as_csv
from ordermill.plans.quality import faults, gate, profiling, suggestions, suite
from ordermill.plans.quality.jobs import gate_deliveries, report_quality
from ordermill.plans.silver.cleaning import clean_orders
from ordermill.sources.order_files import read_orders, write_orders
from ordermill.sources.scratch import new_folder
from ordermill.sources.tables import load_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_orders")


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "silver_orders")


def _materialize_report(orders: DataFrame, layer: str) -> DataFrame:
    report_path = new_folder(orders.sparkSession, "report")
    report_quality(orders, layer, report_path)
    return orders.sparkSession.read.parquet(report_path)


def quality_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a pass/fail result for each of the 19 checks on the bronze CSV files."""
    return _materialize_report(
        read_orders(spark, export_as_csv(spark, data_dir, "raw_orders")), "raw"
    )


def quality_report_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 19 checks on the cleaned CSV files to show which issues remain."""
    silver_path = new_folder(spark, "silver")
    write_orders(clean_orders(_raw(spark, data_dir)), silver_path)
    return _materialize_report(read_orders(spark, silver_path), "clean")


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall validation result and failed checks for the raw and clean layers."""
    return union_all(
        suite.layer_summary(_raw(spark, data_dir), layer) for layer in suite.LAYERS
    )


def quality_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 19 checks on each month of raw orders to show when an issue began."""
    return suite.order_report(
        _raw(spark, data_dir).withColumn("order_month", month_of("order_date")),
        "order_month",
    )


def quality_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid raw row with all the checks it fails."""
    return suite.find_order_violations(_raw(spark, data_dir))


def quality_failure_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent failing values per check in the raw orders."""
    return suite.failure_examples(_raw(spark, data_dir))


def quality_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change feed latency per received day, with the number of updates more than a day late."""
    return gate.daily_delays(
        gate.daily_deliveries(load_table(spark, data_dir, "order_updates"))
    )


def quality_gate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each day of the change feed using the two tolerance checks, and return the results."""
    accepted_path, quarantine_path, results_path = (
        new_folder(spark, name) for name in ("accepted", "held", "verdicts")
    )
    gate_deliveries(
        load_table(spark, data_dir, "order_updates"),
        accepted_path,
        quarantine_path,
        results_path,
    )
    return spark.read.parquet(results_path)


def quality_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes outside their column's domain and suggest the likely intended code for each."""
    return profiling.unexpected_values(_raw(spark, data_dir))


def quality_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string lengths for every column of the raw and silver orders."""
    return union_all(
        profiling.profile_columns(load_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("raw_orders", "silver_orders")
    )


def quality_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product attributes on raw orders that do not match the catalogue."""
    return profiling.catalog_mismatches(
        _raw(spark, data_dir), load_table(spark, data_dir, "product_catalog")
    )


def quality_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the categorical columns of raw orders against the silver history."""
    return profiling.distribution_drift(
        _raw(spark, data_dir), _load_silver(spark, data_dir)
    )


def quality_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver orders priced far from their product's median, e.g. due to a misplaced decimal point."""
    return faults.price_outliers(_load_silver(spark, data_dir))


def quality_order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of order IDs missing from the raw export."""
    return faults.order_id_gaps(_raw(spark, data_dir))


def quality_double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver orders that were probably submitted twice under different order IDs."""
    return faults.double_submissions(_load_silver(spark, data_dir))


def quality_suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn domains, ranges, patterns and null thresholds from silver orders and evaluate them on raw orders."""
    history = empty_text_as_null(_load_silver(spark, data_dir))
    rules = suggestions.learn_rules(
        history, identifiers=["order_id", "customer_id", "product_id"]
    )
    return suggestions.evaluate_rules(rules, empty_text_as_null(_raw(spark, data_dir)))
