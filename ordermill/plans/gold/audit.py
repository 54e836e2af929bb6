"""Key uniqueness and referential integrity checks for the star schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import (
    matching_condition_names,
    coalesce_zero,
    has_multiple_values,
)
from ordermill.operators.frames import empty_text_as_null, union_all
from ordermill.plans.gold import star

# Maps each referencing table to its foreign keys and the dimensions they reference.
FOREIGN_KEYS = {
    star.FACT_TABLE: {
        "order_date_sk": star.DIM_DATE,
        "shipping_date_sk": star.DIM_DATE,
        "customer_sk": star.DIM_CUSTOMER,
        "product_sk": star.DIM_PRODUCT,
        "payment_method_sk": star.DIM_PAYMENT_METHOD,
        "order_status_sk": star.DIM_ORDER_STATUS,
    },
    star.DIM_CUSTOMER.name: {"location_sk": star.DIM_LOCATION},
}


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct primary keys of each table in the star schema."""
    return union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, key in star.TABLE_KEYS.items()
    )


def foreign_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows where each foreign key is null, is orphaned, or matches multiple dimension rows.

    References and dimension rows are counted per key value in one aggregation instead of a join, so
    the fact table is scanned once and hot keys are partially aggregated before the shuffle.
    """
    key_dfs = []
    for table, keys in FOREIGN_KEYS.items():
        key_dfs.append(
            tables[table]
            .unpivot([], list(keys), "key_name", "key")
            .withColumn("uses", F.lit(1))
        )
        for name, dimension in keys.items():
            key_dfs.append(
                tables[dimension.name].selectExpr(
                    f"'{name}' AS key_name", f"{dimension.key} AS key", "1 AS targets"
                )
            )
    # Add placeholder rows so every foreign key appears in the result, even when the tables are empty.
    key_names = [name for keys in FOREIGN_KEYS.values() for name in keys]
    key_dfs.append(
        key_dfs[0]
        .sparkSession.range(1)
        .select(F.explode(F.lit(key_names)).alias("key_name"))
    )

    def count_references(condition: str) -> Column:
        return coalesce_zero(F.sum(F.when(F.expr(condition), F.col("uses"))))

    return (
        union_all(key_dfs)
        .groupBy("key_name", "key")
        .agg(F.count("uses").alias("uses"), F.count("targets").alias("targets"))
        .groupBy("key_name")
        .agg(
            count_references("true").alias("row_count"),
            count_references("key IS NULL").alias("null_keys"),
            F.count_if(F.expr("key IS NOT NULL AND uses > 0")).alias("distinct_keys"),
            count_references("key IS NOT NULL AND targets = 0").alias("orphan_rows"),
            count_references("key IS NOT NULL AND targets > 1").alias("ambiguous_rows"),
        )
    )


def key_violations(orders: DataFrame) -> DataFrame:
    """Find products and customers with multiple dimension rows per key, and count the affected fact rows."""
    return union_all(
        _find_multi_version_members(orders, dim)
        for dim in (star.DIM_PRODUCT, star.DIM_CUSTOMER)
    )


def _find_multi_version_members(
    orders: DataFrame, dimension: star.Dimension
) -> DataFrame:
    natural_key, *attributes = dimension.natural
    versions = (
        empty_text_as_null(orders)
        .where(F.isnotnull(natural_key))
        .groupBy(*dimension.natural)
        .count()
    )
    return (
        versions.groupBy(
            F.lit(dimension.name).alias("table_name"),
            F.col(natural_key).alias("natural_id"),
        )
        .agg(
            F.count("*").alias("versions"),
            F.sum("count").alias("fact_rows"),
            matching_condition_names(
                {name: has_multiple_values(name) for name in attributes}
            ).alias("changed_columns"),
        )
        .where("versions > 1")
    )
