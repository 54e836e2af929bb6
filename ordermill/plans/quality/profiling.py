"""Column profiling, reference data checks and drift detection for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.text import match_canonical_code
from ordermill.functions.times import month_of
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import Lookup
from ordermill.schema import PRODUCT_ATTRIBUTES, VALID_CODES

CATEGORICAL_COLUMNS = ("status", "payment_method", "customer_state", "category")

# Pseudo-count added to every value in both distributions to avoid zero proportions.
_SMOOTHING_ROWS = 0.5


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact cardinality, top value frequency and string lengths in one scan."""
    # Adding zero normalises -0.0 to 0.0; the two are equal but cast to different strings.
    string_df = df.selectExpr(
        *[
            f"CAST(`{name}` {'+ 0' if dtype == 'double' else ''} AS string) AS `{name}`"
            for name, dtype in df.dtypes
        ]
    )
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    length = F.when(is_string, F.length("value"))
    return (
        union_all([value_counts, all_columns])
        .groupBy("column_name")
        .agg(
            coalesce_zero(F.sum("count")).alias("row_count"),
            coalesce_zero(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            coalesce_zero(F.max(F.when(F.isnotnull("value"), F.col("count")))).alias(
                "top_count"
            ),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )


def unexpected_values(orders: DataFrame) -> DataFrame:
    """Find values outside their column's valid codes and suggest the likely intended code for each."""
    column = F.col("column_name")
    value = F.col("value")
    is_invalid = F.coalesce(
        *[
            F.when(column == name, ~value.isin("", *codes))
            for name, codes in VALID_CODES.items()
        ]
    )
    suggested_code = F.coalesce(
        *[
            F.when(column == name, match_canonical_code(value, codes))
            for name, codes in VALID_CODES.items()
        ]
    )
    return (
        orders.unpivot([], list(VALID_CODES), "column_name", "value")
        .where(is_invalid)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("suggested", suggested_code)
    )


def catalog_mismatches(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find product attributes on orders that differ from the catalogue, with row counts and last-seen dates."""
    attribute_counts = orders.groupBy("product_id", *PRODUCT_ATTRIBUTES).agg(
        F.count("*").alias("row_count"), F.max("order_date").alias("last_seen")
    )
    catalog_lookup = Lookup.stored(
        catalog.select("product_id", F.struct(*PRODUCT_ATTRIBUTES).alias("listed")),
        ["product_id"],
    )
    stack_args = ", ".join(
        f"'{name}', {name}, listed.{name}" for name in PRODUCT_ATTRIBUTES
    )
    return (
        catalog_lookup.join(attribute_counts, "inner")
        .selectExpr(
            "*",
            f"stack({len(PRODUCT_ATTRIBUTES)}, {stack_args}) AS (column_name, order_value, catalog_value)",
        )
        .where("order_value IS DISTINCT FROM catalog_value")
        .groupBy("product_id", "column_name", "order_value", "catalog_value")
        .agg(
            F.sum("row_count").alias("row_count"), F.max("last_seen").alias("last_seen")
        )
    )


def distribution_drift(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the monthly population stability index (PSI) of ``orders`` against ``history`` per categorical column.

    PSI is the sum of (p - q) ln(p / q) over the value proportions. The two total row counts cancel out
    of the logarithm, leaving two weighted means, so no second pass is needed to compute the totals.
    """
    dated_orders = orders.where(F.isnotnull("order_date")).withColumn(
        "order_month", month_of("order_date")
    )
    monthly_values = dated_orders.unpivot(
        ["order_month"], list(CATEGORICAL_COLUMNS), "column_name", "value"
    ).withColumn("now", F.lit(1))
    months = dated_orders.agg(F.collect_set("order_month")).scalar()
    baseline = (
        history.unpivot([], list(CATEGORICAL_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("usually"))
        .withColumn("months", months)
        .withColumn("order_month", F.explode("months"))
    )
    value_counts = (
        union_all([monthly_values, baseline])
        .groupBy("order_month", "column_name", "value")
        .agg(
            F.count("now").alias("now"),
            coalesce_zero(F.sum("usually")).alias("usually"),
        )
    )
    current_count = F.col("now") + _SMOOTHING_ROWS
    baseline_count = F.col("usually") + _SMOOTHING_ROWS
    log_ratio = F.ln(current_count / baseline_count)
    psi = F.sum(current_count * log_ratio) / F.sum(current_count) - F.sum(
        baseline_count * log_ratio
    ) / F.sum(baseline_count)
    return value_counts.groupBy("order_month", "column_name").agg(
        F.sum("now").alias("row_count"),
        F.count_if(F.col("usually") == 0).alias("new_values"),
        F.greatest(psi, F.lit(0.0)).alias("psi"),
    )
