"""Audit reports on the rows that cleaning rejects or modifies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import (
    prevent_inlining,
    matching_condition_names,
    coalesce_zero,
    has_multiple_values,
)
from ordermill.functions.measures import amount
from ordermill.functions.text import has_email_domain, normalize_email
from ordermill.functions.times import month_of
from ordermill.operators.frames import empty_text_as_null, union_all
from ordermill.operators.lookup import Lookup
from ordermill.plans.silver import cleaning
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources.scratch import materialize


def _find_duplicate_ids(raw: DataFrame) -> Lookup:
    """Return a lookup of duplicate order ids, flagged with ``is_repeated``. Nulls count as a single id."""
    duplicate_ids = (
        raw.groupBy("order_id")
        .agg((F.count("*") > 1).alias("is_repeated"))
        .where("is_repeated")
    )
    return Lookup.computed(duplicate_ids, ["order_id"], null_is_a_key=True)


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Return every raw row that cleaning drops, unrepaired, with the first matching ``reason``.

    Only the few duplicate or invalid rows are processed beyond the scan. They get a row id and are
    materialized, so exactly one of several identical rows can be retained without collecting them.
    """
    validated = (
        _find_duplicate_ids(raw)
        .join(empty_text_as_null(raw))
        .withColumn("fault", cleaning.rejection_reason())
    )
    candidates = validated.where("is_repeated OR fault IS NOT NULL")
    candidates = materialize(
        candidates.withColumn("row_no", F.monotonically_increasing_id())
    )
    deduped = cleaning.deduplicate_orders(
        candidates.where("is_repeated").select(*ORDER_COLUMNS, "row_no")
    )
    flagged = candidates.join(
        deduped.select("row_no", F.lit(True).alias("is_kept")), "row_no", "left"
    )
    reason = F.when(F.col("is_repeated") & F.isnull("is_kept"), "duplicate").otherwise(
        F.col("fault")
    )
    return flagged.select(*ORDER_COLUMNS, reason.alias("reason")).where(
        F.isnotnull("reason")
    )


def recoverable_orders(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find orders that are rejected only for an invalid email and for which a valid one can be recovered.

    Tries the order's own email with `` at `` replaced by ``@``, then falls back to the customer's account email.
    """

    def valid_email_or_null(email: Column) -> Column:
        return prevent_inlining(
            F.when(has_email_domain(normalize_email(email)), normalize_email(email))
        )

    rejected = cleaning.deduplicate_orders(raw).where(
        cleaning.rejection_reason() == "email"
    )
    rejected = materialize(
        rejected.select(
            "order_id", "customer_id", F.col("customer_email").alias("raw_email")
        )
    )
    return (
        Lookup.stored(accounts.select("customer_id", "customer_email"), ["customer_id"])
        .join(rejected)
        .withColumn(
            "on_order",
            valid_email_or_null(F.regexp_replace("raw_email", "(?i) at ", "@")),
        )
        .withColumn("on_account", valid_email_or_null(F.col("customer_email")))
        .selectExpr(
            *rejected.columns,
            "coalesce(on_order, on_account) AS recovered_email",
            "IF(on_order IS NULL, 'account', 'order') AS recovered_from",
        )
        .where(F.isnotnull("recovered_email"))
    )


def get_applied_repairs(raw: DataFrame) -> DataFrame:
    """Return each cleaned order that was repaired, with a flag for each type of repair."""
    original = F.struct(
        "customer_name",
        "customer_email",
        "unit_price",
        cleaning.dates_inverted().alias("inverted"),
    )
    return (
        cleaning.RawExport(raw)
        .cleaned(cleaning.REPAIR_COLUMNS, before=original)
        .selectExpr(
            "order_id",
            "customer_name IS DISTINCT FROM before.customer_name AS name_trimmed",
            "unit_price IS NOT NULL AND before.unit_price IS NULL AS price_filled",
            "before.inverted AS dates_swapped",
            "customer_email IS DISTINCT FROM before.customer_email AS email_changed",
            "before.customer_email AS raw_email",
            "customer_email",
        )
        .where("name_trimmed OR price_filled OR dates_swapped OR email_changed")
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns for each duplicate order id."""
    orders_with_id = raw.where(F.isnotnull("order_id"))
    versions = (
        _find_duplicate_ids(orders_with_id)
        .join(orders_with_id, "semi")
        .groupBy(*ORDER_COLUMNS)
        .count()
    )
    return versions.groupBy("order_id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        matching_condition_names(
            {name: has_multiple_values(name) for name in ORDER_COLUMNS[1:]}
        ).alias("differing_columns"),
    )


def email_collisions(raw: DataFrame) -> DataFrame:
    """Find valid normalized emails that have multiple raw spellings or are shared by multiple customers."""
    email_counts = raw.groupBy("customer_email", "customer_id").count()
    return (
        email_counts.groupBy(normalize_email(F.col("customer_email")).alias("email"))
        .agg(
            F.count_distinct("customer_email").alias("spellings"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("count").alias("row_count"),
        )
        .where(
            F.when(
                F.greatest("spellings", "customers") > 1,
                has_email_domain(F.col("email")),
            )
        )
    )


def reconcile_months(raw: DataFrame) -> DataFrame:
    """Compare monthly row counts and amounts between the raw export and the facts derived from it."""
    cleaned = cleaning.RawExport(raw).cleaned(
        cleaning.REPAIR_COLUMNS, was_unpriced=F.isnull("unit_price")
    )
    month = month_of("order_date").alias("order_month")
    layers = [
        raw.select(month, F.lit(1).alias("raw_rows"), amount().alias("raw_amount")),
        cleaned.select(
            month,
            F.lit(1).alias("fact_rows"),
            amount().alias("fact_amount"),
            F.when(F.col("was_unpriced"), amount()).alias("imputed_amount"),
        ),
    ]
    metrics = ("raw_rows", "fact_rows", "raw_amount", "fact_amount", "imputed_amount")
    return (
        union_all(layers)
        .groupBy("order_month")
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in metrics])
    )
