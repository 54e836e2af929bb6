"""Cleaning transformations for a raw order export.

Deduplicates orders, imputes missing prices, repairs names, dates and emails, and drops orders
that are still invalid. Full rows are shuffled at most once, by order id. The result
does not depend on the order or partitioning of the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import prevent_inlining, coalesce_zero
from ordermill.functions.text import has_email_domain, normalize_email
from ordermill.operators.frames import empty_text_as_null
from ordermill.operators.lookup import Lookup
from ordermill.operators.picking import least_per_key
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import DENSE_CODEC

MIN_QUANTITY = 1

# Deduplication keeps the row that sorts first by these columns, with the remaining columns as tie-breakers.
# Emails containing @ sort first, because a row without one would fail validation and the order would be lost.
_DEDUP_SORT_COLUMNS = (
    "order_date",
    "shipping_date",
    "product_id",
    "quantity",
    "unit_price",
    "_lacks_at_sign",
    "customer_email",
    "customer_name",
    "review",
)
# Prefixes of the sort order, so deduplicating either projection keeps the same values as deduplicating full rows.
PRICE_COLUMNS = ("order_id", *_DEDUP_SORT_COLUMNS[:5])
REPAIR_COLUMNS = (*PRICE_COLUMNS, "customer_email", "customer_name")


def deduplicate_orders(raw: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per order id, with any extra aggregates over all its rows. Nulls count as a single id."""
    df = empty_text_as_null(raw)
    if "customer_email" in df.columns:
        df = df.withColumn(
            "_lacks_at_sign", ~F.col("customer_email").contains("@").eqNullSafe(True)
        )
    sort_columns = [name for name in _DEDUP_SORT_COLUMNS if name in df.columns]
    return least_per_key(df, ["order_id"], sort_columns, **extra_aggs).drop(
        "_lacks_at_sign"
    )


def _order_partition_key() -> Column:
    """Return the order id with null mapped to zero, for partitioning. Deduplication still distinguishes the two."""
    return coalesce_zero("order_id")


def _materialize_deduplicated(raw: DataFrame, repeated_ids: Lookup | None) -> DataFrame:
    """Materialize the result of :func:`deduplicate_orders`, with a ``copies`` count, in one pass over ``raw``.

    Unique orders need no deduplication, so ids are counted first and only duplicates are shuffled as full rows.
    If the duplicate ids are too large to broadcast, this split is skipped because it would itself shuffle every row.
    A columnar table with known ``repeated_ids`` is neither copied nor counted.
    """

    def dedup_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(
            deduplicate_orders(df.select(*ORDER_COLUMNS), copies=F.count("*")),
            DENSE_CODEC,
        )

    orders = empty_text_as_null(raw.select(*ORDER_COLUMNS))
    if repeated_ids is None:
        orders = materialize(orders, DENSE_CODEC).withColumn(
            "key", _order_partition_key()
        )
        duplicate_keys = Lookup.computed(
            orders.groupBy("key").count().where("count > 1").select("key"), ["key"]
        )
    else:
        orders = orders.withColumn("key", _order_partition_key())
        duplicate_keys = Lookup(
            repeated_ids.table.select(_order_partition_key().alias("key")),
            ["key"],
            repeated_ids.size_bytes,
        )
    if not duplicate_keys.is_small:
        return dedup_and_materialize(orders)
    unique_orders = duplicate_keys.join(orders, "anti").select(
        *ORDER_COLUMNS, F.lit(1).alias("copies")
    )
    return unique_orders.unionByName(
        dedup_and_materialize(duplicate_keys.join(orders, "semi"))
    )


def _sort_by_order_id(deduped: DataFrame) -> DataFrame:
    """Repartition and sort prices by order id, so that floating-point means do not depend on the input order."""
    prices = deduped.select("order_id", "product_id", "unit_price", "copies")
    return prices.repartition(_order_partition_key()).sortWithinPartitions("order_id")


def price_statistics(raw: DataFrame) -> DataFrame:
    """Compute price statistics per product over the deduplicated orders, including those rejected later.

    Null product ids form one group. Six narrow columns determine which price is kept, so the string
    columns are neither read nor shuffled.
    """
    return _compute_price_stats(
        deduplicate_orders(raw.select(*PRICE_COLUMNS), copies=F.count("*"))
    )


def _compute_price_stats(deduped: DataFrame) -> DataFrame:
    return deduped.groupBy("product_id").agg(
        F.count("unit_price").alias("priced_rows"),
        F.count_if(F.isnull("unit_price")).alias("missing_rows"),
        F.avg("unit_price").alias("mean_price"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.sum("copies").alias("raw_rows"),
    )


def build_price_lookup(prices: DataFrame) -> Lookup:
    """Build the lookup for :func:`fill_prices` from a table of ``mean_price`` per ``product_id``."""
    return Lookup.computed(prices, ["product_id"], null_is_a_key=True)


def fill_prices(orders: DataFrame, price_lookup: Lookup) -> DataFrame:
    """Impute missing prices with the product's mean price, where available."""
    filled = price_lookup.join(orders).withColumn(
        "unit_price", F.coalesce("unit_price", "mean_price")
    )
    return filled.select(*orders.columns)


def trim_names(orders: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from the customer name. Other whitespace is preserved."""
    return orders.withColumn("customer_name", F.trim("customer_name"))


def dates_inverted() -> Column:
    return (F.col("order_date") > F.col("shipping_date")).eqNullSafe(True)


def swap_inverted_dates(orders: DataFrame) -> DataFrame:
    """Swap the order and shipping dates where shipping comes first, which means the source transposed them."""
    order_date = F.col("order_date")
    shipping_date = F.col("shipping_date")
    return orders.withColumns(
        {
            "order_date": F.when(dates_inverted(), shipping_date).otherwise(order_date),
            "shipping_date": F.when(dates_inverted(), order_date).otherwise(
                shipping_date
            ),
        }
    )


def normalize_emails(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "customer_email", prevent_inlining(normalize_email(F.col("customer_email")))
    )


def repair(orders: DataFrame) -> DataFrame:
    """Apply all row-level repairs: trim names, swap inverted dates and normalize emails."""
    return (
        orders.transform(trim_names)
        .transform(swap_inverted_dates)
        .transform(normalize_emails)
    )


def has_valid_quantity() -> Column:
    return F.isnotnull("quantity") & (F.col("quantity") >= MIN_QUANTITY)


def validity_conditions(email: Column) -> dict[str, Column]:
    """Return the order validation rules, keyed by rejection reason. ``email`` must already be normalized."""
    return {
        "quantity": has_valid_quantity(),
        "order_date": F.isnotnull("order_date"),
        "email": has_email_domain(email),
    }


def drop_invalid_orders(repaired: DataFrame) -> DataFrame:
    for condition in validity_conditions(F.col("customer_email")).values():
        repaired = repaired.where(condition)
    return repaired


def rejection_reason() -> Column:
    """Return the name of the first validation rule that an unrepaired order fails, or null if all pass."""
    rules = validity_conditions(normalize_email(F.col("customer_email"))).items()
    return F.coalesce(*[F.when(~condition, reason) for reason, condition in rules])


def clean_deduplicated(deduped: DataFrame, price_lookup: Lookup) -> DataFrame:
    """Repair deduplicated orders, drop invalid ones and impute missing prices. Extra columns pass through."""
    return fill_prices(drop_invalid_orders(repair(deduped)), price_lookup)


class RawExport:
    """A raw export and its price statistics, which must be computed before any row can be cleaned.

    For columnar input, the statistics come from a scan of six narrow columns. Text input would have to be parsed
    again, so its deduplicated rows are materialized instead and reused for both the statistics and the cleaning.

    Columnar input is also deduplicated only once if ``repeated_ids`` is provided. That lookup must contain
    every duplicate ``order_id``, with nulls counting as a single id; additional ids are harmless.
    """

    def __init__(
        self,
        raw: DataFrame,
        is_columnar: bool = True,
        repeated_ids: Lookup | None = None,
    ):
        self._raw = raw
        self._kept = (
            None
            if is_columnar and repeated_ids is None
            else _materialize_deduplicated(raw, repeated_ids)
        )
        price_stats = (
            price_statistics(raw)
            if self._kept is None
            else _compute_price_stats(_sort_by_order_id(self._kept))
        )
        self._prices = build_price_lookup(price_stats)

    def cleaned(
        self, columns: Sequence[str] = ORDER_COLUMNS, **pre_repair_columns: Column
    ) -> DataFrame:
        """Return the cleaned orders, with any extra columns evaluated after deduplication but before repair."""
        deduped = (
            deduplicate_orders(self._raw.select(*columns))
            if self._kept is None
            else self._kept
        )
        deduped = deduped.select(
            *columns, *[expr.alias(name) for name, expr in pre_repair_columns.items()]
        )
        return clean_deduplicated(deduped, self._prices)

    def input_counts(self) -> dict[str, int]:
        """Derive the counts of input rows, deduplicated rows and remaining null prices from the price statistics."""
        counts = self._prices.table.agg(
            coalesce_zero(F.sum("raw_rows")).alias("rows_in"),
            coalesce_zero(F.sum(F.col("priced_rows") + F.col("missing_rows"))).alias(
                "rows_dedup"
            ),
            coalesce_zero(
                F.sum(F.when(F.col("priced_rows") == 0, F.col("missing_rows")))
            ).alias("null_prices_left"),
        )
        return counts.first().asDict()


def clean_orders(raw: DataFrame) -> DataFrame:
    """Apply all cleaning steps to a raw order export."""
    return RawExport(raw).cleaned()
