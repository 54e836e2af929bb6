"""Validation suite of 19 data quality checks applied to every layer of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators import expectations as expect
from ordermill.operators.frames import empty_text_as_null
from ordermill.plans.silver.cleaning import MIN_QUANTITY, clean_orders
from ordermill.schema import CANCELLED, VALID_CODES

LAYERS = ("raw", "clean")

REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "customer_email",
    "product_id",
    "quantity",
    "unit_price",
)

# Patterns for leading or trailing whitespace and for email addresses. (?U) makes \s match Unicode whitespace.
PADDING_PATTERN = r"(?U)\A\s|\s\z"
EMAIL_FORMAT = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"

# These two checks tolerate a fraction of failing rows. The change feed's quality gate also uses them.
PRICE_CHECK = expect.at_least("unit_price", 0.01).tolerating(0.95)
DATE_CHECK = (
    expect.after("shipping_date", "order_date")
    .named("after_order")
    .where("shipping_date IS NOT NULL")
    .tolerating(0.98)
)

# A full pipeline run passes the duplicate IDs found by this check to the cleaning step.
ID_CHECK = expect.unique("order_id")

ORDER_SUITE = (
    *[expect.not_null(column) for column in REQUIRED_COLUMNS],
    ID_CHECK,
    expect.never_matches("customer_name", PADDING_PATTERN).named("no_padding"),
    expect.matches("customer_email", EMAIL_FORMAT).named("email_format"),
    *[expect.in_set(column, codes) for column, codes in VALID_CODES.items()],
    expect.at_least("quantity", MIN_QUANTITY),
    PRICE_CHECK,
    *[
        expect.is_null(column)
        .named("null_if_cancelled")
        .where(f"status = '{CANCELLED}'")
        for column in ("shipping_date", "review")
    ],
    DATE_CHECK,
)


def normalize_layer_name(layer: str) -> str:
    """Lowercase the layer name, raising ``ValueError`` unless it is ``raw`` or ``clean``."""
    if layer.lower() not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return layer.lower()


def materialize_and_check_orders(orders: DataFrame) -> expect.Tally:
    """Write the orders to scratch storage, running the checks during the write."""
    return expect.Tally.of(empty_text_as_null(orders), ORDER_SUITE)


def order_report(
    orders: DataFrame, *group_keys: str, tally: expect.Tally | None = None
) -> DataFrame:
    """Return counts and a pass/fail result for each check, optionally grouped by ``group_keys``."""
    return expect.build_validation_report(
        empty_text_as_null(orders), ORDER_SUITE, group_keys, tally
    )


def find_order_violations(orders: DataFrame) -> DataFrame:
    """Return each invalid order with all the checks it fails."""
    return expect.find_violations(empty_text_as_null(orders), ORDER_SUITE)


def failure_examples(orders: DataFrame, per_check: int = 5) -> DataFrame:
    """Return the most frequent failing values per check, which usually point to the root cause."""
    return expect.top_failing_values(empty_text_as_null(orders), ORDER_SUITE, per_check)


def layer_summary(raw_orders: DataFrame, layer: str) -> DataFrame:
    """Return the overall validation result for a raw export, cleaning it first if ``layer`` is ``clean``."""
    layer = normalize_layer_name(layer)
    orders = clean_orders(raw_orders) if layer == "clean" else raw_orders
    return expect.summarize(order_report(orders)).select(
        F.lit(layer).alias("layer"), "*"
    )
