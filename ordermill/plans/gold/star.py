"""Fact and dimension definitions for the star schema.

A *member* of a dimension is a distinct combination of its natural columns. Customers and products
are keyed by id alone, so attribute changes produce multiple rows per key. To avoid join fan-out,
use :func:`deduplicate_product_categories` or a customer history dimension.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.keys import code_surrogate_key, composite_key, surrogate_key
from ordermill.functions.measures import amount
from ordermill.functions.times import day_of, is_weekend, weekday_name
from ordermill.operators.frames import empty_text_as_null
from ordermill.schema import (
    CUSTOMER_ATTRIBUTES,
    ORDER_TYPES,
    PAYMENT_METHODS,
    PRODUCT_ATTRIBUTES,
    STATUSES,
)

FACT_TABLE = "fact_order"
SOURCE_COLUMNS = tuple(name for name in ORDER_TYPES if name != "review")


def build_facts(orders: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build one fact row per order. Surrogate keys are hashes, so no join or shuffle is needed."""
    return empty_text_as_null(orders).select(
        "order_id",
        surrogate_key(day_of("order_date")).alias("order_date_sk"),
        surrogate_key(day_of("shipping_date")).alias("shipping_date_sk"),
        surrogate_key(F.col("customer_id")).alias("customer_sk"),
        surrogate_key(F.col("product_id")).alias("product_sk"),
        code_surrogate_key(F.col("payment_method"), PAYMENT_METHODS).alias(
            "payment_method_sk"
        ),
        code_surrogate_key(F.col("status"), STATUSES).alias("order_status_sk"),
        "quantity",
        "unit_price",
        amount().alias("total_amount"),
        *extra_cols,
    )


@dataclass(frozen=True)
class Dimension:
    """Specification for extracting a dimension's members from orders and building its table.

    Attributes:
        natural: the columns that define a member; the first ``required`` of them must not be null.
        layout: returns the table's output columns, derived from the natural columns.
        roles: one mapping per role the dimension plays in an order, with SQL expressions for the
            natural columns that are not read directly from the order column of the same name.
    """

    name: str
    key: str
    natural: Sequence[str]
    layout: Callable[[], list[Column | str]]
    required: int = 1
    roles: Sequence[Mapping[str, str]] = ({},)

    def rows(self, members: DataFrame) -> DataFrame:
        """Filter ``members`` to this dimension and select its output columns. Keys are hashed once per member."""
        return members.where(F.col("table_name") == self.name).select(*self.layout())

    def build(self, orders: DataFrame) -> DataFrame:
        return self.rows(find_members(orders, [self]))


def _make_simple_dimension(name: str, key: str, *natural_cols: str) -> Dimension:
    return Dimension(
        name,
        key,
        natural_cols,
        lambda: [*natural_cols, surrogate_key(F.col(natural_cols[0])).alias(key)],
    )


def _location_key() -> Column:
    return composite_key("customer_city", "customer_state").alias("location_sk")


def _date_columns() -> list[Column | str]:
    full_date = F.col("full_date")
    return [
        full_date,
        F.dayofmonth(full_date).alias("day"),
        F.month(full_date).alias("month"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.quarter(full_date).alias("quarter"),
        F.year(full_date).alias("year"),
        weekday_name(full_date).alias("day_of_week"),
        is_weekend(full_date).alias("is_weekend"),
        surrogate_key(full_date).alias("date_sk"),
    ]


def _customer_columns() -> list[Column | str]:
    key = surrogate_key(F.col("customer_id")).alias("customer_sk")
    return ["customer_id", "customer_name", "customer_email", key, _location_key()]


def _location_columns() -> list[Column | str]:
    return [
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        _location_key(),
    ]


_DATE_ROLES = [
    {"full_date": f"CAST({column} AS date)"}
    for column in ("order_date", "shipping_date")
]

DIM_DATE = Dimension(
    "dim_date", "date_sk", ["full_date"], _date_columns, roles=_DATE_ROLES
)
DIM_ORDER_STATUS = _make_simple_dimension(
    "dim_order_status", "order_status_sk", "status"
)
DIM_PAYMENT_METHOD = _make_simple_dimension(
    "dim_payment_method", "payment_method_sk", "payment_method"
)
DIM_PRODUCT = _make_simple_dimension(
    "dim_product", "product_sk", "product_id", *PRODUCT_ATTRIBUTES
)
DIM_CUSTOMER = Dimension(
    "dim_customer",
    "customer_sk",
    ["customer_id", *CUSTOMER_ATTRIBUTES],
    _customer_columns,
)
DIM_LOCATION = Dimension(
    "dim_location",
    "location_sk",
    ["customer_city", "customer_state"],
    _location_columns,
    required=2,
)
DIMENSIONS = (
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_LOCATION,
)

TABLE_KEYS = {
    FACT_TABLE: "order_id",
    **{dimension.name: dimension.key for dimension in DIMENSIONS},
}


def member_types(dimensions: Sequence[Dimension] = DIMENSIONS) -> dict[str, str]:
    """Return the output column names and types of :func:`find_members`."""
    dtypes = {**ORDER_TYPES, "full_date": "date"}
    return {
        "table_name": "string",
        **{
            name: dtypes[name] for dimension in dimensions for name in dimension.natural
        },
    }


def find_members(
    orders: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Extract the distinct members of several dimensions with one scan and one pre-aggregated shuffle.

    ``table_name`` identifies each row's dimension; the natural columns of other dimensions are null.
    """
    dtypes = member_types(dimensions)
    stack_rows, predicates = [], []
    for dimension in dimensions:
        default_exprs = {
            "table_name": f"'{dimension.name}'",
            **{name: name for name in dimension.natural},
        }
        for role in dimension.roles:
            exprs = default_exprs | dict(role)
            stack_rows.append(
                ", ".join(
                    exprs.get(name, f"CAST(NULL AS {dtype})")
                    for name, dtype in dtypes.items()
                )
            )
        required_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in dimension.natural[: dimension.required]
        )
        predicates.append(f"table_name = '{dimension.name}' AND {required_not_null}")
    return (
        empty_text_as_null(orders)
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(dtypes)})"
        )
        .where(" OR ".join(predicates))
        .distinct()
    )


def deduplicate_product_categories(dim_product: DataFrame) -> DataFrame:
    """Keep the minimum category per product key so that joins do not duplicate fact rows."""
    return dim_product.groupBy("product_sk").agg(F.min("category").alias("category"))


def sales_by_month_and_category(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute order count, revenue and average order value per month and category.

    Facts are pre-aggregated by day and product before joining, which also removes join skew.
    """
    daily_sales = (
        tables[FACT_TABLE]
        .groupBy(F.col("order_date_sk").alias("date_sk"), "product_sk")
        .agg(
            F.count("*").alias("orders"),
            F.count("total_amount").alias("priced"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    return (
        daily_sales.join(tables[DIM_DATE.name], "date_sk")
        .join(
            deduplicate_product_categories(tables[DIM_PRODUCT.name]),
            "product_sk",
            "left",
        )
        .groupBy("year", "month", "month_name", "category")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.try_divide(F.sum("revenue"), F.sum("priced")).alias("average_ticket"),
        )
    )
