"""Sales marts: revenue by period, category, location and payment method.

Orders are always aggregated before windowing. Time-series window partitions hold at most one row per
day or month, so their size is bounded by the date range rather than the number of orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.measures import amount
from ordermill.functions.times import day_of, month_number, month_of
from ordermill.operators.frames import union_all
from ordermill.plans.marts.calendar import build_date_spine, get_order_date_range


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year ratios and share of total."""
    monthly_sales = orders.groupBy(
        "category", month_of("order_date").alias("order_month")
    ).agg(F.count("*").alias("orders"), F.sum(amount()).alias("revenue"))
    monthly_totals = monthly_sales.groupBy("order_month").agg(
        F.sum("revenue").alias("overall")
    )
    category_window = Window.partitionBy("category").orderBy(
        month_number("order_month")
    )

    def revenue_ratio(lag_months: int) -> Column:
        return F.try_divide(
            "revenue",
            F.sum("revenue").over(
                category_window.rangeBetween(-lag_months, -lag_months)
            ),
        )

    return (
        monthly_sales.withColumns(
            {"month_ratio": revenue_ratio(1), "year_ratio": revenue_ratio(12)}
        )
        .join(monthly_totals, "order_month")
        .select(
            *monthly_sales.columns,
            "month_ratio",
            "year_ratio",
            F.try_divide("revenue", "overall").alias("share")
        )
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Build a gap-filled daily revenue series per category, with rolling seven-day and year-to-date totals."""
    sales = orders.select(
        "category",
        day_of("order_date").alias("order_day"),
        "order_id",
        amount().alias("amount"),
    )
    date_spine = build_date_spine(
        orders.select("category"), *get_order_date_range(orders), "order_day"
    )
    daily_sales = (
        union_all([sales, date_spine])
        .groupBy("category", "order_day")
        .agg(
            F.count("order_id").alias("orders"),
            coalesce_zero(F.sum("amount")).alias("revenue"),
        )
    )
    rolling_7d_window = (
        Window.partitionBy("category").orderBy("order_day").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("category", F.year("order_day")).orderBy(
        "order_day"
    )
    return daily_sales.withColumn(
        "revenue_7d", F.sum("revenue").over(rolling_7d_window)
    ).withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))


def top_products(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by units sold per category and quarter, breaking ties by lowest id."""
    product_sales = (
        orders.where(F.isnotnull("product_id"))
        .groupBy(
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
            "category",
            "product_id",
        )
        .agg(F.sum("quantity").alias("units"), F.sum(amount()).alias("revenue"))
    )
    # Spark applies the row number limit before the shuffle, so each task sends only its local top N per group.
    rank_window = Window.partitionBy("year", "quarter", "category").orderBy(
        F.desc("units"), "product_id"
    )
    position = F.row_number().over(rank_window).alias("position")
    ranked = product_sales.select(
        "year", "quarter", "category", position, "product_id", "units", "revenue"
    )
    return ranked.where(F.col("position") <= top_n)


def payment_status_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders by year, payment method and status, with all subtotals.

    ``rolled_up`` is the grouping id, a bitmask of the rolled-up columns: year (4), payment method (2), status (1).
    """
    group_cols = ("year", "payment_method", "status")
    per_customer = (
        orders.withColumn("year", F.year("order_date"))
        .groupBy(*group_cols, "customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(amount()).alias("revenue"),
        )
    )
    cube = per_customer.cube(*group_cols).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
    )
    return cube.select(
        "rolled_up", *group_cols, "orders", "units", "customers", "revenue"
    )


def location_rollup(orders: DataFrame) -> DataFrame:
    """Roll up revenue to city, state and grand total, using the location on each customer's latest order."""
    per_customer = orders.groupBy("customer_id").agg(
        F.max(
            F.struct("order_date", "order_id", "customer_state", "customer_city")
        ).alias("latest"),
        F.count("*").alias("orders"),
        F.sum(amount()).alias("revenue"),
    )
    stack_expr = """stack(3,
        'city', latest.customer_state, latest.customer_city,
        'state', latest.customer_state, NULL,
        'total', NULL, NULL) AS (level, state, city)"""
    with_location = per_customer.withColumn(
        "latest", F.when(F.isnotnull("customer_id"), F.col("latest"))
    )
    total_placeholder = orders.sparkSession.sql("SELECT 'total' AS level")
    return (
        union_all(
            [
                with_location.selectExpr(
                    stack_expr, "customer_id", "orders", "revenue"
                ),
                total_placeholder,
            ]
        )
        .groupBy("level", "state", "city")
        .agg(
            coalesce_zero(F.sum("orders")).alias("orders"),
            F.count("customer_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
