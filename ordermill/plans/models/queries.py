"""Model queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.measures import is_cancelled
from ordermill.plans.marts.calendar import get_order_date_range
from ordermill.plans.models import (
    anomalies,
    churn,
    demand,
    matching,
    outcomes,
    prices,
    recommendations,
    reviews,
    segments,
)
from ordermill.sources.tables import load_table, ensure_parallelism


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "silver_orders")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(_load_silver(spark, data_dir))


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each order in the last 90 days, training on earlier orders."""
    history, holdout = (
        df.where(F.isnotnull("status"))
        for df in outcomes.split_recent(_load_silver(spark, data_dir))
    )
    scored = outcomes.predict_cancellation_risk(history, holdout)
    return scored.select("order_id", is_cancelled().alias("cancelled"), "probability")


def predict_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days to ship for each order in the last 90 days, training on earlier orders."""
    scored = outcomes.expected_shipping_days(
        *outcomes.split_recent(_load_silver(spark, data_dir))
    )
    return scored.select(
        "order_id", outcomes.shipping_days().alias("actual_days"), "predicted_days"
    )


def predict_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of placing no order in the last 90 days, training on earlier orders."""
    orders = _load_silver(spark, data_dir)
    history, holdout = outcomes.split_recent(orders)
    start_date = F.date_sub(get_order_date_range(orders)[1], outcomes.RECENT_DAYS - 1)
    retained = holdout.select("customer_id", F.lit(False).alias("churned")).distinct()
    scored = churn.predict_churn_risk(history, start_date, outcomes.RECENT_DAYS).join(
        retained, "customer_id", "left"
    )
    return scored.fillna({"churned": True}).select(
        "customer_id", "recency_days", "churned", "probability"
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each review topic's share and sentiment per supplier and month."""
    return reviews.topic_report(_load_silver(spark, data_dir))


def estimate_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing raw prices more accurately than the product mean, and estimate holdout prices for validation."""
    return prices.estimate_on_holdout_days(load_table(spark, data_dir, "raw_orders"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer, training on orders before the last 90 days."""
    history, _ = outcomes.split_recent(_load_silver(spark, data_dir))
    return recommendations.recommend(history)


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily order forecasts per category over the last four weeks, returning forecasts and actuals."""
    return demand.backtest_demand(_load_silver(spark, data_dir))


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that belong to the same person despite misspelt names and different email addresses."""
    return matching.match_accounts(
        ensure_parallelism(load_table(spark, data_dir, "customer_accounts"))
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order for anomalies in price, quantity, timing and customer behaviour."""
    return anomalies.anomaly_scores(_load_silver(spark, data_dir))
