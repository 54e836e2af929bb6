"""Predict cancellation and shipping time from the features available when an order is placed.

Both models are linear in hashed features, so null and unseen values need no special handling.
Orders with identical features are first aggregated into one weighted example: the history is scanned once,
and the optimiser iterates over a table whose size barely grows with the history.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import amount, is_cancelled, lead_time_hours
from ordermill.functions.times import day_of
from ordermill.plans.marts.calendar import get_order_date_range
from ordermill.sources.scratch import new_folder, materialize_with_metrics

RECENT_DAYS = 90

_HASHED_FEATURES = 2**14
# The ridge penalty acts as a prior of this many orders: it shrinks rare values' weights but barely affects common ones.
_PRIOR_ORDERS = 3.0
# Cap shipping days at this percentile so that a few delayed shipments do not skew the estimate.
_SHIPPING_DAYS_PERCENTILE = 0.97


def split_recent(
    orders: DataFrame, days: int = RECENT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split orders into (earlier, recent), where recent covers the last ``days`` calendar days of the table."""
    _, last_day = get_order_date_range(orders)
    is_recent = day_of("order_date") > F.date_sub(last_day, days)
    return orders.where(~is_recent), orders.where(is_recent)


def _train_and_score(
    estimator: Estimator,
    training_data: DataFrame,
    orders: DataFrame,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit a model and score ``orders``. Saving and reloading it drops training state that tasks cannot serialize."""
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    model = estimator.fit(hasher.transform(training_data))
    model_path = new_folder(orders.sparkSession, "model")
    model.save(model_path)
    return (
        type(model)
        .load(model_path)
        .transform(hasher.transform(orders.withColumns(features)))
    )


def predict_cancellation_risk(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a cancellation ``probability`` to ``orders``, using a model trained on ``history``."""
    has_positive_amount = (amount() > 0).eqNullSafe(True)
    features = {
        "paid_by": F.col("payment_method"),
        "sold_in": F.col("category"),
        "is_priced": has_positive_amount,
        "log_amount": F.when(has_positive_amount, F.rint(F.log2(amount())) / 2),
        "log_quantity": F.rint(F.log2(F.greatest("quantity", F.lit(1))) * 10) / 20,
    }
    training_data = (
        history.withColumns(features)
        .groupBy(*features, is_cancelled().cast("double").alias("label"))
        .count()
    )
    training_data, metrics = materialize_with_metrics(
        training_data,
        orders=F.sum("count"),
        cancelled=F.sum(F.col("count") * F.col("label")),
    )
    if not metrics["cancelled"] or metrics["cancelled"] == metrics["orders"]:
        return orders.withColumn(
            "probability", F.lit(1.0 if metrics["cancelled"] else 0.0)
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_ORDERS / metrics["orders"],
        standardization=False,
        tol=1e-5,
    )
    scored = _train_and_score(estimator, training_data, orders, features)
    return scored.select(
        *orders.columns, vector_to_array("probability")[1].alias("probability")
    )


def shipping_days() -> Column:
    return lead_time_hours() / 24


def expected_shipping_days(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` until shipping to ``orders``, using a model trained on shipped orders in ``history``."""
    features = {
        "sent_by": F.col("supplier"),
        "sent_to": F.col("customer_state"),
        "placed_on": F.weekday("order_date").cast("string"),
    }
    shipped = history.where(F.isnotnull("shipping_date")).withColumns(
        {**features, "days": shipping_days()}
    )
    days_cap = shipped.agg(
        F.ceil(F.percentile_approx("days", _SHIPPING_DAYS_PERCENTILE))
    ).first()[0]
    if days_cap is None:
        return orders.withColumn("predicted_days", F.lit(0.0))

    label = F.avg(F.least("days", F.lit(days_cap))).alias("label")
    training_data = shipped.groupBy(*features).agg(label, F.count("*").alias("count"))
    training_data, metrics = materialize_with_metrics(
        training_data, orders=F.sum("count"), least=F.min("label"), most=F.max("label")
    )
    if metrics["least"] == metrics["most"]:
        return orders.withColumn("predicted_days", F.lit(max(metrics["most"], 0.0)))

    estimator = LinearRegression(
        weightCol="count",
        regParam=_PRIOR_ORDERS / metrics["orders"],
        standardization=False,
        solver="l-bfgs",
        tol=1e-5,
    )
    scored = _train_and_score(estimator, training_data, orders, features)
    return scored.select(
        *orders.columns, F.greatest("prediction", F.lit(0.0)).alias("predicted_days")
    )
