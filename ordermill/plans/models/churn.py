"""Churn prediction: the probability that a customer places no order in the next period.

The training cutoff is one period before the end of the history. A logistic regression is trained on features as of
the cutoff, labelled by whether the customer ordered afterwards, then applied to features from the full history.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import day_of
from ordermill.sources.scratch import materialize, materialize_with_metrics


def predict_churn_risk(
    history: DataFrame, start_date: Column, horizon_days: int
) -> DataFrame:
    """Return ``recency_days`` and churn ``probability`` per customer. ``history`` must end before ``start_date``."""
    age = F.datediff(start_date, day_of("order_date")).alias("age")
    activity = materialize(
        history.where(F.isnotnull("customer_id")).select("customer_id", age).distinct()
    )
    training_data = _build_churn_features(
        activity.withColumn("age", F.col("age") - horizon_days), horizon_days
    )
    training_data, metrics = materialize_with_metrics(
        training_data, customers=F.count("*"), churned=F.count_if("churned")
    )

    probability = F.lit((metrics["churned"] + 1) / (metrics["customers"] + 2))
    if 0 < metrics["churned"] < metrics["customers"]:
        labelled = training_data.select(
            array_to_vector("habits").alias("features"),
            F.expr("double(churned) AS label"),
        )
        model = LogisticRegression(regParam=1 / metrics["customers"], tol=1e-5).fit(
            labelled
        )
        terms = [
            F.col("habits")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        ]
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return _build_churn_features(activity, horizon_days).select(
        "customer_id", "recency_days", probability.alias("probability")
    )


def _build_churn_features(activity: DataFrame, horizon_days: int) -> DataFrame:
    """Build features from order days with positive ``age``, labelling customers with no later order as churned."""
    observed_age = F.when(F.col("age") > 0, F.col("age"))
    recency = F.min(observed_age)
    tenure = F.max(observed_age)
    frequency = F.count(observed_age)
    recent_counts = [
        F.count_if(observed_age <= periods * horizon_days) for periods in (1, 2, 4)
    ]
    features = F.array(
        *map(
            F.log1p,
            [recency, tenure, frequency, *recent_counts, recency * frequency / tenure],
        )
    )
    return (
        activity.groupBy("customer_id")
        .agg(
            recency.alias("recency_days"),
            features.alias("habits"),
            (F.min("age") > 0).alias("churned"),
        )
        .where(F.isnotnull("recency_days"))
    )
