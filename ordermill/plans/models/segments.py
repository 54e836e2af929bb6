"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.draws import DEFAULT_SEED
from ordermill.functions.measures import amount
from ordermill.plans.marts.customers import customer_activity
from ordermill.sources.scratch import materialize_with_metrics

_FEATURE_COLUMNS = ("recency_days", "orders", "revenue")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer's RFM features and ``segment``, clustering on log-transformed, standardised values."""
    revenue = coalesce_zero(F.sum(F.when(F.col("unit_price") > 0, amount()))).alias(
        "revenue"
    )
    log_features = {
        name: F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS
    }
    customers, metrics = materialize_with_metrics(
        customer_activity(orders, revenue),
        count=F.count("*"),
        **{f"{name}_mean": F.avg(value) for name, value in log_features.items()},
        **{
            f"{name}_spread": F.stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    if metrics["count"] == 0:
        return customers.withColumn("segment", F.lit(0))

    scaled_features = [
        (value - metrics[f"{name}_mean"]) / (metrics[f"{name}_spread"] or 1)
        for name, value in log_features.items()
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
