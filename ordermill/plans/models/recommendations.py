"""Product recommendations based on each customer's category affinity.

A product's score is the probability that the customer's next new product is in its category, multiplied
by the product's share of that category's buyers. The probability comes from the customer's category
distribution, smoothed towards the global distribution.

The ranking within a category is the same for all customers. The exact top N can therefore be found
among the top products of the customer's categories and the top products overall, which avoids
scoring every customer against the full catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.frames import union_all
from ordermill.operators.lookup import Lookup
from ordermill.operators.running import running
from ordermill.operators.skew import detect_hot_keys
from ordermill.plans.marts.products import filter_known_purchases
from ordermill.sources.scratch import materialize

# Smoothing weight of the global category distribution, as a pseudo-count of purchased products.
PRIOR_PRODUCTS = 5.0

# Each product is ranked twice: within its category and overall.
_RANKING_KEYS = ["is_overall", "category"]
_RANKING_SCOPES_EXPR = "stack(2, false, category, true, NULL) AS (is_overall, category)"


def recommend(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring products in ``history`` that each customer has not yet ordered."""
    grouped_purchases = filter_known_purchases(history).groupBy(
        "customer_id", "product_id"
    )
    purchased = materialize(grouped_purchases.agg(F.min("category").alias("category")))
    product_stats = purchased.groupBy("product_id").agg(
        F.min("category").alias("category"), F.count("*").alias("buyers")
    )
    products = Lookup.computed(product_stats, ["product_id"])

    # Take one extra rank per purchased product, so enough candidates remain after excluding purchases.
    candidate_ranks = (
        products.join(purchased.drop("category"), "inner")
        .selectExpr("customer_id", _RANKING_SCOPES_EXPR)
        .groupBy("customer_id", *_RANKING_KEYS)
        .count()
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("count") + top_n)))
    )
    score = F.col("prior") + F.when(F.col("is_overall"), 0).otherwise(
        F.col("count") * F.col("share")
    )
    candidates = (
        _build_product_rankings(products.table)
        .join(candidate_ranks, "inner")
        .select("customer_id", "product_id", score.alias("score"))
    )

    unpurchased = (
        union_all([candidates, purchased.select("customer_id", "product_id")])
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .where(~F.col("is_owned"))
    )
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    ranked = unpurchased.select("customer_id", position.alias("position"), "product_id")
    return ranked.where(F.col("position") <= top_n)


def _build_product_rankings(products: DataFrame) -> Lookup:
    """Build a lookup from ranking and rank (``place``) to the product, its buyer ``share`` and ``prior`` score."""
    prior = PRIOR_PRODUCTS * F.col("buyers") / products.agg(F.sum("buyers")).scalar()
    entries = products.withColumn("prior", prior).selectExpr(
        "product_id", "buyers", "prior", _RANKING_SCOPES_EXPR
    )
    ranked = running(
        entries,
        _RANKING_KEYS,
        [F.desc("buyers"), "product_id"],
        detect_hot_keys(entries, _RANKING_KEYS),
        sums={"place": F.lit(1)},
        totals={"all_buyers": F.col("buyers")},
    )
    rankings = ranked.selectExpr(
        *_RANKING_KEYS, "place", "product_id", "prior", "buyers / all_buyers AS share"
    )
    return Lookup.computed(rankings, [*_RANKING_KEYS, "place"], null_is_a_key=True)
