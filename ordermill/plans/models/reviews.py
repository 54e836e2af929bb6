"""Aspect-based sentiment analysis of Portuguese customer reviews.

A topic is a noun that appears as the subject of a clause in many reviews, as in "o prazo ...". Clauses are
scored with a sentiment lexicon bootstrapped from the reviews: starting from a few seed words, each iteration
adds words that occur almost exclusively in reviews of one polarity (Yarowsky, 1995). Texts are deduplicated
first, so each is analysed only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.text import strip_accents
from ordermill.functions.times import month_of
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize, materialize_with_metrics

# Portuguese seed words for the sentiment lexicon, with accents stripped.
POSITIVE_WORDS = "adorei boa bom excelente gostei melhor otima otimo perfeito recomendo valeu".split()
NEGATIVE_WORDS = "atraso atrasou decepcao defeito devolucao horrivel pessimo pior quebrado ruim troca".split()

_CLAUSE_BREAK = r"(?:[.,;:!?\n]|\be\b|\bmas\b)\s*+(?=[oa]s? )"
_SUBJECT = r"\A\s*+[oa]s? (\p{L}++(?: d[aeo] \p{L}++)?)"
_PASSES = 3
# Minimum frequency ratio between polarities, and minimum text count, to add a word to the lexicon.
_LEAST_ODDS, _LEAST_TEXTS = 6.0, 3


def topic_report(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Aggregate ``reviews``, ``share``, ``praises``, ``complaints`` and ``tone`` by supplier, month and topic.

    A subject is a topic if it appears in at least ``min_share`` of the distinct texts; other clauses get a null topic.
    A review counts once per topic. ``tone`` is the net sentiment, from -1 (all negative) to 1 (all positive).
    """
    group_keys = ["supplier", "order_month"]
    reviewed = orders.where(F.col("review").rlike(r"\p{L}")).withColumn(
        "text", F.xxhash64("review")
    )
    text_counts = materialize(
        reviewed.groupBy(
            "supplier", month_of("order_date").alias("order_month"), "text"
        ).count()
    )
    totals = Lookup.computed(
        text_counts.groupBy(*group_keys).agg(F.sum("count").alias("total")),
        group_keys,
        null_is_a_key=True,
    )
    sentiments = Lookup.computed(
        _extract_topic_sentiment(
            reviewed.select("text", "review").distinct(), min_share
        ),
        ["text"],
    )

    def count_reviews(polarity: int) -> Column:
        return coalesce_zero(F.sum(F.when(F.col("tone") == polarity, F.col("count"))))

    counts = [
        F.sum("count").alias("reviews"),
        count_reviews(1).alias("praises"),
        count_reviews(-1).alias("complaints"),
    ]
    topic_counts = totals.join(
        sentiments.join(text_counts, "inner").groupBy(*group_keys, "topic").agg(*counts)
    )
    share_expr = "reviews / total AS share"
    sentiment_expr = "(praises - complaints) / reviews AS tone"
    return topic_counts.selectExpr(
        *group_keys,
        "topic",
        "reviews",
        share_expr,
        "praises",
        "complaints",
        sentiment_expr,
    )


def _extract_topic_sentiment(texts: DataFrame, min_share: float) -> DataFrame:
    """Return the sentiment (``tone``: -1, 0 or 1) of each topic in each text."""
    texts, metrics = materialize_with_metrics(texts, count=F.count("*"))
    clauses = texts.select(
        "text",
        F.explode(F.split(strip_accents(F.col("review")), _CLAUSE_BREAK)).alias(
            "clause"
        ),
    )
    subject = F.nullif(F.regexp_extract("clause", _SUBJECT, 1), F.lit("")).alias(
        "subject"
    )
    # Treat a negation and the following word as a single token.
    token = F.explode(
        F.regexp_extract_all("clause", F.lit(r"(?:\bnao )?\p{L}++"), 0)
    ).alias("word")
    tokens = materialize(
        clauses.select("text", subject, "clause")
        .select("text", "subject", token)
        .distinct()
    )

    subject_counts = (
        tokens.dropna().groupBy("subject").agg(F.count_distinct("text").alias("texts"))
    )
    topics = subject_counts.where(
        F.col("texts") >= min_share * metrics["count"]
    ).selectExpr("subject", "subject AS topic")
    scored_tokens = _build_sentiment_lexicon(tokens).join(
        Lookup.computed(topics, ["subject"]).join(tokens)
    )
    return scored_tokens.groupBy("text", "topic").agg(
        F.signum(coalesce_zero(F.sum("polarity"))).cast("int").alias("tone")
    )


def _build_sentiment_lexicon(tokens: DataFrame) -> Lookup:
    """Bootstrap a lookup of sentiment words and their ``polarity`` (-1 or 1) from the seed words."""
    seed_polarity = F.when(F.col("word").isin(POSITIVE_WORDS), 1).when(
        F.col("word").isin(NEGATIVE_WORDS), -1
    )
    seed_polarity = seed_polarity.when(
        F.col("word").isin([f"nao {word}" for word in POSITIVE_WORDS]), -1
    )
    scored_tokens = tokens.withColumn("polarity", seed_polarity)
    for _ in range(_PASSES):
        scored_texts = (
            scored_tokens.groupBy("text")
            .agg(F.sum("polarity").alias("tone"))
            .where("tone != 0")
        )
        scored_texts, metrics = materialize_with_metrics(
            scored_texts,
            pleased=F.count_if(F.col("tone") > 0),
            cross=F.count_if(F.col("tone") < 0),
        )
        positive_count, negative_count = (
            F.count_if(condition)
            for condition in (F.col("tone") > 0, F.col("tone") < 0)
        )
        odds = ((positive_count + 0.5) / (metrics["pleased"] + 1)) / (
            (negative_count + 0.5) / (metrics["cross"] + 1)
        )
        learned_polarity = F.when(
            (odds >= _LEAST_ODDS) & (positive_count >= _LEAST_TEXTS), 1
        )
        learned_polarity = learned_polarity.when(
            (1 / odds >= _LEAST_ODDS) & (negative_count >= _LEAST_TEXTS), -1
        )
        occurrences = (
            tokens.select("text", "word").distinct().join(scored_texts, "text", "left")
        )
        lexicon = occurrences.groupBy("word").agg(
            F.coalesce(seed_polarity, learned_polarity).alias("polarity")
        )
        lexicon = Lookup.computed(lexicon.dropna(), ["word"])
        scored_tokens = lexicon.join(tokens, "inner")
    return lexicon
