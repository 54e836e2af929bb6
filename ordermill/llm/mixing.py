"""Resample data sources to match target mixture weights.

Sizes are summed per source, and each source gets a target size and a corresponding sampling rate. A document
is emitted ``floor(rate)`` times, plus once more if its hash falls below the rate's fractional part. Only
partial sums are shuffled, so sources may be arbitrarily skewed and there may be any number of them.
A null source is treated as a separate source. A source without words has rate 0.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import coalesce_zero
from ordermill.functions.draws import DEFAULT_SEED, KeyedRandom
from ordermill.llm.corpus import DOC_KEY, select_with_doc_key, row_struct, text_or_empty
from ordermill.operators.lookup import Lookup
from ordermill.operators.running import running_overall
from ordermill.sources.scratch import materialize, materialize_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code-point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = running_overall(
            sources, [F.asc_nulls_last("source")], sums={"number": F.lit(1)}
        )
        index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), index)
        ).drop("number")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a source mix.

    Attributes:
        weighting: assigns relative weights to sources. Sources with weight 0 or less are excluded.
        budget: the size of the mix as a multiple of the size of the corpus.
        max_repeats: the maximum sampling rate per source; any shortfall is redistributed to the others by weight.
    """

    weighting: Weighting
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = DEFAULT_SEED


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return the sampling plan: ``(doc_id, size, source_size, target, taken, source, rate, copies)`` per document.

    ``size`` is the document size expression and defaults to the word count; ``taken`` is ``size * copies``.
    Every row counts towards its source's size, and duplicate rows get the same number of copies.
    """
    sizes = materialize(_sizes(docs, size))
    plan = (
        _compute_sampling_rates(sizes, config)
        .join(sizes, "inner")
        .withColumn("copies", _copy_count(config))
    )
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        "rate",
        "copies",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Emit each document, unchanged, as many times as :func:`plan_mix` specifies."""
    with_rates = _compute_sampling_rates(_sizes(docs, size), config).join(
        select_with_doc_key(docs, F.col("source").cast("string"), row_struct()), "inner"
    )
    return with_rates.select(
        "row", F.explode(F.array_repeat(F.lit(True), _copy_count(config)))
    ).select("row.*")


def _sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    return select_with_doc_key(
        docs,
        F.col("source").cast("string"),
        (word_count() if size is None else coalesce_zero(size)).alias("size"),
    )


def _copy_count(config: MixConfig) -> Column:
    base_copies = F.floor("rate")
    has_extra_copy = (
        KeyedRandom(DOC_KEY, config.seed).fraction("extra copy")
        < F.col("rate") - base_copies
    )
    return (base_copies + has_extra_copy.cast("int")).cast("int")


def _compute_sampling_rates(sizes: DataFrame, config: MixConfig) -> Lookup:
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        source_sizes, total=coalesce_zero(F.sum("source_size"))
    )
    sources = config.weighting(sources).withColumn(
        "most", F.col("source_size") * float(config.max_repeats)
    )
    size_per_weight = _size_per_weight(
        sources.where("weight > 0"), config.budget * metrics["total"]
    )
    target = F.least("most", F.greatest("weight", F.lit(0.0)) * size_per_weight)
    rate = coalesce_zero(F.try_divide(target, "source_size"))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    return Lookup.computed(rates, ["source"], null_is_a_key=True)


def _size_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the size per unit of weight after redistributing the shortfall of capped sources (water-filling).

    Sources reach their cap in order of ``most / weight``. Each gives a candidate level: the budget left after
    capping all earlier sources, divided by the total weight of this and all later ones. The maximum is the solution.
    """
    sums = {"supplied": F.col("most"), "served": F.col("weight")}
    order_by = [F.col("most") / F.col("weight"), "source"]
    cumulative = running_overall(
        sources, order_by, sums=sums, totals={"all_weights": F.col("weight")}
    )
    candidate_level = F.try_divide(
        budget - F.expr("supplied - most"), F.expr("all_weights - (served - weight)")
    )
    return cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
