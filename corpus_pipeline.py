"""Five-stage pipeline that turns raw documents into token files for training.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the
cluster's shared directory, so losing an executor recomputes at most part of one stage.
All stages except the last preserve the input schema. See ``ordermill.llm`` for how nulls,
duplicates and other edge cases are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import decontamination, jaccard, language, mixing, queries
from ordermill.llm.corpus import is_held_out, load
from ordermill.llm.shingles import Similarity
from ordermill.sources.scratch import new_folder, materialize, materialize_result

NEAR_DUPLICATE_SIMILARITY = Similarity(words=5, threshold=0.8)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match a language known to the model."""
    return language.keep_languages(
        docs, language.fit_languages(docs.where(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mixing.mix_documents(docs, queries.TRAINING_MIX)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write token ids as ORC, then read them back and return each row's offset and checksum."""
    return queries.write_and_checksum_tokens(
        docs, location or new_folder(spark, "tokens")
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return ``(doc_id, start, n_tokens, ids_crc32)`` per written row.

    Token files are written to ``location``, or by default to a scratch directory that lasts until the application ends.
    """
    docs = load(spark, sf_dir, "documents")
    *transform_stages, write = (stage for _, stage in PIPELINE_STAGES)
    for stage in transform_stages:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return materialize(
        write(spark, docs, sf_dir, location) if location else write(spark, docs, sf_dir)
    )
