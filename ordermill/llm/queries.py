"""Entry points that run each operator with its production settings on the tables in a data directory."""

import itertools
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    arrays,
    decontamination,
    jaccard,
    language,
    licenses,
    lines,
    mixing,
    personal_data,
    quality,
    search,
    token_files,
)
from ordermill.llm.corpus import is_held_out, load
from ordermill.llm.detectors import DETECTORS
from ordermill.llm.shingles import Similarity
from ordermill.llm.tokenizing import tokenizer_path
from ordermill.sources.scratch import new_folder

TRAINING_MIX = mixing.MixConfig(
    mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_repeats=2
)
VOCABULARY, END_ID = "byte_bpe_50k.json", 2
QUERY_ID_STEP, NEIGHBOURS = 50, 5
NEAR_DUPLICATE_SIMILARITY = Similarity(words=3, threshold=0.9)
QUALITY_THRESHOLD = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return mixing.plan_mix(load(spark, data_dir, "documents"), TRAINING_MIX)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", search.quantise("embedding").alias("vector")
    )
    return search.top_k(
        vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line in the corpus."""
    return lines.deduplicate_lines(load(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files for the corpus and return each document's token offset, count and checksum."""
    return write_and_checksum_tokens(
        load(spark, data_dir, "documents"), new_folder(spark, "tokens")
    )


def write_and_checksum_tokens(docs: DataFrame, location: str) -> DataFrame:
    """Write token files at ``location``, and read ``(doc_id, start, n_tokens, ids_crc32)`` back from them."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = arrays.flatten_lists(batch["token_ids"])
            checksums = [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in itertools.pairwise(bounds)
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    token_files.write_tokens(docs, location, tokenizer_path(VOCABULARY), END_ID)
    tokens_df = token_files.read_tokens(docs.sparkSession, location)
    return tokens_df.mapInArrow(
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts by base kind, a digest of the base spans, and a list of all spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return personal_data.find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(detector.kind) for detector in DETECTORS if detector.is_base],
        F.sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on labelled documents outside the held-out set."""
    docs = load(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document references or quotes."""
    return licenses.scan_licenses(load(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose word trigrams have a Jaccard similarity of at least 0.9."""
    return jaccard.find_similarity_groups(
        load(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the item with the highest coverage."""
    return decontamination.build_contamination_report(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the held-out set."""
    features_df = quality.extract_document_features(load(spark, data_dir, "documents"))
    model = quality.fit_quality(
        features_df, load(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(features_df, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
