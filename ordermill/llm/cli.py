"""One command per corpus operator. Each reads a Parquet table and writes to an output path that must not exist yet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ordermill.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    lines,
    mixing,
    personal_data,
    quality,
    search,
)
from ordermill.llm.shingles import Similarity
from ordermill.llm.token_files import write_tokens
from ordermill.runner import spark_session
from ordermill.sources import files
from ordermill.sources.scratch import released_afterwards


def _keep_languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Train a language classifier on the lang column and keep documents in the requested languages."""
    training_docs = (
        docs.sparkSession.read.parquet(args.learn_from) if args.learn_from else docs
    )
    return language.keep_languages(
        docs, language.fit_languages(training_docs), wanted=args.wanted
    )


def _drop_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs, Similarity(args.words, args.threshold))


def _drop_repeated_lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove lines within the maximum edit distance of an earlier line in the corpus."""
    return lines.drop_repeated_lines(docs, args.max_edits)


def _drop_contaminated(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop documents that contain an item from the benchmark table (item_id, text)."""
    return decontamination.drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    )


def _mask(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace personal data and secrets with placeholders naming their type."""
    return personal_data.mask_personal_data(docs)


def _scan_licenses(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Report the licenses that each document names or quotes."""
    return licenses.scan_licenses(docs)


def _score_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Train a quality model on labels (doc_id, quality) and score every document."""
    features = quality.extract_document_features(docs)
    return quality.score_quality(
        features,
        quality.fit_quality(features, docs.sparkSession.read.parquet(args.labels)),
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Upsample or downsample documents to match the target weight of each source."""
    weighting = mixing.named_weights(dict(args.weight), args.other_weight)
    return mixing.mix_documents(
        docs, mixing.MixConfig(weighting, args.budget, args.max_repeats)
    )


def _search(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """For each query, find the embeddings (vec_id, embedding) with the highest quantised inner products."""
    tables = embeddings.sparkSession.read.parquet(args.queries), embeddings
    queries, candidates = (
        table.withColumn("vector", search.quantise("embedding")) for table in tables
    )
    return search.top_k(queries, candidates, args.neighbours)


def _tokenize(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the token ids of every document to ORC files."""
    write_tokens(docs, args.output, args.tokenizer_file, args.end_id)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *extra_inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in ("source", *extra_inputs, "output"):
            subparser.add_argument(path_arg)
        return subparser

    language_parser = add_command("keep-languages", _keep_languages)
    language_parser.add_argument(
        "--learn-from", help="labelled documents; by default the source itself"
    )
    language_parser.add_argument(
        "--wanted", nargs="+", help="by default every learned language"
    )

    dedup_parser = add_command("drop-near-duplicates", _drop_near_duplicates)
    dedup_parser.add_argument(
        "--words", type=int, default=Similarity().words, help="the words in a shingle"
    )
    dedup_parser.add_argument(
        "--threshold",
        type=float,
        default=Similarity().threshold,
        help="the least Jaccard index",
    )

    add_command("drop-repeated-lines", _drop_repeated_lines).add_argument(
        "--max-edits", type=int, default=2
    )
    add_command("drop-leaks", _drop_contaminated, "benchmark")
    add_command("mask", _mask)
    add_command("scan-licenses", _scan_licenses)
    add_command("score-quality", _score_quality, "labels")

    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weight",
        type=_parse_source_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    mix_parser.add_argument(
        "--other-weight",
        type=float,
        default=1.0,
        help="the weight of each source that is not named",
    )
    mix_parser.add_argument(
        "--budget",
        type=float,
        default=mixing.MixConfig.budget,
        help="the mix's size over that of the corpus",
    )
    mix_parser.add_argument(
        "--max-repeats", type=float, default=mixing.MixConfig.max_repeats
    )

    add_command("search", _search, "queries").add_argument(
        "--neighbours", type=int, default=5
    )
    add_command("tokenize", _tokenize, "tokenizer_file").add_argument(
        "--end-id", type=int, required=True
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    with spark_session(f"ordermill.llm {args.command}") as spark, released_afterwards():
        if files.exists(spark, args.output):
            raise FileExistsError(f"{args.output} is already in use")
        result = args.action(spark.read.parquet(args.source), args)
        if result is not None:
            result.write.parquet(args.output)
