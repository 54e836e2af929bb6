"""Tests for CLI commands chained through stored tables. The email address and benchmark item are synthetic."""

from random import Random

import pytest

from ordermill.llm.cli import main
from ordermill.llm.queries import VOCABULARY
from ordermill.llm.token_files import read_tokens
from ordermill.llm.tokenizing import tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.helpers import collect_by_doc_id, generate_text, write_corpus


@pytest.fixture
def corpus(tmp_path) -> str:
    rng = Random(1)
    item = generate_text(rng, 20)
    docs = [
        (doc_id, generate_text(rng, 80, lang), lang, lang)
        for doc_id, lang in enumerate(["aa", "cc"] * 6)
    ]
    docs += [(20, *docs[0][1:]), (21, f"{generate_text(rng, 60)} {item}", "aa", "aa")]
    docs += [
        (22, f"{generate_text(rng, 80)} ana@shop.example MIT license", "aa", "mail")
    ]
    vectors = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 2.0])]
    return write_corpus(
        tmp_path,
        documents=docs,
        benchmark=[(1, item)],
        labels=[(0, 1), (1, 0)],
        embeddings=vectors,
    )


def test_each_command_reads_previous_output(spark, corpus):
    main(
        [
            "keep-languages",
            f"{corpus}/documents.parquet",
            f"{corpus}/known",
            "--wanted",
            "aa",
        ]
    )
    main(["drop-near-duplicates", f"{corpus}/known", f"{corpus}/distinct"])
    main(
        [
            "drop-leaks",
            f"{corpus}/distinct",
            f"{corpus}/benchmark.parquet",
            f"{corpus}/clean",
        ]
    )
    main(["mask", f"{corpus}/clean", f"{corpus}/masked"])
    masked_docs = collect_by_doc_id(spark.read.parquet(f"{corpus}/masked"))
    assert set(masked_docs) == {0, 2, 4, 6, 8, 10, 22} and masked_docs[
        22
    ].text.endswith("<EMAIL> MIT license")

    main(
        [
            "mix",
            f"{corpus}/masked",
            f"{corpus}/mixed",
            "--weight",
            "mail=1",
            "--other-weight",
            "0",
        ]
    )
    main(
        [
            "tokenize",
            f"{corpus}/mixed",
            str(tokenizer_path(VOCABULARY)),
            f"{corpus}/tokens",
            "--end-id",
            "7",
        ]
    )
    token_rows = read_tokens(spark, f"{corpus}/tokens").collect()
    assert [(row.doc_id, row.token_ids[-1]) for row in token_rows] == [(22, 7)] * 2


def test_reports_cover_every_row(spark, corpus):
    def run_report(command: str, *tables: str):
        main(
            [
                command,
                *[f"{corpus}/{name}.parquet" for name in tables],
                f"{corpus}/{command}",
            ]
        )
        return spark.read.parquet(f"{corpus}/{command}")

    assert set(
        collect_by_doc_id(
            run_report("scan-licenses", "documents").where("labels = 'mit'")
        )
    ) == {22}
    assert set(
        collect_by_doc_id(
            run_report("drop-repeated-lines", "documents").where("text = ''")
        )
    ) == {20}
    assert (
        run_report("score-quality", "documents", "labels")
        .where("score BETWEEN 0 AND 1")
        .count()
        == 15
    )
    nearest_df = run_report("search", "embeddings", "embeddings").where("rank = 1")
    assert_same_rows(nearest_df.select("query_id", "vec_id"), [(1, 2), (2, 3), (3, 2)])


def test_rejects_non_empty_output_path(spark, corpus):
    with pytest.raises(FileExistsError):
        main(["mask", f"{corpus}/documents.parquet", corpus])
