from collections import Counter
from random import Random

import corpus_pipeline
from ordermill.llm.corpus import load
from ordermill.llm.token_files import read_tokens
from ordermill.sources.scratch import materialize
from tests.llm.helpers import CLASHING_NAMES, SYLLABLES, generate_text, write_corpus


def test_each_stage_removes_only_its_injected_bad_rows(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 25)
    rows = [
        (doc_id, generate_text(rng, 120, lang), lang, f"s{doc_id % 4}")
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (None, generate_text(rng, 50)),
        (60, generate_text(rng, 50_000), None, None),
    ]
    clean_id_counts = Counter(row[0] for row in rows)
    rows += [
        (100, None, "aa", "s0"),
        (101, "", "aa", "s0"),
        (102, "1 2 3 ?", "bb", "s1"),
    ]
    rows += [rows[0], (110, *rows[0][1:]), (111, f"{rows[1][1]} ung", *rows[1][2:])]
    rows += [(120, f"{generate_text(rng, 80)} {benchmark_text}", "aa", "s2")]
    data_dir = write_corpus(
        tmp_path / "in", CLASHING_NAMES, documents=rows, benchmark=[(1, benchmark_text)]
    )

    docs_df, id_counts_by_stage = load(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes and set(docs_df.collect()) <= set(
            input_df.collect()
        )
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    assert id_counts_by_stage[:3] == [
        clean_id_counts + Counter([0, 110, 111, 120]),
        clean_id_counts + Counter([120]),
        clean_id_counts,
    ]
    assert max(id_counts_by_stage[3].values()) == 2

    manifest = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    )
    assert Counter(row.doc_id for row in manifest) == id_counts_by_stage[3]
    assert [row.start for row in manifest] == [
        0,
        *[row.start + row.n_tokens for row in manifest[:-1]],
    ]
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == len(manifest)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    manifest_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (manifest_df.columns, manifest_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
