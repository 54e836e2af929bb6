import itertools
import re
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pytest

from ordermill.llm import blocking
from ordermill.llm.count_tree import CountTree
from ordermill.llm.jaccard import (
    TILE_SHINGLES,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from ordermill.llm.queries import near_duplicate_groups
from ordermill.llm.shingles import Similarity
from ordermill.statements import load_statement
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    FEW_PARTITIONS_CONFIG,
    assert_same_rows,
    configured,
)
from tests.llm.helpers import create_documents_df, create_table_df, generate_text, words


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def cluster_brute_force(texts: list[str | None], similarity: Similarity) -> list[tuple]:
    shingle_sets, group_ids = [
        get_shingles(text, similarity.words) for text in texts
    ], list(range(len(texts)))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        is_similar = left and 100 * len(left & right) >= round(
            100 * similarity.threshold
        ) * len(left | right)
        if is_similar and group_ids[a] != group_ids[b]:
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_ids.count(group_id))
        for doc_id, group_id in enumerate(group_ids)
    ]


def generate_near_duplicates(
    rng: Random, size: int, num_words: int, drifts: bool
) -> list[str]:
    """Generate a base text and randomly edited copies. With `drifts`, derive each copy from the previous one."""
    copies = [words(rng, num_words)]
    for _ in range(size - 1):
        copy = list(copies[-1 if drifts else 0])
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(copy) + 1)
            copy[position : position + rng.randint(0, 2)] = words(
                rng, rng.randint(0, 2)
            )
        copies.append(copy)
    return [" ".join(copy) for copy in copies]


@pytest.mark.parametrize(
    ("similarity", "tile_shingles", "options"),
    [
        (Similarity(3, 0.9), TILE_SHINGLES, {}),
        (Similarity(5, 0.8), 8000, LARGE_SCALE_CONFIG | FEW_PARTITIONS_CONFIG),
        (Similarity(1, 0.85), 2500, {}),
    ],
)
def test_groups_match_brute_force(spark, similarity, tile_shingles, options):
    rng = Random(similarity.words)
    texts = generate_near_duplicates(
        rng, 260, 90, drifts=False
    ) + generate_near_duplicates(rng, 60, 150, drifts=True)
    for _ in range(60):
        texts += generate_near_duplicates(
            rng, rng.randint(1, 5), rng.randint(1, 120), drifts=False
        )
    passage = generate_text(rng, 60)
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 12))}" for _ in range(40)]
    rng.shuffle(texts)
    with configured(spark, options):
        groups_df = find_similarity_groups(
            create_documents_df(spark, texts), similarity, tile_shingles
        )
        assert_same_rows(groups_df, cluster_brute_force(texts, similarity))


def test_similarity_join_returns_all_class_pairs_and_edge_counts(spark):
    rng = Random(9)
    texts = [
        *generate_near_duplicates(rng, 120, 80, drifts=False),
        *generate_near_duplicates(rng, 30, 60, drifts=True),
        None,
        "",
    ]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    jaccard_scores = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in itertools.permutations(enumerate(shingle_sets), 2)
        if x
    }
    edges = {pair: score for pair, score in jaccard_scores.items() if score >= 0.8}

    members_df, pairs_df = find_similar_pairs(
        create_documents_df(spark, texts), Similarity(3, 0.8), tile_shingles=10_000
    )
    edge_counts = Counter(a for a, _ in edges)
    assert_same_rows(
        members_df.drop("class_id"),
        [(doc_id, edge_counts[doc_id]) for doc_id in range(len(texts))],
    )
    class_ids = {row.doc_id: row.class_id for row in members_df.collect()}
    assert_same_rows(
        pairs_df,
        {
            (class_ids[a], class_ids[b], edges[a, b])
            for a, b in edges
            if class_ids[a] < class_ids[b]
        },
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    numbered_words = [f"w{i}" for i in range(22)]
    long_doc_words = words(Random(1), 150_000)
    texts = [
        " ".join(numbered_words),
        " ".join(numbered_words[:20]),
        " ".join(numbered_words[3:]),
        " ".join(long_doc_words),
        " ".join(long_doc_words[900:]),
    ]
    texts += [
        None,
        "",
        " \n",
        "A  b",
        "a\tB ",
        "b a",
        "a",
        "É",
        "é",
        "a\xa0b",
        "x x x x x",
        "x x x",
    ]
    expected = cluster_brute_force(texts, Similarity(3, 0.9))
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        13,
        14,
        15,
        15,
    ]
    assert_same_rows(
        find_similarity_groups(create_documents_df(spark, texts), Similarity(3, 0.9)),
        expected,
    )


def test_blocking_address_collisions_do_not_drop_edges(spark, monkeypatch):
    monkeypatch.setattr(blocking, "_NODE_BITS", 2)
    monkeypatch.setattr(blocking, "_ADDRESS_BITS", 10)
    monkeypatch.setattr(blocking, "_LABEL_BITS", 10)
    rng = Random(4)
    texts = [
        text
        for _ in range(50)
        for text in generate_near_duplicates(rng, 3, rng.randint(5, 200), drifts=False)
    ]
    assert_same_rows(
        find_similarity_groups(create_documents_df(spark, texts), Similarity()),
        cluster_brute_force(texts, Similarity()),
    )


def test_count_tree_returns_all_similar_sets_and_prunes_most_others():
    rng, similarity = Random(1), Similarity(3, 0.8)
    texts = [
        text
        for _ in range(100)
        for text in generate_near_duplicates(rng, 4, 120, drifts=False)
    ]
    tree = CountTree(similarity.sets(pa.array(texts)), similarity)
    shingle_sets = [get_shingles(text, 3) for text in texts]
    for i in range(0, len(texts), 7):
        similar_indices = {
            j
            for j, shingles in enumerate(shingle_sets)
            if 5 * len(shingles & shingle_sets[i])
            >= 4 * len(shingles | shingle_sets[i])
        }
        assert (
            similar_indices
            <= set(tree.candidates(i))
            <= set(range(i // 4 * 4, i // 4 * 4 + 4))
        )


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(Random(seed), 200) for seed in range(3))
    rows = [
        (5, first),
        (3, f"{first} end", "b"),
        (3, f"{first} end", "a"),
        (None, first),
        (3, second),
        (None, third),
    ]
    rows += [(8, None), (9, "")]
    deduplicated_df = drop_near_duplicates(
        create_table_df(spark, "documents", rows), Similarity()
    ).select("doc_id", "text", "lang")
    expected = [
        (3, f"{first} end", "a"),
        (3, second, None),
        (None, third, None),
        (8, None, None),
        (9, "", None),
    ]
    assert_same_rows(deduplicated_df, expected)


def test_near_duplicate_groups_match_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_root}/sf0.01/documents.parquet'"
        )
        expected = connection.execute(
            load_statement("groups_of_close_copies")
        ).fetchall()
    assert any(size > 1 for *_, size in expected)
    assert_same_rows(near_duplicate_groups(spark, str(data_root / "sf0.01")), expected)
