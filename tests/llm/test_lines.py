from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.llm.edit_distance import edit_distance
from ordermill.llm.lines import deduplicate_lines, drop_repeated_lines
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    FEW_PARTITIONS_CONFIG,
    assert_same_rows,
    configured,
)
from tests.llm.helpers import CLASHING_NAMES, create_documents_df, create_table_df

_ALPHABET = "abcdé語😀"


def apply_random_edits(rng: Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", rng.choice(_ALPHABET)])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def levenshtein(a: str, b: str) -> int:
    previous_row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (char_a != char_b),
                )
            )
        previous_row = row
    return previous_row[-1]


def deduplicate_lines_brute_force(
    texts: list[str], max_edits: int, min_length: int
) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        output_lines, n_repeated, n_similar = [], 0, 0
        for line in text.split("\n"):
            if not line:
                output_lines.append(line)
                continue
            candidates = (
                seen_line
                for seen_line in seen
                if min(len(line), len(seen_line)) >= min_length
            )
            if line in seen:
                n_repeated += 1
            elif any(
                abs(len(line) - len(candidate)) <= max_edits
                and levenshtein(line, candidate) <= max_edits
                for candidate in candidates
            ):
                n_similar += 1
            else:
                output_lines.append(line)
            seen.add(line)
        expected.append(
            (
                doc_id,
                "\n".join(output_lines),
                text.count("\n") + 1,
                n_repeated,
                n_similar,
            )
        )
    return expected


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein_up_to_max_edits(spark, max_edits):
    rng = Random(max_edits)
    lines = [
        "".join(rng.choices(_ALPHABET[: rng.randint(1, 7)], k=rng.randint(0, 90)))
        for _ in range(3000)
    ]
    pairs_df = spark.createDataFrame(
        [(line, apply_random_edits(rng, line, rng.randint(0, 9))) for line in lines],
        ["a", "b"],
    )
    expected = F.least(F.levenshtein("a", "b"), F.lit(max_edits + 1))
    assert not pairs_df.where(
        ~edit_distance(F.col("a"), F.col("b"), max_edits).eqNullSafe(expected)
    ).collect()


@pytest.mark.parametrize(
    ("max_edits", "min_length", "splitting", "options"),
    [
        (2, 16, {}, {}),
        (
            3,
            5,
            {"crowd": 2, "tile_lines": 3},
            LARGE_SCALE_CONFIG | FEW_PARTITIONS_CONFIG,
        ),
    ],
)
def test_line_deduplication_matches_brute_force(
    spark, max_edits, min_length, splitting, options
):
    rng = Random(max_edits)
    base_lines = [
        "".join(rng.choices(_ALPHABET, k=rng.randint(3, 42))) for _ in range(150)
    ]
    lines = [
        apply_random_edits(rng, base_line, rng.randint(0, 4))
        for base_line in base_lines * 2 + [max(base_lines, key=len)] * 60
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    expected = deduplicate_lines_brute_force(texts, max_edits, min_length)
    assert sum(row[4] for row in expected) > 40
    with configured(spark, options):
        assert_same_rows(
            deduplicate_lines(
                create_documents_df(spark, texts), max_edits, min_length, **splitting
            ),
            expected,
        )


def test_deduplicates_short_lines_by_exact_match_and_preserves_blank_lines(spark):
    texts = [
        "Read more\n\nYes\n*",
        " Read more\r\n\n \t\nYet\n*",
        "Privacy Policy\nRead more\nPrivacy Policy",
    ]
    expected = [
        (0, texts[0], 4, 0, 0),
        (1, "\n \t\nYet", 5, 2, 0),
        (2, "Privacy Policy", 3, 2, 0),
    ]
    assert_same_rows(deduplicate_lines(create_documents_df(spark, texts)), expected)


def test_keeps_only_first_line_of_large_near_duplicate_cluster(spark):
    texts = [
        "\n".join(
            f"Page {50 * doc_id + line_index:05} of the collected works"
            for line_index in range(50)
        )
        for doc_id in range(600)
    ]
    non_empty_df = deduplicate_lines(create_documents_df(spark, texts)).where(
        "text != ''"
    )
    assert_same_rows(
        non_empty_df, [(0, "Page 00000 of the collected works", 50, 0, 49)]
    )


def test_handles_nulls_duplicate_ids_and_long_lines(spark):
    line = "the same line, again and again"
    long_line = "".join(Random(1).choices("abcdefgh", k=60_000))
    rows = [
        (1, f"{line}\n\nshort\n \t{line}\r\nshort"),
        (2, None),
        (3, ""),
        (4, long_line),
        (4, long_line),
        (5, f"x{long_line}y"),
    ]
    rows += [
        (None, "a line of a row without an id"),
        (6, "a line of a row without an id!"),
    ]
    expected = [
        (1, f"{line}\n\nshort", 5, 2, 0),
        (2, None, 1, 0, 0),
        (3, "", 1, 0, 0),
        (5, "", 1, 0, 1),
    ]
    expected += [(4, long_line, 1, 0, 0)] * 2 + [
        (None, "a line of a row without an id", 1, 0, 0),
        (6, "", 1, 0, 1),
    ]
    assert_same_rows(
        deduplicate_lines(create_table_df(spark, "documents", rows)), expected
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    texts = [
        "a line that is long enough\nhi",
        "a line that is long enough!\nhi\nho",
        None,
        "",
    ]
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    docs_df = create_documents_df(spark, texts).withColumns(extra_columns)
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.collect(),
        create_documents_df(spark, [texts[0], "ho", None, ""])
        .withColumns(extra_columns)
        .collect(),
    )
