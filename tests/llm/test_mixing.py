from collections import Counter
from random import Random

import pytest

from ordermill.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.helpers import assert_same_rows
from tests.llm.helpers import create_table_df

MIX = MixConfig(cyclic_weights([5, 2, 1]), budget=1.5, max_repeats=2)


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Compute per-source targets, redistributing excess budget until no source exceeds its cap."""
    capped_targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in capped_targets]
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped_sources
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = rng.choices(
        ["B", "a", "a10", "a2", "é", "\U0001f600", None], [9, 1, 6, 2, 3, 4, 3], k=6000
    )
    return [
        (doc_id, "w\t" * rng.randint(0, 9), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_targets_are_capped_redistributed_and_met_within_tolerance(
    spark, rows, either_strategy
):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    weights = dict(zip(["B", "a", "a10", "a2", "é", "\U0001f600", None], [5, 2, 1] * 3))
    targets = compute_expected_targets(sizes, weights, 1.5, 2)
    sampled_sizes = Counter()
    plan = plan_mix(create_table_df(spark, "documents", rows), MIX).collect()
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert int(row.rate) <= row.copies <= min(int(row.rate) + 1, 2)
        assert row.taken == row.copies * len(rows[row.doc_id][1].split())
        sampled_sizes[row.source] += row.taken
    assert len(plan) == len(rows)
    assert sampled_sizes == pytest.approx(targets, rel=0.08)


def test_mix_matches_planned_copies_regardless_of_row_order(spark, rows):
    planned_copies = {
        row.doc_id: row.copies
        for row in plan_mix(create_table_df(spark, "documents", rows), MIX).collect()
    }
    expected = [(*row, None) for row in rows for _ in range(planned_copies[row[0]])]
    assert_same_rows(
        mix_documents(
            create_table_df(spark, "documents", rows[::-1]).repartition(5), MIX
        ),
        expected,
    )


def test_unweighted_or_empty_sources_get_zero_target_and_caps_override_budget(spark):
    docs_df = create_table_df(
        spark,
        "documents",
        [(1, "a b", None, "x"), (2, "a\xa0b c", None, "y"), (3, None, None, "z")],
    )
    plan_df = plan_mix(
        docs_df, MixConfig(named_weights({"x": 1, "z": 4}), budget=10, max_repeats=3)
    )
    expected = [(1, 2, 6.0, 6), (2, 2, 0.0, 0), (3, 0, 0.0, 0)]
    assert_same_rows(plan_df.select("doc_id", "size", "target", "taken"), expected)
