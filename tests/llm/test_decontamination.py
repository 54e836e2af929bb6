"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from random import Random

from ordermill.llm.corpus import load
from ordermill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_contamination_report,
)
from ordermill.llm.queries import benchmark_leaks
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    collect_by_doc_id,
    create_documents_df,
    create_table_df,
    generate_text,
    words,
)

_QUESTION_TEMPLATE = "{} walks {} {} to the lake while {} rides a bike, so how many {} does {} cover before {} is back?"
_ORIGINAL_QUESTION = _QUESTION_TEMPLATE.format(
    "Tom", "3.5", "km", "Éva", "km", "Tom", "Éva"
)


def test_reparameterised_questions_match_only_with_consistent_slots(
    spark, either_strategy
):
    cases = {
        f"Quiz: {_ORIGINAL_QUESTION} Answer below.": (True, 1, False),
        _ORIGINAL_QUESTION.upper().replace(" ", " —\n"): (True, 1, False),
        _QUESTION_TEMPLATE.format(
            "Priya", "1,200", "miles", "Olu", "miles", "Priya", "Olu"
        ): (True, 1, True),
        _QUESTION_TEMPLATE.format(
            "Priya", "twelve", "feet", "Olu", "feet", "Priya", "Olu"
        ): (True, 1, True),
        _QUESTION_TEMPLATE.format(
            "Priya", "7", "miles", "Olu", "miles", "Chen", "Olu"
        ): (False, None, False),
        _QUESTION_TEMPLATE.format(
            "Priya", "7", "miles", "Priya", "miles", "Priya", "Priya"
        ): (False, None, False),
        _QUESTION_TEMPLATE.format(
            "Priya", "7", "miles", "Olu", "hours", "Priya", "Olu"
        ): (False, None, False),
        "so, what is the capital of Peru?": (True, 2, True),
        "他问：长江的源头在哪个省份？": (True, 4, False),
        "Ann Bob Cid Dan Eve Fay Gus Hal Ida Jon, yes": (False, None, False),
        "": (False, None, False),
        None: (False, None, False),
    }
    items = [
        (1, _ORIGINAL_QUESTION),
        (1, _ORIGINAL_QUESTION),
        (9, _ORIGINAL_QUESTION),
        (2, "what is the capital of Chile"),
        (3, "yes"),
    ]
    items += [
        (4, "长江的源头在哪个省份"),
        (5, None),
        (6, "Al Bo Cy Di Ed Flo Gil Hy Ivy Jo"),
    ]
    report_df = build_contamination_report(
        create_documents_df(spark, cases), create_table_df(spark, "benchmark", items)
    )
    expected = [(doc_id, *result) for doc_id, result in enumerate(cases.values())]
    assert_same_rows(
        report_df.select("doc_id", "contaminated", "item_id", "reparameterised"),
        expected,
    )


def test_slots_match_multiword_values_and_unit_aliases(spark):
    apples_template = (
        "{0} has {1} apples and gives {2} {3} of them, then {0} buys {4} more today"
    )
    cases = {
        _QUESTION_TEMPLATE.format(
            "Priya", "1", "mile", "Olu", "miles", "Priya", "Olu"
        ): (1, 1.0),
        _QUESTION_TEMPLATE.format(
            "Then Priya", "8", "m", "Olu", "metres", "Priya", "Olu"
        ): (1, 1.0),
        _QUESTION_TEMPLATE.format(
            "Mary Jane",
            "twenty-five",
            "miles",
            "Li Wei",
            "miles",
            "Mary Jane",
            "Li Wei",
        ): (1, 1.0),
        _QUESTION_TEMPLATE.format(
            "Mary Jane", "2 million", "feet", "Li Wei", "feet", "Li Wei", "Li Wei"
        ): (None, 0.0),
        _QUESTION_TEMPLATE.format(
            "Priya", "8", "m", "Olu", "kilometres", "Priya", "Olu"
        ): (None, 0.0),
        apples_template.format("Tom", "12", "Sue", "5", "3"): (2, 1.0),
        apples_template.format(
            "Mr O'Brien", "3 dozen", "Ana Maria Lima", "two", "ten"
        ): (2, 1.0),
        "At last, in the Alps there is a lot of snow": (None, 0.0),
    }
    items = [
        (1, _ORIGINAL_QUESTION),
        (
            2,
            apples_template.format(
                "Anna Maria", "two hundred", "Jean-Luc", "forty-five", "sixty two"
            ),
        ),
    ]
    items += [(3, "say why in the Grand Old Duchy Of Zembla there is a lot of rain")]
    report_df = build_contamination_report(
        create_documents_df(spark, cases), create_table_df(spark, "benchmark", items)
    )
    expected = [(doc_id, *result) for doc_id, result in enumerate(cases.values())]
    assert_same_rows(report_df.select("doc_id", "item_id", "coverage"), expected)


def test_template_matching_detects_slot_heavy_questions_but_not_plain_lists(spark):
    items = [
        (1, "Ann runs 5 km in 30 minutes. How many km does Ann run in 2 hours?"),
        (2, "What is 15 percent of 80?"),
        (3, "Tom has 3 dollars, Sue 4 dollars, Max 9 dollars. Who has most?"),
        (4, "Al, Bo, Cy, Di, Ed, Flo and Gil, Hy, Ivy, Jo, Kim"),
        (5, "1, 2, 3, 4, 5, 6 and 7, 8, 9, 10, 11"),
    ]
    cases = {
        "Bob runs 8 miles in 45 minutes. How many miles does Bob run in 3 hours?": (
            1,
            1.0,
            True,
        ),
        "Try this. What is 20 percent of 350? Show your work.": (2, 1.0, True),
        "Li has 7 euros, Olu 2 euros, Éva 5 euros. Who has most?": (3, 1.0, True),
        items[3][1]: (4, 1.0, False),
        "Bob runs 8 miles in 45 minutes. How many miles does Eve run in 3 hours?": (
            None,
            0.0,
            False,
        ),
        "Oslo is 3 hours of 24": (None, 0.0, False),
        "Ann, Bob, Cid, Dan, Eve, Fay and Gus, Hal, Ida, Jon, Kai": (None, 0.0, False),
        "1, 2, 3, 40, 5, 6 and 7, 80, 9, 10, 11": (None, 0.0, False),
    }
    docs_df = create_documents_df(spark, cases)
    benchmark_df = create_table_df(spark, "benchmark", items)
    expected = [(doc_id, *result) for doc_id, result in enumerate(cases.values())]
    assert_same_rows(
        build_contamination_report(docs_df, benchmark_df).select(
            "doc_id", "item_id", "coverage", "reparameterised"
        ),
        expected,
    )
    assert set(collect_by_doc_id(drop_contaminated(docs_df, benchmark_df))) == {
        doc_id for doc_id, item_id, *_ in expected if item_id is None
    }


def test_detects_partial_overlap_of_at_least_ten_words_at_any_position(spark):
    rng = Random(1)
    item_words = words(rng, 40, "bb")
    texts = [
        f"{generate_text(rng, 50)} {' '.join(item_words[7 : 7 + count])} {generate_text(rng, count)}"
        for count in range(14)
    ]
    texts += [
        " ".join(item_words[:6]),
        " ".join(item_words[6:12]),
        f"{generate_text(rng, 200_000)} {' '.join(item_words)}",
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, texts),
        create_table_df(spark, "benchmark", [(None, " ".join(item_words))]),
    )
    assert set(collect_by_doc_id(clean_df)) == {*range(10), 14, 15}


def test_passage_shared_by_many_items_and_documents_is_aligned_once(
    spark, either_strategy
):
    rng = Random(2)
    instruction = generate_text(rng, 12, "bb")
    items = [
        (i, f"{instruction} {generate_text(rng, 10 + i, 'bb')}") for i in range(30)
    ]
    items += [(100 + i, items[0][1]) for i in range(20)]
    texts = [
        f"{generate_text(rng, i).title()} {instruction} {generate_text(rng, 20)}"
        for i in range(60)
    ]
    docs_df = create_documents_df(spark, [*texts, items[7][1], generate_text(rng, 30)])
    benchmark_df = create_table_df(spark, "benchmark", items)

    contamination = find_contamination(docs_df, benchmark_df)
    assert (contamination.texts.count(), contamination.items.count()) == (61, 2 * 30)
    expected = [(doc_id, 50, 0, 12 / 22) for doc_id in range(60)] + [
        (60, 50, 7, 1.0),
        (61, 0, None, 0.0),
    ]
    assert_same_rows(
        build_contamination_report(docs_df, benchmark_df).select(
            "doc_id", "n_items", "item_id", "coverage"
        ),
        expected,
    )


def test_flags_all_verbatim_matches_in_sample_with_few_false_positives(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    items = [row.text for row in load(spark, data_dir, "benchmark").collect()]
    docs = load(spark, data_dir, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = set(
        collect_by_doc_id(benchmark_leaks(spark, data_dir).where("contaminated"))
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
