import re
from random import Random

import pytest

from ordermill.llm.license_notices import NOTICES
from ordermill.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    words,
)


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def test_counts_every_license_phrase_occurrence(spark):
    cases = {
        None: (0, 0, None, None, "", "", 0.0),
        "": (0, 0, None, None, "", "", 0.0),
        "(MIT\n_license), mit-License; submit license": (6, 2, 0, 2, "mit", "mit", 0.5),
        "é general public license apache license mit licenseé": (
            8,
            2,
            1,
            4,
            "apache,gpl",
            "apache,gpl",
            0.5,
        ),
        "Released under the MIT License. All rights reserved": (
            8,
            1,
            3,
            3,
            "mit",
            "all-rights-reserved,mit",
            1.0,
        ),
        "x " * 200_000
        + "MIT license": (200_002, 1, 200_000, 200_000, "mit", "mit", 0.5),
    }
    assert_same_rows(
        scan_licenses(create_documents_df(spark, cases)),
        [(doc_id, *row) for doc_id, row in enumerate(cases.values())],
    )


@pytest.mark.parametrize("tenths", [6, 9])
def test_prefilters_preserve_all_brute_force_block_matches(spark, tenths):
    rng = Random(tenths)
    texts = []
    for notice in [*NOTICES] * 8:
        sampled_words = [word for word in notice.split() if rng.random() > 0.12]
        noisy_words = [
            token
            for word in sampled_words
            for token in (word, *words(rng, rng.choice([0, 0, 0, 4])))
        ]
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.randint(0, 70)),
                    "\n".join(noisy_words),
                    generate_text(rng, 9),
                ]
            )
        )
    stride = max(len(words_of(notice)) for notice in NOTICES)
    results = collect_by_doc_id(
        scan_licenses(
            create_documents_df(spark, texts),
            tenths / 10,
            phrases={"never said": "none"},
        )
    )
    for doc_id, doc_words in enumerate(map(words_of, texts)):
        matches = []
        for notice, label in NOTICES.items():
            notice_words = set(words_of(notice))
            max_overlap = max(
                len(notice_words.intersection(doc_words[start : start + 2 * stride]))
                for start in range(0, len(doc_words), stride)
            )
            if 10 * max_overlap >= tenths * len(notice_words):
                matches.append((max_overlap / len(notice_words), label))
        assert results[doc_id].labels == ",".join(
            sorted({label for _, label in matches})
        )
        assert results[doc_id].score == pytest.approx(max(matches, default=[0])[0])
    assert 50 < sum(bool(row.labels) for row in results.values()) < len(texts)
