import itertools
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyarrow import orc
from tokenizers import Tokenizer

from ordermill.llm.queries import END_ID, VOCABULARY, write_and_checksum_tokens
from ordermill.llm.token_files import read_tokens, write_tokens
from ordermill.llm.tokenizing import Encoder, tokenizer_path
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    configured,
    get_physical_plan,
)
from tests.llm.helpers import create_documents_df, create_table_df, generate_text

_EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0 ",
    "  ",
    "'s",
    "'ll",
    "'",
    "a",
    "The",
    "é",
    "語",
    "😀",
    "7",
    "٣",
    ".",
    "?!",
]
_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from([*_EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|"]), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[VOCABULARY, "word_bpe_49k.json"])
def both_encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = tokenizer_path(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(VOCABULARY)))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=strategies.lists(_TEXT_STRATEGY | strategies.text(max_size=20), max_size=6)
)
def test_chunked_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, tokenizer = both_encoders
    encoded = [
        token_ids[start:end].tolist()
        for _, token_ids, offsets in encoder.encode(pa.array(texts, pa.string()))
        for start, end in itertools.pairwise(offsets)
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_token_offsets_follow_doc_id_order_across_files(spark, tmp_path, ids_of):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 30), "bb"))
        for doc_id in range(-5, 200)
    ]
    rows += [
        (200, None),
        (201, generate_text(rng, 100_000)),
        *[(202, "again")] * 80,
        (None, "last"),
    ]
    expected, start = [], 0
    for doc_id, text in rows:
        token_ids = ids_of(text)
        expected.append(
            (
                doc_id,
                start,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4").tobytes()),
            )
        )
        start += len(token_ids)
    with configured(spark, LARGE_SCALE_CONFIG):
        shuffled_df = create_table_df(spark, "documents", rng.sample(rows, len(rows)))
        assert_same_rows(
            write_and_checksum_tokens(shuffled_df, str(tmp_path / "tokens")), expected
        )
    assert len(list(tmp_path.glob("tokens/documents/*.orc"))) > 3


def test_orc_files_have_stripes_and_row_indexes_for_predicate_pushdown(
    spark, tmp_path, ids_of
):
    rng = Random(2)
    texts = [generate_text(rng, 20) for _ in range(6000)]
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_tokens(
            create_documents_df(spark, texts),
            str(tmp_path),
            tokenizer_path(VOCABULARY),
            END_ID,
            stripe_bytes=1 << 16,
        )
    orc_files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("documents/*.orc"))]
    assert all(
        file.nstripes > 1 and file.row_index_stride == 1000 for file in orc_files
    )
    assert [
        token_ids
        for file in orc_files
        for token_ids in file.read()["token_ids"].to_pylist()
    ] == list(map(ids_of, texts))

    filtered_df = read_tokens(spark, str(tmp_path)).where("doc_id = 4321")
    assert "EqualTo(doc_id,4321)" in get_physical_plan(filtered_df)
    assert [row.token_ids for row in filtered_df.collect()] == [ids_of(texts[4321])]
