"""Tests for token encoding and decoding against the sentencepiece library."""

import os
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pulsemend.llm.pieces import decode, encode, load_model, round_trip
from pulsemend.llm.queries import STANDARD_MODEL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    collect_sorted,
    table,
    with_colliding_columns,
)

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], STANDARD_MODEL)
MODEL = load_model(MODEL_PATH)
LIBRARY = SentencePieceProcessor(model_file=MODEL_PATH)

TEXTS = st.lists(
    st.text() | st.text("  ▁\n\rtheanrs=-é<>𠀀", max_size=80), min_size=1, max_size=6
)
IDS = st.sampled_from([0, 1, 2, 35, 259, 264, 28705, 229, 153, 132, 198]) | st.integers(
    0, 31_999
)


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_encode_matches_sentencepiece(texts):
    assert MODEL.encode(pa.array(texts)).to_pylist() == LIBRARY.encode(texts)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(IDS | st.integers(3, 258), max_size=10), min_size=1, max_size=5)
)
def test_decode_matches_sentencepiece(id_sequences):
    actual = MODEL.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist()
    assert actual == [LIBRARY.decode(ids) for ids in id_sequences]


def test_encode_matches_sentencepiece_for_repeated_patterns_and_long_words():
    letters = "".join(random.Random(0).choices("etaoinshr日本", k=30_000))
    texts = [
        pattern * n
        for pattern in (" ", "a", "ab", "=")
        for n in [*range(40), 255, 256, 20_000]
    ]
    texts += [letters, letters[:255], f"a {letters[:300]} b {letters[:400]}"]
    assert MODEL.encode(pa.array(texts)).to_pylist() == LIBRARY.encode(texts)


def test_round_trip_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "A long text, é. " * 200_000]
    df = documents(spark, texts)
    actual = collect_sorted(round_trip(df, MODEL))
    expected_ids = [LIBRARY.encode(text or "") for text in texts]
    assert actual == collect_sorted(decode(encode(df, MODEL), MODEL))
    assert [row.ids for row in actual] == expected_ids
    assert [row.decoded for row in actual] == [
        LIBRARY.decode(ids) for ids in expected_ids
    ]


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark):
    df = table(
        spark,
        [(0, None), (1, [None, 264, 99_999, -1])],
        "doc_id int, ids array<bigint>",
    )
    assert [row.decoded for row in collect_sorted(decode(df, MODEL))] == [
        "",
        " ⁇  a ⁇  ⁇ ",
    ]


def test_handles_colliding_columns_and_empty_input(spark):
    assert_colliding_columns_preserved(
        encode(with_colliding_columns(documents(spark, ["a"])), MODEL), "ids"
    )
    assert round_trip(documents(spark, []), MODEL).collect() == []
