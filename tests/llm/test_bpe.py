"""Tests for the streaming BPE encoder and decoder, using the ``tokenizers`` library as the reference."""

import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from lakeloom.errors import ModelError
from lakeloom.llm import bpe, queries
from lakeloom.llm.transducer import (
    StreamingDecoder,
    StreamingEncoder,
    compute_lookahead_bytes,
)
from lakeloom.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpora import documents, pack_token_ids, prose
from tests.support import collect_sorted_rows

PARTS = [
    "a",
    "the",
    "tion",
    "é",
    "語",
    "😀",
    "𐐀",
    "7",
    "½",
    " ",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "'",
    "s",
    "ll",
    "!",
    "<|",
    "<|endoftext|>",
    "x" * 20,
    " " * 20,
    "'" * 20,
    "1" * 20,
]


@pytest.fixture(scope="module")
def encoder(vocabulary) -> StreamingEncoder:
    return StreamingEncoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary) -> StreamingDecoder:
    return StreamingDecoder(vocabulary)


def split_into_chunks(data, chunk_size: int) -> list:
    return [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]


def make_toy_vocabulary(merges: list[tuple[str, str]]) -> Vocabulary:
    tokens = [*map(chr, range(256)), *map("".join, merges)]
    merge_ids = [
        (tokens.index(left), tokens.index(right), tokens.index(left + right))
        for left, right in merges
    ]
    return Vocabulary(
        [token.encode("latin-1") for token in tokens], merge_ids, {}, r"\w+"
    )


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(PARTS), max_size=30).map("".join), st.integers(1, 40))
def test_encoding_matches_reference_for_any_chunk_size(
    encoder, tokenizer, text, chunk_size
):
    assert b"".join(
        encoder.encode(split_into_chunks(text, chunk_size))
    ) == pack_token_ids(tokenizer.encode(text).ids)


def test_encoding_matches_reference_for_unicode_letters_and_numbers(encoder, tokenizer):
    text = "".join(
        f"a{chr(codepoint)}'s 1"
        for codepoint in range(0, 0x34000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert b"".join(encoder.encode([text])) == pack_token_ids(
        tokenizer.encode(text).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["etaoinshr", "a", " ", "-=.", "0123456789", "語é"]
)
def test_encodes_long_pretoken_with_bounded_buffer(
    encoder, tokenizer, vocabulary, alphabet
):
    text = "".join(random.Random(0).choices(alphabet, k=30_000)) + " end"
    packed_ids = b""
    buffer_limit = 2 * compute_lookahead_bytes(vocabulary) + 200
    assert buffer_limit < len(text) / 3
    for encoded_chunk in encoder.encode(split_into_chunks(text, 97)):
        assert encoder.pending < buffer_limit
        packed_ids += encoded_chunk
    assert packed_ids == pack_token_ids(tokenizer.encode(text).ids)


def test_lookahead_covers_cascading_merges():
    # Appending "f" to "abcde" turns a|bc|de into ab|cd|ef, changing tokens up to five bytes earlier.
    assert (
        compute_lookahead_bytes(
            make_toy_vocabulary(
                [("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
            )
        )
        == 5
    )
    assert (
        compute_lookahead_bytes(
            make_toy_vocabulary([("a", "b"), ("b", "c"), ("c", "d")])
        )
        == 1
    )


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 2 + seed % 12:
        merges.append(
            rng.choice(
                [
                    pair
                    for pair in product(tokens, tokens)
                    if "".join(pair) not in tokens
                ][:12]
            )
        )
        tokens.append("".join(merges[-1]))
    toy_vocab = make_toy_vocabulary(merges)
    text = "".join(rng.choices(tokens, k=2000))
    reference = Tokenizer(
        models.BPE(
            {token: toy_vocab.token_bytes.index(token.encode()) for token in tokens},
            merges,
        )
    )
    assert b"".join(
        StreamingEncoder(toy_vocab).encode(split_into_chunks(text, 3))
    ) == pack_token_ids(reference.encode(text).ids)


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ModelError):
        compute_lookahead_bytes(make_toy_vocabulary([("ab", "a"), ("a", "b")]))
    with pytest.raises(ModelError):
        Vocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)), st.integers(1, 5))
def test_decoding_matches_reference_for_invalid_utf8(
    decoder, tokenizer, token_ids, chunk_size
):
    assert "".join(
        decoder.decode(split_into_chunks(pack_token_ids(token_ids), 4 * chunk_size))
    ) == tokenizer.decode(token_ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a<|endoftext|>😀\x00"),
        (3, "twice"),
        (3, "twice"),
        (4, prose(0, 150_000)),
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary)
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        (doc_id, pack_token_ids(tokenizer.encode(text or "").ids))
        for doc_id, text in rows
    )
    assert collect_sorted_rows(
        bpe.decode(encoded_df, vocabulary)
    ) == collect_sorted_rows((doc_id, text or "") for doc_id, text in rows)


def test_handles_empty_input_and_null_token_ids(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).count() == 0
    null_tokens_df = spark.createDataFrame(
        pa.table(
            {"doc_id": [1], "token_ids": pa.array([None], pa.binary()), "text": ["x"]}
        )
    )
    assert collect_sorted_rows(bpe.decode(null_tokens_df, vocabulary)) == [(1, "")]


def test_round_trip_query_matches_reference(
    spark, medium_extract, sample_texts, tokenizer
):
    expected = [
        (
            doc_id,
            len(encoding.ids),
            sha256(pack_token_ids(encoding.ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), encoding in zip(
            sample_texts.items(), map(tokenizer.encode, sample_texts.values())
        )
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, medium_extract)) == sorted(
        expected
    )
