"""Tests for the streaming BPE encoder and decoder against `tokenizers` and a non-streaming reference."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm import queries
from airtally.llm.bpe_coding import decode_bpe, encode_bpe, load_merge_list
from airtally.llm.bpe_merges import MergeList
from airtally.llm.bpe_pieces import END_OF_TEXT, character_kinds
from airtally.llm.bpe_transducer import END_ID, StreamDecoder, StreamEncoder
from airtally.llm.inputs import read_corpus, tokenizer_file
from airtally.sources.inputs import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import sample_dir

TOKENIZER_PATH = tokenizer_file(queries.BYTE_TOKENIZER)
TEXT_FRAGMENTS = [
    *"'''stmd aZ09-!\n\t\x1c\x85\xa0é漢🙂",
    "  ",
    "re",
    "ve",
    "ll",
    " the",
    "<|endoftext|>",
    "<|end",
    "|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def merges():
    return load_merge_list(TOKENIZER_PATH)


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode_in_chunks(merges, text, chunk_size):
    encoder = StreamEncoder(merges, character_kinds())
    chunks = [
        *(
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ),
        END_OF_TEXT,
    ]
    *ids, last_id = np.concatenate([encoder.feed(chunk) for chunk in chunks]).tolist()
    assert (last_id, encoder.held_bytes()) == (END_ID, 0)
    return ids


def make_merge_list(pairs):
    tokens = dict.fromkeys(
        [*(bytes([byte]) for byte in range(256)), *map(b"".join, pairs)]
    )
    return MergeList.of(
        {token: token_id for token_id, token in enumerate(tokens)}, pairs, {}
    )


def reference_bpe_merge(pairs, text):
    tokens = [bytes([byte]) for byte in text.encode()]
    for left, right in pairs:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
    return tokens


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ),
    st.integers(1, 40),
)
def test_chunked_encoding_matches_library(library, merges, parts, chunk_size):
    assert encode_in_chunks(merges, "".join(parts), chunk_size) == encode_with_library(
        library, "".join(parts)
    )


def test_pretokenization_matches_library_across_unicode_planes(library, merges):
    code_points = [
        *range(0, 0xD800, 3),
        *range(0xE000, 0x20000, 3),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode_in_chunks(merges, text, 9973) == encode_with_library(library, text)


@pytest.mark.parametrize(
    "alphabet", ["-", "-=*", " ", " \n", "0123456789", "ÃÂ", "etaoinshr", "漢字🙂"]
)
def test_long_pretoken_streams_with_bounded_buffer(library, merges, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    encoder = StreamEncoder(merges, character_kinds())
    emitted = []
    for start in range(0, len(text), 700):
        emitted += encoder.feed(text[start : start + 700]).tolist()
        assert encoder.held_bytes() < 2 * merges.lookahead
    expected = encode_with_library(library, text)
    assert emitted + encoder.feed(END_OF_TEXT).tolist() == [*expected, END_ID]
    assert encode_in_chunks(merges, text, len(text)) == expected


def test_lookahead_is_exact_for_chained_merges():
    pairs = [(b"e", b"f"), (b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert (
        reference_bpe_merge(pairs, "abcde")[0]
        != reference_bpe_merge(pairs, "abcdef")[0]
    )
    assert make_merge_list(pairs).lookahead == 5
    assert make_merge_list(pairs[::-1]).lookahead == 1


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    pairs = []
    while len(pairs) < 3 + seed:
        left, right = rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            pairs.append((left, right))
    merges = make_merge_list(pairs)
    text = "".join(rng.choices("abc", k=300))
    assert [
        merges.spellings[i] for i in encode_in_chunks(merges, text, 1)
    ] == reference_bpe_merge(pairs, text)


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="used before"):
        make_merge_list([(b"ab", b"a"), (b"a", b"b")])
    with pytest.raises(ValueError, match="byte-level"):
        load_merge_list(tokenizer_file(queries.WORD_TOKENIZER))


def test_decoding_random_ids_matches_library(library, merges):
    rng = random.Random(0)
    decoder = StreamDecoder(pa.array(merges.spellings))
    utf8_boundary_ids = [
        merges.byte_ids[byte]
        for byte in bytes.fromhex("61808f909fa0bfc1c2e0e1edf0f1f4f5")
    ]
    for _ in range(3000):
        ids = rng.choices(
            [*utf8_boundary_ids, rng.randrange(50_256), 50_256, 60_000], k=9
        )
        chunk_size = rng.randint(1, 5)
        parts = [
            decoder.feed(np.array(ids[start : start + chunk_size]))
            for start in range(0, len(ids), chunk_size)
        ]
        assert "".join([*parts, decoder.finish()]) == library.decode(
            ids, skip_special_tokens=False
        )


def test_edge_case_rows_round_trip_without_truncation(any_session, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        make_prose(90_000, 1),
        "=" * 600_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "it's")]
    encoded_df = encode_bpe(
        with_conflicting_columns(make_documents(any_session, rows)), TOKENIZER_PATH
    )
    expected = [(doc_id, encode_with_library(library, text)) for doc_id, text in rows]
    assert sorted_rows(encoded_df) == sorted_rows(
        (doc_id, len(ids), pack_ids(ids)) for doc_id, ids in expected
    )
    assert sorted_rows(decode_bpe(encoded_df, TOKENIZER_PATH)) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_handles_empty_input_and_malformed_ids(spark):
    assert (
        encode_bpe(make_documents(spark, []), TOKENIZER_PATH, with_decoded=True).count()
        == 0
    )
    malformed_df = small_table(
        spark, [(1, None), (2, pack_ids([64, 65])[:-1])], "doc_id long, ids binary"
    )
    assert sorted_rows(decode_bpe(malformed_df, TOKENIZER_PATH)) == [(1, ""), (2, "a")]


def test_sample_corpus_round_trip_matches_library(spark, library):
    expected = []
    for doc_id, text in (
        read_corpus(spark, sample_dir("sf0.001")).select("doc_id", "text").collect()
    ):
        ids = encode_with_library(library, text)
        payloads = (
            pack_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted_rows(
        queries.bpe_round_trip(spark, sample_dir("sf0.001"))
    ) == sorted_rows(expected)
