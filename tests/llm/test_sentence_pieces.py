"""Tests for n-best segmentation against exhaustive search, and decoding against the SentencePiece library."""

import tracemalloc
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from airtally.llm import inputs, queries
from airtally.llm.piece_lattice import NO_RIVAL, BatchViterbi, PieceLattice
from airtally.llm.sentence_pieces import (
    COST_PER_NAT,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from airtally.sources.inputs import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import sample_dir


@pytest.fixture(scope="module")
def model_file() -> str:
    return inputs.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel(Path(model_file).read_bytes())


def all_segmentations(text: str, pieces: set[str]) -> Iterator[tuple[str, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in pieces:
            yield from (
                (text[:end], *rest) for rest in all_segmentations(text[end:], pieces)
            )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 4)),
    st.text("abc", min_size=1, max_size=9),
    st.integers(1, 12),
)
def test_a_star_returns_lowest_cost_paths(costs, text, n):
    def path_cost(path) -> int:
        return sum(costs.get(piece, 9) for piece in path)

    lattice = PieceLattice(
        {piece: (cost, (piece,)) for piece, cost in costs.items()}, lambda c: (9, (c,))
    )
    all_paths = sorted(all_segmentations(text, set(costs)), key=path_cost)
    best_paths = [tuple(path) for (path,) in lattice.n_best([text], n)]
    assert list(map(path_cost, best_paths)) == list(map(path_cost, all_paths[:n]))
    assert len(set(best_paths) & set(all_paths)) == len(best_paths)
    margin = (
        path_cost(all_paths[1]) - path_cost(all_paths[0]) if all_paths[1:] else NO_RIVAL
    )
    assert lattice.best(text) == (margin, list(best_paths[0]))


@settings(deadline=None)
@given(
    st.dictionaries(st.text("aé", min_size=1, max_size=4), st.integers(1, 4)),
    st.lists(st.text("aé", min_size=1, max_size=12), min_size=1),
)
def test_batch_viterbi_matches_per_unit_best_paths(costs, units):
    pieces = {
        piece: (cost, (i,))
        for i, (piece, cost) in enumerate(({"a": 2, "é": 1} | costs).items())
    }
    margins, ids, offsets = BatchViterbi(pieces).best(units)
    batched = [
        (margin, ids[start:end].tolist())
        for margin, start, end in zip(margins, offsets, offsets[1:])
    ]
    assert batched == [PieceLattice(pieces, None).best(unit) for unit in units]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"  ,.\né🦤▁", "the", "ing", "inter", "nation", "al", "xq"])
    ).map("".join)
)
def test_document_n_best_matches_full_lattice_search(model, library, text):
    """Compare with a reference that keeps the five lowest costs at each position of the unsplit text."""
    full_text, best_costs = text and " " + text, [[0]]
    for end in range(1, len(full_text) + 1):
        costs = []
        for start in range(max(0, end - 16), end):
            piece_id = (
                0
                if "▁" in full_text[start:end]
                else library.piece_to_id(full_text[start:end].replace(" ", "▁"))
            )
            if piece_id or end - start == 1:
                cost = model.costs[piece_id] * (
                    1 if piece_id else len(full_text[start].encode())
                )
                costs += [prefix_cost + cost for prefix_cost in best_costs[start]]
        best_costs.append(sorted(costs)[:5])
    encoded = pa.table(
        model.encode(pa.array(["before", text, "after"]), 5)
    ).to_pylist()[1]
    assert encoded["scores"] == [-cost / COST_PER_NAT for cost in best_costs[-1]]
    assert len(set(map(tuple, encoded["segmentations"]))) == len(best_costs[-1])
    assert encoded["round_trip"]


def test_all_segmentations_round_trip(any_session, model_file, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> <0x41> ▁mark",
        make_prose(100_000, 1),
        "a" * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    result = encode_pieces(
        with_conflicting_columns(make_documents(any_session, rows)), model_file, 3
    ).collect()
    assert sorted_rows((row.doc_id,) for row in result) == sorted_rows(
        (i,) for i, _ in rows
    )
    for row in result:
        text = dict(rows)[row.doc_id] or ""
        assert row.round_trip and row.scores == sorted(row.scores, reverse=True)
        assert {library.decode(ids) for ids in row.segmentations} == {text}
        assert text or (row.segmentations, row.scores) == ([[]], [0.0])


def test_common_words_match_bpe_segmentation(model, library):
    text = "The quick brown fox jumps over the lazy dog."
    assert (
        model.encode(pa.array([text]), 1)["segmentations"][0].as_py()[0][:3]
        == library.encode(text)[:3]
    )


def test_decode_handles_special_null_and_invalid_ids(spark, model_file, library):
    hello_ids = library.encode("Hello  wörld 🦤\n")
    id_lists = [
        hello_ids,
        [1, *hello_ids, 2],
        [],
        None,
        [None],
        [10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    rows = [(i, ids, "old") for i, ids in enumerate(id_lists)]
    encoded_df = small_table(spark, rows, "i int, ids array<int>, text string")
    texts = [
        text
        for _, text in sorted_rows(decode_pieces(encoded_df, model_file), "i", "text")
    ]
    unknown = library.decode([0])
    assert texts == [
        "Hello  wörld 🦤\n",
        "Hello  wörld 🦤\n",
        "",
        None,
        unknown,
        unknown,
        "�",
    ]


def test_handles_empty_input(spark, model_file):
    assert encode_pieces(make_documents(spark, []), model_file, 2).isEmpty()


def test_long_unit_has_bounded_memory_per_character(model):
    texts = pa.array(["-" * 30_000])
    tracemalloc.start()
    encoded = model.encode(texts, 3)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert encoded["round_trip"][0].as_py() and len(encoded["scores"][0]) == 3
    assert peak_bytes < 40 * 30_000


def test_sample_corpus_round_trips(spark):
    assert (
        queries.sentence_pieces(spark, sample_dir("sf0.001"))
        .selectExpr("bool_and(round_trip)")
        .first()[0]
    )
