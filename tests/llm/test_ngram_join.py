"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import pytest

from airtally.definitions import load_query
from airtally.llm import fragment_overlap, queries
from airtally.llm.common import linking, shared_keys
from airtally.llm.ngram_join import drop_near_duplicates, ngram_components, ngram_pairs
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    replace_random_words,
    make_words,
    make_prose,
    split_words,
)
from tests.support import assert_tables_equal, run_sql, sample_dir


def shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def make_overlapping_texts() -> list[str | None]:
    chain = [make_prose(120, 1)]
    for step in range(7):
        chain.append(replace_random_words(chain[-1], 1, step))
    shared_prefix = make_prose(70, 2)
    words = make_words(44, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x x x",
    ]
    texts += [*reversed(chain), chain[3], chain[3].upper()]
    texts += [
        replace_random_words(make_prose(100, 4), i % 4, 50 + i) for i in range(80)
    ]
    texts += [f"{shared_prefix} {make_prose(1 + i % 16, 200 + i)}" for i in range(48)]
    return texts + [
        " ".join(words[:length]) for length in (19, 20, 23, 24, 36, 37, 43, 44)
    ]


@pytest.mark.parametrize(
    "size, percent, fragments", [(4, 85, 4), (5, 80, 1), (2, 50, 7)]
)
def test_components_match_brute_force(strained, size, percent, fragments):
    texts = make_overlapping_texts()
    shingle_sets = [shingles(text, size) for text in texts]
    labels = corpus.connected_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
    )
    result = ngram_components(
        make_documents(strained, enumerate(texts)), size, percent / 100, fragments
    )
    expected = zip(range(len(texts)), map(len, shingle_sets), labels)
    assert sorted_rows(result, "doc_id", "n_shingles", "component_id") == sorted_rows(
        expected
    )


def test_pairs_and_link_counts_match_brute_force(strained, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SIDE", 16)
    monkeypatch.setattr(fragment_overlap, "_CROWDED_PAIRS_PER_MEMBER", 2)
    texts = make_overlapping_texts()
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            corpus.jaccard(shingle_sets[a], shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    n_links = [
        sum(corpus.jaccard(shingle_set, other) >= 0.8 for other in shingle_sets)
        - bool(shingle_set)
        for shingle_set in shingle_sets
    ]
    result = ngram_pairs(make_documents(strained, enumerate(texts)))
    assert sorted_rows(result.pairs) == sorted_rows(
        pair for pair in pairs if pair[3] >= 0.8
    )
    assert sorted_rows(result.members) == sorted_rows(
        zip(range(len(texts)), canonical_ids, n_links)
    )


def test_pairs_handle_duplicate_rows_and_null_ids(spark):
    words = make_words(9, 2)
    rows = [
        (7, " ".join(words)),
        (7, " ".join(words)),
        (None, " ".join(words[:8])),
        (3, None),
        (4, ""),
    ]
    result = ngram_pairs(corpus.with_conflicting_columns(make_documents(spark, rows)))
    assert sorted_rows(result.pairs) == [(None, 7, 4, 0.8)]
    assert sorted_rows(result.members) == sorted_rows(
        [(7, 7, 2), (7, 7, 2), (None, None, 2), (3, 3, 0), (4, 4, 0)]
    )


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_tables_equal(
        queries.ngram_jaccard_join(spark, data_dir),
        run_sql(load_query("ngram_jaccard_join"), data_dir),
    )


def test_handles_skewed_component_spanning_one_third_of_corpus(spark):
    original = make_prose(150, 1)
    footer = make_prose(30, 2)
    texts = [
        (
            replace_random_words(original, i % 2, i)
            if i % 3 == 0
            else f"{make_prose(40, i)} {footer}"
        )
        for i in range(7500)
    ]
    result = ngram_components(make_documents(spark, enumerate(texts)))
    assert sorted_rows(result, "doc_id", "component_id") == sorted_rows(
        (i, i if i % 3 else 0) for i in range(7500)
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = make_prose(200_000, 1)
    words = make_words(9, 2)
    retained_rows = [
        (1, long_text),
        (3, None),
        (4, None),
        (5, "a b"),
        (5, "c d"),
        (None, "e"),
        (7, " ".join(words)),
    ]
    duplicate_rows = [
        (2, replace_random_words(long_text, 50, 3)),
        (5, "a b"),
        (None, "A B"),
        (8, " ".join(words[:8])),
    ]
    result = drop_near_duplicates(
        corpus.with_conflicting_columns(
            make_documents(spark, duplicate_rows + retained_rows)
        )
    )
    assert sorted_rows(result) == sorted_rows(
        corpus.with_conflicting_columns(make_documents(spark, retained_rows))
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in ngram_pairs(make_documents(spark, [])))


def test_components_match_brute_force_with_shared_paragraphs(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "_PROBE_HITS", 3)
    monkeypatch.setattr(linking, "TILE_SIDE", 64)
    monkeypatch.setattr(fragment_overlap, "_CROWDED_PAIRS_PER_MEMBER", 4)
    paragraphs = [make_prose(40, seed) for seed in range(11)]
    rng = Random(0)
    texts = [" ".join(rng.sample(paragraphs, rng.randint(4, 6))) for _ in range(600)]
    shingle_sets = [shingles(text, 4) for text in texts]
    labels = corpus.connected_components(
        shingle_sets, lambda a, b: 185 * len(a & b) >= 85 * (len(a) + len(b))
    )
    result = ngram_components(make_documents(spark, enumerate(texts)), 4, 0.85)
    assert sorted_rows(result, "doc_id", "component_id") == sorted_rows(
        enumerate(labels)
    )
