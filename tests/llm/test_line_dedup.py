"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import queries
from airtally.llm.common import linking
from airtally.llm.line_dedup import dedup_lines
from airtally.llm.minhash import MinHasher, pair_similarities, similarity_matrix
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    replace_random_words,
    make_words,
    jaccard,
    split_words,
)


def make_line(n_words: int, seed: int) -> str:
    return " ".join(make_words(n_words, seed))


def shingles(text: str) -> set[str]:
    return {text[start : start + 5] for start in range(max(len(text) - 4, 1))}


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Keep the first line of each near-duplicate component. `rows` must be sorted by document ID."""
    doc_lines = [(text or "").split("\n") for _, text in rows]
    positions = [
        (row_idx, line_idx)
        for row_idx, lines in enumerate(doc_lines)
        for line_idx, text in enumerate(lines)
        if split_words(text)
    ]
    shingle_sets = [
        shingles(doc_lines[row_idx][line_idx]) for row_idx, line_idx in positions
    ]
    labels = corpus.connected_components(
        shingle_sets, lambda a, b: jaccard(a, b) >= 0.8
    )
    duplicate_positions = {
        position for i, position in enumerate(positions) if labels[i] != i
    }
    result = []
    for row_idx, (doc_id, text) in enumerate(rows):
        retained_lines = [
            line
            for line_idx, line in enumerate(doc_lines[row_idx])
            if (row_idx, line_idx) not in duplicate_positions
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines[row_idx]) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("words", [8, 25, 200])
def test_minhash_estimates_jaccard_and_lsh_bands_find_similar_pairs(words):
    texts = [make_line(words, seed) for seed in range(600)]
    variants = [
        replace_random_words(text, 1 + words // 20, 1000 + seed)
        for seed, text in enumerate(texts)
    ]
    exact_jaccard = np.array(
        [jaccard(shingles(a), shingles(b)) for a, b in zip(texts, variants)]
    )
    hasher = MinHasher(width=5, bands=24, rows=7)
    signature_matches = hasher.signatures(pa.array(texts)) == hasher.signatures(
        pa.array(variants)
    )
    assert signature_matches.mean() == pytest.approx(exact_jaccard.mean(), abs=0.01)
    keys = hasher.band_keys(pa.array(texts))
    variant_keys = hasher.band_keys(pa.array(variants))
    assert (keys != variant_keys).all(axis=1)[exact_jaccard >= 0.8].sum() <= 3
    assert len(np.unique(keys)) == keys.size


def test_exact_similarities_match_set_based_jaccard():
    texts = ["aaaaa", "aaaaaaa", "🙂漢字é" * 3, "🙂漢字é🙂"]
    texts += [replace_random_words(make_line(900, 1), 30 * i, i + 2) for i in range(6)]
    expected = np.array(
        [[jaccard(shingles(a), shingles(b)) for b in texts] for a in texts]
    )
    assert (
        pair_similarities(pa.array(texts), 5) == expected[::2, 1::2].diagonal()
    ).all()
    assert (
        similarity_matrix(pa.array(texts), 5, np.arange(7), np.arange(2, 10))
        == expected[:7, 2:]
    ).all()


def test_keeps_one_line_per_component(strained, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SIDE", 6)
    chain = [make_line(40, 1)]
    for step in range(6):
        chain.append(replace_random_words(chain[-1], 2, 100 + step))
    template = make_line(14, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *reversed(chain),
        "ab\nab\n\nab \n\nabc",
        "🙂漢字é" * 3,
        "🙂漢字é" * 4,
    ]
    texts += [
        f"{make_line(9, 10 + i)}\nAll rights kept.\n{replace_random_words(template, i % 3, 200 + i)}"
        for i in range(60)
    ]
    rows = [*enumerate(texts), (None, f"{chain[0]}\nonly here")]
    assert jaccard(shingles(chain[0]), shingles(chain[-1])) < 0.8
    result = dedup_lines(make_documents(strained, rows[::-1]), bands=40, rows=4)
    assert sorted_rows(result, "doc_id", "text", "n_removed_lines") == sorted_rows(
        reference_line_dedup(rows)
    )


def test_handles_ties_duplicate_rows_long_texts_and_extra_columns(spark):
    long_line = make_line(60_000, 3)
    many_lines = "\n".join(f"{i:x}" for i in range(30_000))
    rows = [
        (1, "mnopqrst"),
        (1, "mnopqrst"),
        (2, "mnopqrstu"),
        (3, "MNOPQRS"),
        (3, "MNOPQRST"),
    ]
    rows += [
        (4, long_line),
        (5, replace_random_words(long_line, 9, 4)),
        (6, f"{many_lines}\n{many_lines}"),
    ]
    df = corpus.with_conflicting_columns(make_documents(spark, rows))
    result = dedup_lines(df)
    expected = [*rows[:2], (2, ""), *rows[3:6], (5, ""), (6, many_lines)]
    assert jaccard(shingles(rows[1][1]), shingles(rows[2][1])) == 0.8
    assert sorted_rows(result, "doc_id", "text") == sorted_rows(expected)
    assert result.columns == [*df.columns, "n_removed_lines"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_lines_is_unchanged(spark, rows):
    assert (
        sorted_rows(dedup_lines(make_documents(spark, rows)), "doc_id", "text") == rows
    )


def test_job_matches_brute_force_with_default_bands(spark, tmp_path):
    lines = [
        replace_random_words(make_line(25, seed % 60), seed % 4, 1000 + seed)
        for seed in range(210)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::70])) for doc_id in range(70)]
    make_documents(spark, rows).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = reference_line_dedup(rows)
    assert 40 < sum(n_removed for *_, n_removed in expected) < 150
    assert sorted_rows(queries.line_dedup(spark, str(tmp_path))) == sorted_rows(
        expected
    )
