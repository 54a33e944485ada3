"""Tests for suffix-array run detection against a brute-force search over all periods and positions."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from airtally.llm import queries, tandem_repeats
from airtally.llm.inputs import read_corpus
from airtally.llm.periodic_runs import collapse_runs, max_exponent_run
from airtally.llm.suffix_array import SuffixArray
from airtally.llm.tandem_repeats import branching_squares, find_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir

UNITS = st.lists(st.integers(0, 2), max_size=5)
SYMBOLS = st.lists(UNITS | UNITS.map(lambda unit: unit * 4))


def reference_runs(words, min_words=6, min_exponent=4):
    """Return (start, length, period) for each run. Periods are tried in ascending order to keep the smallest."""
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if pos + period - start >= max(min_words, min_exponent * period):
                    periods.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse(words):
    runs = reference_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )


def add_sentinels(symbols):
    return np.array([-1, *symbols, -2])


def find_run_tuples(symbols):
    return [
        (start - 1, end - start, period)
        for start, end, period in zip(*find_runs(add_sentinels(symbols)))
    ]


def collect_results(df):
    return sorted_rows(
        (row.doc_id, row.n_words, [*map(tuple, row.runs)], row.text)
        for row in df.collect()
    )


@settings(max_examples=200, deadline=None)
@given(SYMBOLS)
def test_suffix_array_and_branching_squares_match_brute_force(units):
    sequence = add_sentinels(sum(units, [])).tolist()
    index = SuffixArray.of(np.array(sequence))
    size = len(sequence)
    suffixes = sorted(sequence[pos:] for pos in range(size))
    assert [sequence[pos:] for pos in index.starts] == suffixes
    assert index.lcp[1:-1].tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)
    ]
    assert {square for batch in branching_squares(index) for square in zip(*batch)} == {
        (end, half)
        for end in range(size)
        for half in range(1, end // 2 + 1)
        if sequence[end - 2 * half : end - half] == sequence[end - half : end]
        and sequence[end - half] != sequence[end]
    }


@settings(max_examples=300, deadline=None)
@given(SYMBOLS)
def test_finds_all_runs(units):
    assert find_run_tuples(sum(units, [])) == reference_runs(sum(units, []), 2, 2)


def test_finds_nested_runs_in_fibonacci_word_with_small_batches(monkeypatch):
    monkeypatch.setattr(tandem_repeats, "_TESTED_AT_ONCE", 50)
    previous, word = [0], [0, 1]
    while len(word) < 900:
        previous, word = word, word + previous
    assert find_run_tuples(word) == reference_runs(word, 2, 2)


def test_collapse_handles_edge_cases_and_overlapping_runs(any_session):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a " * 5, "a " * 6, "A a " * 4, "a b " * 3 + "a"]
    texts += [("x " * 6 + "y\n") * 4 + "x y " * 4]
    texts += [
        " ".join(rng.choices(["a", "a a a", "a b", "é"], k=40)) for _ in range(60)
    ]
    rows = [*enumerate(texts), (8, "a " * 6), (None, "no no no no no no no")]
    result_df = collapse_runs(
        with_conflicting_columns(make_documents(any_session, rows)).withColumn(
            "runs", lit(1)
        )
    )
    assert collect_results(result_df) == sorted_rows(
        (doc_id, *reference_collapse(split_words(text))) for doc_id, text in rows
    )


def test_very_long_runs_are_not_split(spark):
    passage = " ".join(split_words(make_prose(20_000, 1)))
    rows = [(1, "go " * 300_000 + "stop"), (2, "Once: " + f"{passage} " * 5)]
    assert collect_results(collapse_runs(make_documents(spark, rows))) == [
        (1, 300_001, [(0, 300_000, 1)], "go stop"),
        (2, 100_001, [(1, 100_000, 20_000)], f"Once: {passage}"),
    ]


def test_max_exponent_run_returns_first_run_on_tie(spark):
    rows = [(1, "a b " * 6 + "c " * 6), (2, "c " * 6 + "a b " * 6 + "a"), (3, "none")]
    result_df = collapse_runs(make_documents(spark, rows)).withColumn(
        "run", max_exponent_run(col("runs"))
    )
    assert sorted_rows(result_df, "doc_id", "run.*") == [
        (1, 0, 12, 2),
        (2, 6, 13, 2),
        (3, None, None, None),
    ]


def test_handles_empty_input_and_rejects_invalid_exponent(spark):
    assert collapse_runs(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="two periods"):
        collapse_runs(make_documents(spark, []), min_exponent=1.5)


def test_short_sample_documents_match_reference(spark):
    texts = dict(
        read_corpus(spark, sample_dir("sf0.001")).select("doc_id", "text").collect()
    )
    results = collect_results(queries.collapsed_runs(spark, sample_dir("sf0.001")))
    assert len(results) == len(texts)
    for doc_id, *actual in results:
        assert actual[0] > 1500 or tuple(actual) == reference_collapse(
            split_words(texts[doc_id])
        )
