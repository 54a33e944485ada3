"""Tests for text quality signals, the label model, quality rules and the classifier."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, struct

from airtally.llm import inputs, quality_classifier, queries
from airtally.llm.label_model import fit_label_model
from airtally.llm.quality_classifier import train_quality_classifier
from airtally.llm.quality_rules import Rule, filter_quality, score_quality
from airtally.sources.inputs import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    make_junk_text,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_mixed_corpus(count: int, seed: int = 0) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth document is junk."""
    return [
        (
            i,
            (
                make_junk_text(i // 5, i + seed)
                if i % 5 == 0
                else make_prose(60 + i, i + seed)
            ),
        )
        for i in range(count)
    ]


def test_base_counts_match_reference_on_edge_cases(any_session):
    half_repeated = " ".join(["x"] * 30 + [f"w{i}" for i in range(30)])
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "a b",
        "c a b c",
        "l\nl\n \n \nl\r\nl",
        "#*$%&|<>!",
        half_repeated,
    ]
    texts += [
        half_repeated[:-4],
        make_prose(49, 1),
        make_prose(50, 1),
        make_prose(400_000, 2),
        "spam " * 300_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7]), (7, "same id")]
    scored_df = score_quality(
        with_conflicting_columns(make_documents(any_session, rows))
    )
    assert sorted_rows(scored_df, *BASE_COLUMNS) == sorted_rows(
        (i, *reference_base_counts(text)) for i, text in rows
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    accuracy_draws, coverage_draws = rng.random((2, 20_000, 5))
    votes = np.where(accuracy_draws < accuracies, true_labels, -true_labels) * (
        coverage_draws < 0.7
    )
    votes_df = small_table(
        spark, list(map(tuple, votes.tolist())), "a int, b int, c int, d int, e int"
    )
    model = fit_label_model(votes_df)
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.coverage["a"] == pytest.approx(0.7, abs=0.02)
    posteriors = votes_df.select(model.posterior(struct("*"))).toArrow()[0].to_numpy()
    is_positive = true_labels[:, 0] > 0
    assert ((posteriors > 0.5) == is_positive).mean() > (
        (votes.sum(axis=1) >= 0) == is_positive
    ).mean() + 0.03


def test_single_failed_rule_does_not_drop_good_document(spark):
    repeated_lines_text = make_prose(200, 900) + "\nRead more." * 6
    rows = [*make_mixed_corpus(100), (101, repeated_lines_text)]
    scored_by_id = {
        row.doc_id: row for row in score_quality(make_documents(spark, rows)).collect()
    }
    assert {i for i, row in scored_by_id.items() if not row.kept} == set(
        range(0, 100, 5)
    )
    assert scored_by_id[101].votes.repeated_lines == -1


def test_quality_threshold_is_inclusive(spark):
    scored_df = score_quality(
        make_documents(spark, [(1, make_prose(60, 1))]), rules=[Rule("silent")]
    )
    assert sorted_rows(scored_df, "quality", "kept") == [(0.5, True)]


def test_filter_leaves_passing_rows_unchanged(spark):
    rows = [
        *make_mixed_corpus(20),
        (1, make_prose(61, 1)),
        (None, make_prose(80, 50)),
        (25, None),
    ]
    documents_df = with_conflicting_columns(make_documents(spark, rows))
    filtered_df = filter_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert sorted_rows(filtered_df) == sorted_rows(
        documents_df.filter("doc_id IS NULL OR doc_id % 5 != 0")
    )


def test_classifier_scores_unseen_and_edge_case_documents(spark):
    classifier = train_quality_classifier(
        with_conflicting_columns(make_documents(spark, make_mixed_corpus(300)))
    )
    edge_cases = [
        (200, None),
        (205, ""),
        (210, " \n"),
        (201, make_prose(300_000, 1)),
        (None, make_prose(99, 2)),
    ]
    rows = [*make_mixed_corpus(100, seed=5000), *edge_cases, edge_cases[-1]]
    scored_df = classifier.score(with_conflicting_columns(make_documents(spark, rows)))
    assert sorted_rows(scored_df, "doc_id", "kept") == sorted_rows(
        (i, i is None or i % 5 > 0) for i, _ in rows
    )
    assert (
        sorted_rows(scored_df.filter("doc_id IN (200, 205, 210)"), "quality")
        == [(0.0,)] * 3
    )


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert score_quality(empty_df).isEmpty() and filter_quality(empty_df).isEmpty()
    untrained = train_quality_classifier(empty_df)
    assert untrained.score(empty_df).isEmpty()
    assert sorted_rows(untrained.score(make_documents(spark, [(1, "a tie")]))) == [
        (1, 0.5, True)
    ]


@pytest.mark.parametrize("query", [queries.quality_rules, queries.quality_classifier])
def test_predictions_agree_with_held_out_labels(spark, query):
    data_dir = sample_dir("sf0.01")
    predictions_df = query(spark, data_dir).select("doc_id", "kept")
    labelled_df = predictions_df.join(
        inputs.read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.1


def test_label_model_matches_row_wise_expectation_maximisation(spark):
    rng = np.random.default_rng(3)
    true_labels = rng.choice([1, -1], (150, 1), p=[0.7, 0.3])
    votes = (
        true_labels * rng.choice([1, -1, 0], (150, 3), p=[0.6, 0.15, 0.25])
    ).tolist()

    def likelihood(row: list[int], label: int) -> float:
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(row, accuracies)
            if vote
        )

    prior, accuracies = 0.5, [0.8] * 3
    for _ in range(500):
        odds = [
            prior * likelihood(row, 1) / ((1 - prior) * likelihood(row, -1))
            for row in votes
        ]
        positive_probs = [ratio / (1 + ratio) for ratio in odds]
        prior = (sum(positive_probs) + 1) / (len(positive_probs) + 2)
        correct_probs = [
            [
                p if vote > 0 else 1 - p
                for vote, p in zip(column, positive_probs)
                if vote
            ]
            for column in zip(*votes)
        ]
        accuracies = [
            max(0.5, (sum(probs) + 8) / (len(probs) + 10)) for probs in correct_probs
        ]
    votes_df = small_table(spark, [*map(tuple, votes)], "a int, b int, c int")
    posterior = fit_label_model(votes_df).posterior(struct("*"))
    assert [
        quality for (quality,) in votes_df.select(posterior).collect()
    ] == pytest.approx(positive_probs, abs=1e-6)


def reference_features(text: str) -> dict[tuple, float]:
    words = split_words(text)
    shapes = [re.sub("[a-z]", "a", re.sub("[A-Z]", "A", word)) for word in words]
    shapes = [re.sub(r"(.)\1+", r"\1", shape) for shape in shapes]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    counts = Counter(("word", word.lower()) for word in words)
    counts.update(("pair", *pair) for pair in zip([None, *shapes], shapes))
    counts.update(("shape", shape, pos in repeated) for pos, shape in enumerate(shapes))
    document_features = {
        ("bias",): 1.0,
        ("length", int(math.log2(len(words) + 1))): 1.0,
    }
    return {
        name: math.sqrt(count / len(words)) for name, count in counts.items()
    } | document_features


def test_hashed_classifier_matches_logistic_regression_on_named_features(spark):
    rows = make_mixed_corpus(15)
    texts = [text for _, text in rows]
    labels = [0.9 if doc_id % 5 else 0.2 for doc_id, _ in rows]
    feature_dicts = [reference_features(text) for text in texts]
    feature_names = list(set().union(*feature_dicts))
    features = np.array(
        [
            [feature_dict.get(name, 0) for name in feature_names]
            for feature_dict in feature_dicts
        ]
    )
    weights = lookahead = np.zeros(len(feature_names))
    for step in range(150):
        gradient = (
            features.T @ (1 / (1 + np.exp(-features @ lookahead)) - labels) / len(rows)
            + 1e-5 * lookahead
        )
        prev_weights = weights
        weights = lookahead - 4 * len(rows) / np.square(features).sum() * gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)

    (fitted,) = quality_classifier._fit_shard(
        1 << 22, [pa.record_batch({"text": texts, "quality": labels})]
    )
    classifier = quality_classifier.QualityClassifier(
        np.frombuffer(fitted[0][0].as_py()) / len(rows), None
    )
    scores = [
        row.quality
        for row in classifier.score(make_documents(spark, rows).coalesce(1)).collect()
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-features @ weights)), abs=1e-4)
