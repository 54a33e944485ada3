"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest

from airtally.llm.mixing import mix_sources, plan_mix
from airtally.llm.queries import MIX, source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir

SOURCES = [
    "hot",
    "hot",
    "hot",
    "hot",
    "hot",
    "Zed",
    "abc",
    "abc",
    "",
    None,
    "￿",
    "🙂",
    "hot",
]


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped_targets = {
            s: max_epochs * sizes[s]
            for s in remaining
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in remaining
        }
    return targets


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rows = [
        (i, make_prose(5 + i % 40, i), SOURCES[i % len(SOURCES)]) for i in range(260)
    ]
    rows += [(300 + i, text, "abc") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        rows[0],
        (None, "no id", "hot"),
        (1, "same id", "abc"),
        (400, None, "wordless"),
    ]


def test_each_source_meets_target_word_count(any_session, rows):
    plan = plan_mix(
        with_conflicting_columns(make_documents(any_session, rows)), **MIX
    ).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)

    assert sorted_rows((row.doc_id, row.size) for row in plan) == sorted_rows(
        (i, len(split_words(text))) for i, text, _ in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    truncated_doc_counts = Counter(
        row.source for row in plan if row.size and row.taken % row.size
    )
    assert set(truncated_doc_counts.values()) <= {1}


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    df = make_documents(spark, rows)
    weights = {"hot": 1, None: 1, "absent": 5}
    plan = plan_mix(df, weights, 0.2)
    assert sorted_rows(plan) == sorted_rows(plan_mix(df.repartition(5), weights, 0.2))
    assert sorted_rows(plan, "doc_id", "taken") != sorted_rows(
        plan_mix(df, weights, 0.2, seed=1), "doc_id", "taken"
    )
    assert {row.source for row in plan.filter("taken > 0").collect()} == {"hot", None}


def test_repeats_full_epochs_and_truncates_last_epoch(spark):
    long_text = " " + "word\t\n" * 200_000
    rows = [
        (1, long_text, "a"),
        (None, "x y", None),
        (None, "x y", None),
        (3, None, None),
    ]
    df = with_conflicting_columns(make_documents(spark, rows))
    mixed_df = mix_sources(df, [1], total_share=(400_003 + 12) / 200_004, max_epochs=3)
    expected = [(1, 0, long_text), (1, 1, long_text), (1, 2, " word\t\nword\t\nword")]
    expected += [(None, epoch, "x y") for epoch in (0, 1, 2)] * 2
    assert sorted_rows(mixed_df, "doc_id", "epoch", "text") == sorted_rows(expected)
    assert mixed_df.columns == [*df.columns, "epoch"]
    assert sorted_rows(mixed_df.select("taken", "size").distinct()) == [
        ("extra", "extra")
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(make_documents(spark, []), **MIX).isEmpty()
    assert sorted_rows(
        plan_mix(make_documents(spark, [(1, None)]), **MIX), "size", "target", "taken"
    ) == [(0, 0.0, 0)]
    with pytest.raises(ValueError):
        plan_mix(make_documents(spark, []), [-1])


def test_job_meets_word_budget_on_sample_corpus(spark):
    plan = source_mix(spark, sample_dir("sf0.001")).collect()
    assert sum(row.taken for row in plan) == pytest.approx(
        1.5 * sum(row["size"] for row in plan), rel=1e-3
    )
    assert all(row.taken <= 2 * row["size"] for row in plan)
