"""Quality filtering by weak supervision.

Requiring every rule to pass lets a single noisy rule reject a good document. Instead, each rule votes
or abstains, its accuracy is estimated from the corpus, and documents are filtered on the posterior.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from airtally.llm.common.columns import text_or_empty
from airtally.llm.common.staging import stored
from airtally.llm.label_model import LabelModel, fit_label_model
from airtally.llm.text_signals import text_signals


class Rule(NamedTuple):
    """A labelling function defined by two SQL conditions on `text_signals.SIGNALS`. Abstains if neither holds."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        """Return the vote column: -1 (bad), 1 (good) or 0 (abstain)."""
        return (
            when(expr(self.bad_if), -1)
            .when(expr(self.good_if), 1)
            .otherwise(0)
            .alias(self.name)
        )


# A single repeated word can count as plain words, function words or sentences, so rules only
# cast a positive vote on text with low repetition.
_LOW_REPETITION = "n_repeat_words <= 0.4 * n_words"

RULES = (
    Rule("length", "n_words < 50"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("letterless_words", "n_letterless_words > 0.2 * n_words"),
    Rule("upper_case", "n_upper_words > 0.5 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", f"NOT {_LOW_REPETITION}"),
    Rule("dominant_word", "n_top_word > 5 AND n_top_word > 0.25 * n_words"),
    Rule("small_vocabulary", "n_words > 20 AND n_distinct_words < 2.5 * sqrt(n_words)"),
    Rule(
        "plain_words",
        "n_plain_words < 0.6 * n_words",
        f"{_LOW_REPETITION} AND n_plain_words > 0.85 * n_words",
    ),
    Rule(
        "function_words",
        "n_words > 20 AND n_stop_words < 0.04 * n_words",
        f"{_LOW_REPETITION} AND n_stop_words > 0.1 * n_words AND n_stop_words < 0.7 * n_words",
    ),
    Rule(
        "sentences",
        "n_words > 100 * (n_sentences + 0.5)",
        f"{_LOW_REPETITION} AND n_words > 3 * n_sentences AND n_words < 50 * n_sentences",
    ),
)

# Text this short or repetitive is unusable and is rejected regardless of the votes.
MIN_WORDS = 50
HARD_REJECT_CONDITION = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words"


def fit_rules(documents: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate each rule's accuracy from its votes on all documents."""
    return _fit_from_signals(with_signals(documents), rules)


def score_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    reject_if: str = HARD_REJECT_CONDITION,
) -> DataFrame:
    """Fit the label model and score each document, reading the texts once.

    Returns one row per input row, including duplicates: `doc_id`, the signals, `votes`, `quality` (the
    posterior probability), `base_failed` (`reject_if` holds) and `kept`. `min_quality` is inclusive.
    Null text is treated as empty and hard-rejected, long texts are not truncated, and null ids are
    preserved. Other columns are ignored, and empty input yields empty output.
    """
    signals = stored(with_signals(documents, col("doc_id")))
    return with_quality_scores(
        signals, _fit_from_signals(signals, rules), rules, min_quality, reject_if
    )


def filter_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    reject_if: str = HARD_REJECT_CONDITION,
) -> DataFrame:
    """Return the original rows that `score_quality` marks as `kept`. Texts are read twice and never shuffled."""
    signals = with_signals(documents, struct("*").alias("row"))
    scored = with_quality_scores(
        signals, fit_rules(documents, rules), rules, min_quality, reject_if
    )
    return scored.filter("kept").select("row.*")


def with_signals(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Select `passthrough_cols` and the text signals for each document."""
    signals = documents.select(
        *passthrough_cols, text_signals(text_or_empty()).alias("signals")
    )
    return signals.select(*signals.columns[:-1], "signals.*")


def with_quality_scores(
    signals: DataFrame,
    model: LabelModel,
    rules: Sequence[Rule],
    min_quality: float = 0.5,
    reject_if: str = HARD_REJECT_CONDITION,
) -> DataFrame:
    """Apply a fitted label model to the output of `with_signals`, e.g. to score new documents."""
    return (
        signals.withColumn("votes", struct(*(rule.vote() for rule in rules)))
        .withColumns(
            {"quality": model.posterior(col("votes")), "base_failed": expr(reject_if)}
        )
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
    )


def _fit_from_signals(signals: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    return fit_label_model(signals.select(*(rule.vote() for rule in rules)))
