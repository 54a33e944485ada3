"""Weak supervision label model that combines noisy labellers' votes without ground truth.

Each labeller votes 1 (good), -1 (bad) or 0 (abstain) and has its own unknown accuracy on the rows it
votes on. Expectation-maximisation (EM) estimates these accuracies from agreement between labellers
(Dawid and Skene, 1979; Ratner et al., 2016). EM only needs the count of each vote pattern, so the
corpus is aggregated once and the iterations run on the small aggregated table.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp

# The pattern count is bounded by the product of the labellers' outcome counts, regardless of corpus size.
MAX_PATTERNS = 1_000_000
# Prior on each labeller's accuracy, and its strength expressed as a number of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_PSEUDO_COUNT = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the fraction of good rows, and each labeller's accuracy and coverage (non-abstain rate)."""

    prior: float
    accuracies: dict[str, float]
    coverage: dict[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good, given a struct with one vote per labeller."""
        evidence = sum(
            votes[name] * float(_logit(accuracy))
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + exp(-(evidence + float(_logit(self.prior)))))


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Fit a label model on all rows of a DataFrame with one vote column per labeller.

    Accuracies are clipped to at least 0.5 to rule out the label-flipped solution. A labeller that
    never votes keeps the prior accuracy, as do all labellers when the input is empty.
    """
    pattern_counts = votes.groupBy(array(*votes.columns).alias("votes")).count()
    table = pattern_counts.orderBy("votes").limit(MAX_PATTERNS + 1).toArrow()
    if len(table) > MAX_PATTERNS:
        raise ValueError(
            f"The labellers vote in more than {MAX_PATTERNS} patterns; use fewer of them."
        )
    patterns = (
        table["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(votes.columns))
    )
    counts = table["count"].to_numpy().astype(float)
    n_votes = counts @ (patterns != 0)

    prior = 0.5
    accuracies = np.full(len(votes.columns), _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        n_positive = counts * sigmoid(_logit(prior) + patterns @ _logit(accuracies))
        n_correct = n_positive @ (patterns > 0) + (counts - n_positive) @ (patterns < 0)
        previous_params = np.append(accuracies, prior)
        prior = (n_positive.sum() + 1) / (counts.sum() + 2)
        accuracies = np.maximum(
            (n_correct + _PRIOR_ACCURACY * _PRIOR_PSEUDO_COUNT)
            / (n_votes + _PRIOR_PSEUDO_COUNT),
            0.5,
        )
        if np.allclose(
            previous_params, np.append(accuracies, prior), rtol=0, atol=1e-9
        ):
            break
    metrics = (accuracies, n_votes / max(counts.sum(), 1))
    return LabelModel(
        float(prior), *(dict(zip(votes.columns, values.tolist())) for values in metrics)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
