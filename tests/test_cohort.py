"""Test that networks trained together in a cohort remain independent."""

import numpy as np

from airtally.models.network import (
    CohortTrainer,
    TrainingSpec,
    Learner,
    initial_parameters,
)


def make_course(
    num_examples: int, learning_rate: float = 0.001, dropout: float = 0.2
) -> TrainingSpec:
    examples = np.random.default_rng(num_examples).normal(size=(num_examples, 12))
    return TrainingSpec(
        Learner.starting_from(initial_parameters(num_examples, 1.0)),
        examples,
        learning_rate,
        dropout,
    )


def test_cohort_training_matches_individual_training():
    specs = [
        make_course(2100),
        make_course(1024, 0.003),
        make_course(70, dropout=0.0),
        make_course(64),
        make_course(1),
    ]
    cohort = CohortTrainer(specs)
    for epoch in range(2):
        losses = cohort.train_epoch([np.random.default_rng(epoch) for _ in specs])
        for index, (learner, *train_args) in enumerate(specs):
            assert (
                learner.train_epoch(*train_args, np.random.default_rng(epoch))
                == losses[index]
            )
            steps, state = cohort.progress(index)
            assert steps == learner.steps
            np.testing.assert_array_equal(state, learner.state)


def test_batch_padding_does_not_affect_loss_or_gradient():
    learner, examples, *_ = spec = make_course(5, dropout=0.0)
    cohort = CohortTrainer([spec])
    (loss,) = cohort.train_epoch([np.random.default_rng(0)])
    np.testing.assert_allclose(loss, learner.backpropagate(examples, []) / 5)
    np.testing.assert_allclose(cohort.learner.gradient[0], learner.gradient, atol=1e-12)
