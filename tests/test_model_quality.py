"""Test that each training query returns the expected holdout rows and outperforms a naive baseline on them."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from airtally.features.changes import FEATURES, LABEL
from airtally.models import queries, trials
from airtally.sources.tables import Table
from tests.support import run_reference_query, sample_dir, submit_checks

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def runs(request, spark, outputs):
    def run_query(name):
        epochs = (
            trials.ROOM_EPOCHS
            if name.endswith(("room_models", "and_predict"))
            else trials.EPOCHS
        )
        options = {"epochs": epochs} if hasattr(trials, name) else {}
        return getattr(queries, name)(
            spark, sample_dir(SCALE), str(outputs / name), **options
        ).toPandas()

    yield from submit_checks(request, run_query)


@pytest.fixture
def result(runs, case):
    return runs[case].result()


@pytest.fixture
def written(spark, outputs, case):
    return (
        lambda table_name: Table(spark, str(outputs / case[0] / table_name))
        .read()
        .toPandas()
    )


@pytest.fixture(scope="module")
def training_set():
    return run_reference_query("training_set", sample_dir(SCALE)).to_pandas()


@pytest.fixture(scope="module")
def room_sets():
    return run_reference_query("room_training_sets", sample_dir(SCALE)).to_pandas()


def of(query_name):
    return pytest.mark.parametrize("case", [(query_name,)], ids=[query_name])


def split(pdf, seed=42):
    digests = pdf.measurement_id.map(
        lambda row_id: hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()
    )
    is_test = digests.rank() <= np.ceil(len(pdf) / 5)
    return pdf[~is_test], pdf[is_test]


def split_rooms(pdf):
    room_splits = [
        split(room_pdf) for _, room_pdf in pdf.groupby("room_id") if len(room_pdf) >= 2
    ]
    return [pd.concat(subsets) for subsets in zip(*room_splits)]


def error_ratio(result, test, baseline):
    """Assert that `result` covers exactly the rows in `test` and return its MAE relative to the baseline's."""
    join_keys = [name for name in ("measurement_id", "room_id") if name in result]
    joined = test.assign(naive=baseline).merge(result, on=join_keys, validate="1:1")
    assert len(joined) == len(test) == len(result)
    assert joined.actual.equals(joined[LABEL]) and np.isfinite(joined.predicted).all()
    return (joined.predicted - joined.actual).abs().mean() / (
        joined.naive - joined.actual
    ).abs().mean()


def mse(pdf):
    return ((pdf.predicted - pdf.actual) ** 2).mean()


@of("train_general_model")
def test_general_model(result, written, training_set):
    train, test = split(training_set)
    assert error_ratio(result, test, train[LABEL].mean()) < 0.6
    model = written("general_model").iloc[0]
    losses = written("reports/general_model/losses").sort_values("epoch")
    np.testing.assert_allclose(model["mean"], train[list(FEATURES)].mean(), rtol=1e-8)
    np.testing.assert_allclose(
        model["scale"], train[list(FEATURES)].std(ddof=0), rtol=1e-8
    )
    assert list(losses.epoch) == list(range(1, trials.EPOCHS + 1))
    assert losses.train_loss.is_monotonic_decreasing
    assert losses.test_loss.iloc[-1] == pytest.approx(mse(result))
    assert written("reports/general_model/errors").mse[0] == pytest.approx(mse(result))
    stages = written("reports/general_model/stage_counts").set_index("stage")
    assert stages.row_count["complete"] == len(training_set)


@of("train_room_models")
def test_room_models(result, written, room_sets):
    train, test = split_rooms(room_sets)
    assert (
        error_ratio(
            result, test, test.room_id.map(train.groupby("room_id")[LABEL].mean())
        )
        < 0.6
    )
    mse_by_room = (
        written("reports/room_models/errors").set_index("room_id").mse.to_dict()
    )
    assert mse_by_room == pytest.approx(
        {room_id: mse(pdf) for room_id, pdf in result.groupby("room_id")}
    )
    assert set(written("room_models").room_id) == set(mse_by_room)
    all_room_ids = set(
        run_reference_query("room_directory", sample_dir(SCALE))["room_id"].to_pylist()
    )
    assert set(
        written("reports/room_models/skipped_rooms").room_id
    ) == all_room_ids - set(mse_by_room)


@of("forward_validation")
def test_forward_validation(result, training_set):
    room_groups = training_set.sort_values(["datetime", "measurement_id"]).groupby(
        "room_id"
    )
    test = pd.concat(pdf.tail(-(-len(pdf) // 5)) for _, pdf in room_groups)
    assert error_ratio(result, test, training_set.drop(test.index)[LABEL].mean()) < 0.75


@of("unseen_room_validation")
def test_unseen_room_validation(result, written, training_set):
    fold_by_room = {
        room_id: i % 5 for i, room_id in enumerate(sorted(set(training_set.room_id)))
    }
    assert (result.fold == result.room_id.map(fold_by_room)).all()
    row_folds = training_set.room_id.map(fold_by_room)
    out_of_fold_means = {
        fold: training_set[row_folds != fold][LABEL].mean() for fold in range(5)
    }
    assert error_ratio(result, training_set, row_folds.map(out_of_fold_means)) < 0.9
    assert sorted(written("reports/unseen_room_validation/errors").fold) == [
        0,
        1,
        2,
        3,
        4,
    ]


@of("tune_general_model")
def test_hyperparameter_tuning(result, written, training_set):
    train, validation = split(split(training_set)[0], seed=43)
    mse_by_candidate = {
        candidate: mse(pdf) for candidate, pdf in result.groupby("candidate")
    }
    best_candidate = min(mse_by_candidate, key=mse_by_candidate.get)
    assert (
        list(mse_by_candidate) == [1, 2, 3, 4]
        and len(set(mse_by_candidate.values())) == 4
    )
    assert (result.chosen == (result.candidate == best_candidate)).all()
    assert error_ratio(result[result.chosen], validation, train[LABEL].mean()) < 0.6
    hyperparameters = written("general_model").iloc[0][["learning_rate", "dropout"]]
    assert (
        tuple(hyperparameters)
        == [(0.001, 0.2), (0.001, 0), (0.003, 0.2), (0.003, 0)][best_candidate - 1]
    )


@of("tree_model")
def test_random_forest(result, training_set):
    train, test = split(training_set)
    assert error_ratio(result, test, train[LABEL].mean()) < 0.5


@of("presence_classifier")
def test_presence_classifier(result, written, training_set):
    test = split(training_set)[1]
    expected_labels = sorted(zip(test.measurement_id, test[LABEL] > 0))
    assert sorted(zip(result.measurement_id, result.occupied)) == expected_labels
    assert result.probability.between(0, 1).all()
    positives = result.occupied.sum()
    auc = (result.probability.rank()[result.occupied].mean() - (positives + 1) / 2) / (
        len(result) - positives
    )
    assert auc >= 0.85
    assert written("reports/presence_model/errors").area_under_roc[0] == pytest.approx(
        auc, abs=1e-3
    )


def test_linear_baseline_matches_ridge_solution(spark, training_set):
    train, test = split(training_set)
    x_train = train[list(FEATURES)]

    def build_design_matrix(pdf):
        return np.c_[
            np.ones(len(pdf)),
            (pdf[list(FEATURES)] - x_train.mean()) / x_train.std(ddof=0),
        ]

    penalty = np.sqrt(0.01 * len(train)) * np.eye(12)[1:]
    solution = np.linalg.lstsq(
        np.r_[build_design_matrix(train), penalty], np.r_[train[LABEL], np.zeros(11)]
    )[0]
    result = (
        queries.linear_baseline(spark, sample_dir(SCALE)).toPandas().set_index("term")
    )
    np.testing.assert_allclose(
        result.coefficient[["intercept", *FEATURES]], solution, rtol=1e-8
    )
    np.testing.assert_allclose(
        result.test_mse,
        np.mean((build_design_matrix(test) @ solution - test[LABEL]) ** 2),
    )
