"""Test that a train/test split of staged data does not materialize another copy."""

from airtally.models.splits import split_by_time
from airtally.sources.scratch import staged
from tests.learnable import make_training_rows
from tests.support import sorted_tuples


def test_time_split_of_long_session_reuses_input_files(strained):
    df = staged(make_training_rows(strained, {1: 100}))
    split_df = split_by_time(df)
    assert set(split_df.inputFiles()) == set(df.inputFiles())
    assert sorted_tuples(split_df.filter("is_test"), "measurement_id") == [
        (10**6 + n,) for n in range(80, 100)
    ]
