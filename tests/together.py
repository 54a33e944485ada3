"""Run a module's independent Spark tests concurrently, since small jobs leave most cores idle.

A test runs serially if it needs unsupported fixtures, uses Hypothesis or is marked `alone`.
"""

import inspect
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from hypothesis import is_hypothesis_test

MAX_CONCURRENT_TESTS = 5

_SESSION_FIXTURES = {"spark", "strained", "any_session"}
_FOLDER_FIXTURES = {"tmp_path", "odd_dir", "empty_dir"}


class ConcurrentTestRunner:
    """Thread pool runner for the independent tests in the requesting module."""

    def __init__(self, request: pytest.FixtureRequest):
        self._request = request
        self._outcomes: dict[pytest.Item, Future] = {}
        module_tests = (
            test for test in request.session.items if test.module is request.module
        )
        self.tests = list(filter(_can_run_concurrently, module_tests))

    def run(self, test: pytest.Function) -> None:
        """Run all eligible tests on the first call, and re-raise any exception from `test`."""
        if not self._outcomes:
            calls = [
                (
                    item,
                    {
                        name: self._argument(item, name)
                        for name in _parameter_names(item)
                    },
                )
                for item in self.tests
            ]
            with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
                self._outcomes = {
                    item: pool.submit(item.function, **kwargs) for item, kwargs in calls
                }
        self._outcomes[test].result()

    def _argument(self, test: pytest.Function, name: str) -> object:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if name == "tmp_path":
            return self._request.getfixturevalue("tmp_path_factory").mktemp("test")
        if name == "any_session":
            return self._request.getfixturevalue(params[name])
        return params[name] if name in params else self._request.getfixturevalue(name)


def _parameter_names(test: pytest.Function) -> set[str]:
    return set(inspect.signature(test.function).parameters)


def _can_run_concurrently(test: pytest.Function) -> bool:
    """Return whether a test needs only a Spark session, the common folder fixtures and parametrized values."""
    argnames = [marker.args[0] for marker in test.iter_markers("parametrize")]
    all_args_supported = _parameter_names(
        test
    ) <= _SESSION_FIXTURES | _FOLDER_FIXTURES | set(re.findall(r"\w+", str(argnames)))
    requires_isolation = test.get_closest_marker("alone") or is_hypothesis_test(
        test.function
    )
    return (
        all_args_supported
        and not requires_isolation
        and not _SESSION_FIXTURES.isdisjoint(_parameter_names(test))
    )
