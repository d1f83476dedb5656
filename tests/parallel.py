"""Run parametrized test cases concurrently, since a single case is too small to use all cores."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 6


def run_cases_concurrently(
    request: pytest.FixtureRequest, test_func: Callable, run_case: Callable
) -> dict[str, Future]:
    """Call ``run_case`` for each selected case of ``test_func`` and return the futures keyed by test node ID.

    The parameter names of ``run_case`` determine which parametrized values it receives.
    """
    param_names = inspect.signature(run_case).parameters
    cases = [item for item in request.session.items if item.function is test_func]
    with ThreadPoolExecutor(THREADS) as pool:
        return {
            case.nodeid: pool.submit(
                run_case, *(case.callspec.params[name] for name in param_names)
            )
            for case in cases
        }
