"""Fault injection for failing a job at a chosen step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Inject a failure into ``owner.name`` and assert that the block raises it.

    The failure is triggered by the first call whose positional arguments satisfy ``when``.
    """
    original = getattr(owner, name)

    def fail_on_match(*args, **kwargs):
        if when(*args):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_match), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
