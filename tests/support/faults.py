"""Fault injection to simulate a cluster failure at a specific point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


class InjectedFailure(Exception):
    """Simulated failure that aborts the job."""


@contextmanager
def stopped_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the nth call to a method and assert the block raises it."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args, **kwargs):
        calls.append(args)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped for the test")

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
