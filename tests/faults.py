"""Fault injection: fail a job at a chosen point to simulate a node failure."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(
    owner: object, step: str, call: int = 1, damage: Callable[[], None] = lambda: None
) -> Iterator[None]:
    """Patch ``owner.step`` to run ``damage`` and raise from call number ``call`` onward, and expect the block to fail."""
    original = getattr(owner, step)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        damage()
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
