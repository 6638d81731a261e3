"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

_FAULT_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) invocation number ``call`` of a function and assert the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_FAULT_MESSAGE)

    with patch.object(owner, name, inject_fault), pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        yield
