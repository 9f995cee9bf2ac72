"""Fault injection for failing a job at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(target: object, method_name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before or after `method_name` runs and assert that the block raises it."""
    original = getattr(target, method_name)

    def inject_failure(*args: object, **kwargs: object) -> None:
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(target, method_name, inject_failure)
        yield
