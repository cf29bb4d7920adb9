"""Fault injection that fails a job after it writes its files but before it commits them."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from rolemill.sources.warehouse import Warehouse


@contextmanager
def stopping_at_commit(number: int, after_it: bool = False) -> Iterator[None]:
    """Inject a failure at commit `number` (1-based) and assert that the block raises it.

    If `after_it` is true, the failure is raised just after the commit takes effect.
    """
    original_commit = Warehouse.commit
    call_counter = itertools.count(1)

    def failing_commit(warehouse: Warehouse, *changes, marks=None) -> None:
        should_fail = next(call_counter) == number
        staged = [warehouse.stage(change) for change in changes]
        if after_it or not should_fail:
            original_commit(warehouse, *staged, marks=marks)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Warehouse, "commit", failing_commit)
        yield
