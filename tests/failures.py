"""Fault injection helpers that simulate node loss by failing a job or its tasks at a chosen step."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def yield_then_fail(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the ``call``-th call of a function, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
