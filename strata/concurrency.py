"""Submitting independent Spark jobs together from the driver."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: Sequence[Callable[[], T]], max_workers: int = 4) -> list[T]:
    """Run independent driver-side steps (each launching Spark jobs) in threads.

    Spark's scheduler accepts jobs from several threads at once, so small
    independent jobs overlap instead of queueing.  Results keep the order of
    ``tasks``; the first failure is re-raised after every task has finished,
    so no job is left running unobserved.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
