"""Running independent Spark actions at the same time.

Writes of tables that do not depend on each other (the seven staging tables, the four
dimensions, the outputs of a dashboard refresh) are submitted from a few Spark driver threads, so
their small jobs share the cluster instead of queueing one after another. Spark schedules the
jobs; this only submits them. Results keep the order of the tasks, and the first failure is
raised after all submitted work has finished.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_all(tasks: dict[Hashable, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[Hashable, T]:
    """Run each task in a driver thread; returns the results by key, in the tasks' order."""
    if not tasks:
        return {}
    if len(tasks) == 1:
        key, fn = next(iter(tasks.items()))
        return {key: fn()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {key: pool.submit(fn) for key, fn in tasks.items()}
        return {key: future.result() for key, future in futures.items()}
