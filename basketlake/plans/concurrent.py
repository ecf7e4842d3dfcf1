"""Run independent Spark actions side by side from one session.

Each action is submitted from its own Python thread; Spark schedules their
jobs together, so one action's planning and code generation overlaps
another's execution.  The first failure is raised once all have finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_WORKERS = 4


def run_all(actions: dict[str, Callable[[], T]], max_workers: int = DEFAULT_WORKERS) -> dict[str, T]:
    """Run every action; results by name, in the order given."""
    if max_workers <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=max_workers, thread_name_prefix="basketlake") as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
