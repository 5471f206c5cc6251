"""Concurrent submission of independent Spark jobs, so short jobs do not leave the cluster idle."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
MAX_ATTEMPTS = 3

Name = TypeVar("Name")
Result = TypeVar("Result")

log = logging.getLogger(__name__)


class JobsFailed(RuntimeError):
    """Raised when one or more parallel jobs fail. ``failures`` maps job names to their errors."""

    def __init__(self, failures: dict[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = failures


def with_retries(job: Callable[[Name], Result]) -> Callable[[Name], Result]:
    """Wrap ``job`` so it is attempted up to ``MAX_ATTEMPTS`` times. The job must be idempotent."""

    def wrapper(name: Name) -> Result:
        for attempt in range(1, MAX_ATTEMPTS):
            try:
                return job(name)
            except Exception as error:
                log.warning("attempt %d at %s failed: %s", attempt, name, error)
        return job(name)

    return wrapper


def run_parallel(
    spark: SparkSession, job: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Result]:
    """Run ``job`` concurrently for each name. Failures are raised only after all jobs finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Propagate the caller's job group and scratch scope to each thread.
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), name
            )
            for name in names
        }
    if failures := {
        name: f.exception() for name, f in futures.items() if f.exception()
    }:
        raise JobsFailed(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}
