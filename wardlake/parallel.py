"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8
_MAX_CONCURRENT_FILE_CALLS = 32


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions on different directories concurrently, so that executors are not idle while one action commits.

    Waits for all actions to finish, even if one fails, then raises the first failure.
    The actions inherit the caller's leases.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_file_calls(calls: Iterable[Callable[[], T]]) -> list[T]:
    """Run I/O-bound file system calls concurrently. Like ``run_concurrently``, but for calls that start no Spark job."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_FILE_CALLS) as pool:
        futures = [pool.submit(call) for call in calls]
    return [future.result() for future in futures]
