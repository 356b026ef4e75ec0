"""Lease-based locking across processes, using only a shared file system."""

import logging
import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Event, Thread

from pyspark.sql import SparkSession

from wardlake.sources import files
from wardlake.sources.scratch import NAME_PREFIX, ScratchDir

log = logging.getLogger(__name__)

LEASE_SECONDS_KEY = "spark.wardlake.leaseSeconds"
DEFAULT_LEASE_SECONDS = 120

_MAX_BACKOFF_SECONDS = 2.0

_held_leases: ContextVar[frozenset[str]] = ContextVar(
    "held_leases", default=frozenset()
)


class LeaseLostError(Exception):
    """The lease expired before it was renewed, so another job may have acquired it. Rerun both jobs."""


@contextmanager
def lease(spark: SparkSession, folder: str) -> Iterator[None]:
    """Wait for the exclusive lease stored in ``folder`` and hold it for the ``with`` block. The lease is reentrant.

    A job writes its claim before checking for competing claims, so two jobs cannot acquire the lease at once. A
    heartbeat renews the claim while the job runs. A crashed job's claim expires after the lease duration, which is
    measured using only the file system's clock.
    """
    if folder in _held_leases.get():
        yield
        return
    seconds = float(spark.conf.get(LEASE_SECONDS_KEY, str(DEFAULT_LEASE_SECONDS)))
    with _acquire_lease(spark, folder, seconds) as claim, _keep_lease_alive(
        claim, seconds
    ):
        token = _held_leases.set(_held_leases.get() | {folder})
        try:
            yield
        finally:
            _held_leases.reset(token)


def _acquire_lease(spark: SparkSession, folder: str, seconds: float) -> ScratchDir:
    backoff = 0.05
    while True:
        claim = ScratchDir(spark, folder)
        _renew(claim)
        heartbeats = files.get_modification_times(
            spark, folder, f"{NAME_PREFIX}*/alive"
        )
        now = heartbeats.pop(f"{claim.name}/alive")
        if all(now - renewed_at > seconds for renewed_at in heartbeats.values()):
            return claim
        claim.remove()
        log.debug("Waiting for the job that holds %s", folder)
        time.sleep(random.uniform(0, backoff := min(2 * backoff, _MAX_BACKOFF_SECONDS)))


def _renew(claim: ScratchDir) -> None:
    files.write_metadata_file(claim.spark, f"{claim.path}/alive", claim.name)


@contextmanager
def _keep_lease_alive(claim: ScratchDir, seconds: float) -> Iterator[None]:
    stop_event, expires_at = Event(), time.monotonic() + seconds

    def send_heartbeats() -> None:
        nonlocal expires_at
        while (
            not stop_event.wait(seconds / 5) and (now := time.monotonic()) < expires_at
        ):
            try:
                _renew(claim)
                expires_at = now + seconds
            except Exception as error:
                log.warning("Could not renew %s: %s", claim.path, error)

    heartbeat_thread = Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
    if time.monotonic() > expires_at:
        raise LeaseLostError(claim.path)
