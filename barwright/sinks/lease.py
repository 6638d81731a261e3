"""File-based leases that prevent concurrent runs from writing to the same output."""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from barwright.filesystem import Folder, OwnEntry, join

log = logging.getLogger(__name__)

# A lease that is not renewed within this timeout expires, and its holder is presumed dead.
LEASE_SECONDS = 10.0

_RENEWALS_PER_LEASE = 10
_REVOKED_SUFFIX = ".revoked"

_held_leases: ContextVar[tuple[tuple[Folder, str], ...]] = ContextVar(
    "held_leases", default=()
)


class AlreadyRunningError(RuntimeError):
    """Another run holds the lease on the output."""


class LeaseLostError(RuntimeError):
    """This run's lease expired and another run has taken over its output."""


@contextmanager
def lease(
    spark: SparkSession, folder: str, seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the lease on ``folder`` for the duration of a ``with`` block, or raise `AlreadyRunningError`.

    The lease is a file that its holder rewrites as a heartbeat. A run that finds one polls it: it fails
    if the modification time changes, and takes over after ``seconds`` without a heartbeat. A retry
    immediately after a crash therefore waits for the old lease to expire and then proceeds.
    """
    lease_folder = Folder(spark, join(folder, "_leases"))
    lease_file = _acquire_lease(lease_folder, seconds)
    released = threading.Event()

    def send_heartbeats() -> None:
        while not released.wait(seconds / _RENEWALS_PER_LEASE):
            try:
                lease_folder.write_text(lease_file.name)
            except Py4JError:
                log.warning(
                    "Could not renew the lease %s", lease_file.path, exc_info=True
                )

    heartbeat_thread = threading.Thread(
        target=send_heartbeats, name="lease-renewer", daemon=True
    )
    heartbeat_thread.start()
    token = _held_leases.set((*_held_leases.get(), (lease_folder, lease_file.name)))
    try:
        yield
    finally:
        _held_leases.reset(token)
        released.set()
        heartbeat_thread.join()
        lease_file.delete()


def renew_leases() -> None:
    """Renew the caller's leases, raising `LeaseLostError` if one was revoked. Writers call this before committing."""
    for lease_folder, name in _held_leases.get():
        lease_folder.write_text(name)
        if lease_folder.exists(name + _REVOKED_SUFFIX):
            raise LeaseLostError(
                f"Another run has taken over the lease in {lease_folder.path}"
            )


def _acquire_lease(lease_folder: Folder, seconds: float) -> OwnEntry:
    """Write a lease file, then check for contenders, so at least one of two concurrent runs sees the other.

    On contention, delete the file and retry under a new name until the other lease is released, expires,
    or is renewed, which proves that it is held. Lease ages are measured against the new file's
    modification time, so only the file system's clock is used.
    """
    initial_mtimes = {}
    while True:
        lease_file = lease_folder.new_entry()
        lease_folder.write_text(lease_file.name)
        mtimes = lease_folder.entries()
        now = mtimes.pop(lease_file.name)
        contenders = {
            name: mtime
            for name, mtime in mtimes.items()
            if name.removesuffix(_REVOKED_SUFFIX) + _REVOKED_SUFFIX not in mtimes
        }
        if all(now - mtime > seconds for mtime in contenders.values()):
            for name in contenders:
                lease_folder.write_text(name + _REVOKED_SUFFIX)
            return lease_file
        lease_file.delete()
        if any(
            initial_mtimes.setdefault(name, mtime) != mtime
            for name, mtime in contenders.items()
        ):
            raise AlreadyRunningError(
                f"Another run holds a lease in {lease_folder.path}"
            )
        time.sleep(random.uniform(0, seconds / _RENEWALS_PER_LEASE / 2))
