"""Lease-based lock that allows one writer per warehouse across threads, processes and machines."""

import itertools
import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from tailwatch.warehouse.locations import Location, Owned

log = logging.getLogger(__name__)

LEASE_S = 300.0
POLL_INTERVAL_S = 0.1


@contextmanager
def exclusive(folder: Location, lease_s: float = LEASE_S) -> Iterator[None]:
    """Wait to acquire the lock in ``folder`` and hold it for the ``with`` block.

    The lock is the highest-numbered lease file, which its holder renews with a heartbeat. A crashed writer's
    lease expires after ``lease_s`` seconds; its file is superseded by the next number and never deleted.
    """
    lease_file = _acquire_lease(folder, lease_s)
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_s / 5):
            lease_file.write_text("")

    heartbeat_thread = threading.Thread(
        target=renew_lease, name="warehouse-lease", daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.discard()


def _acquire_lease(folder: Location, lease_s: float) -> Owned:
    for attempt in itertools.count():
        last_lease_id = max(map(int, folder.names()), default=0)
        renewed_at = (
            (folder / str(last_lease_id)).modified_at() if last_lease_id else 0.0
        )
        is_free = renewed_at is not None and time.time() - renewed_at > lease_s
        if is_free and (lease_file := (folder / str(last_lease_id + 1)).claim()):
            return lease_file
        if attempt == 0:
            log.info(
                "waiting for the writer that holds %s; a crashed one is outbid after %g s",
                folder.path,
                lease_s,
            )
        time.sleep(POLL_INTERVAL_S)
