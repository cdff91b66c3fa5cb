"""Lease-based locking to prevent concurrent runs on a data folder."""

import contextlib
import logging
import threading
import time
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError

from voltledger.errors import ConcurrentRun
from voltledger.sources.folders import Folder

log = logging.getLogger(__name__)


@contextlib.contextmanager
def exclusive_run(locks: Folder, expiry_seconds: float = 600) -> Iterator[None]:
    """Acquire the lease in ``locks``, or raise ``ConcurrentRun`` if an active run holds it.

    A heartbeat thread renews the lease by rewriting the lock file. If a run is killed, its lease
    expires and the next run claims the next sequence number, so no run deletes another's lock file.
    """
    lock_files = [name for name in locks.names() if name.endswith(".lock")]
    if lock_files and time.time() - locks.modified_at(lock_files[-1]) < expiry_seconds:
        raise ConcurrentRun(f"another run holds {locks.path}/{lock_files[-1]}")
    sequence_no = int(lock_files[-1].removesuffix(".lock")) + 1 if lock_files else 1
    lock_file = f"{sequence_no:010d}.lock"
    owner_id = uuid.uuid4().hex
    if not locks.claim(lock_file, owner_id):
        raise ConcurrentRun(f"another run just took {locks.path}/{lock_file}")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(expiry_seconds / 4):
            try:
                locks.write_text(lock_file, owner_id)
            except Py4JJavaError:
                log.warning(
                    "could not renew %s/%s", locks.path, lock_file, exc_info=True
                )

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        locks.remove_own(lock_file)
