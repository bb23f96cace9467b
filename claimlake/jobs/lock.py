"""Lease-based lock that prevents concurrent runs on the same warehouse."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from claimlake.errors import ConcurrentRunError
from claimlake.sources.files import Folder
from claimlake.sources.warehouse import Warehouse

LEASE_SECONDS = 60.0
RENEWALS_PER_LEASE = 6


@contextmanager
def exclusive_run(
    warehouse: Warehouse, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the warehouse while the block runs, or raise `ConcurrentRun` if another run does.

    Runs take numbered turns and keep renewing a lease on theirs. One that is killed stops
    renewing, so the warehouse frees itself when the lease has passed.
    """
    runs_dir = Folder(warehouse.spark, f"{warehouse.root}/runs")
    last_run_number = runs_dir.last_number(".started")
    is_locked = (
        last_run_number > 0
        and not runs_dir.has(f"{last_run_number}.ended")
        and time.time() - runs_dir.modified_at(f"{last_run_number}.started")
        < lease_seconds
    )
    run_number = last_run_number + 1
    if is_locked or not runs_dir.create(f"{run_number}.started"):
        raise ConcurrentRunError(
            f"Another run holds {warehouse.root}; "
            f"if it was killed, try again in {lease_seconds:.0f} seconds"
        )
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / RENEWALS_PER_LEASE):
            runs_dir.touch(f"{run_number}.started")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        runs_dir.create(f"{run_number}.ended")
