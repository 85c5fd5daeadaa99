"""Prevent concurrent runs of a job using lease files in a shared directory."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rosterline.filesystem import FileSystem


class RunInProgress(RuntimeError):
    """Another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease_seconds: float = 120
) -> Iterator[None]:
    """Hold a lease for the duration of the ``with`` block, or raise :class:`RunInProgress`.

    Each run writes its lease before checking for others, so two runs can never both proceed. The expiry time is encoded
    in the file name. Leases are renewed in the background; a killed run's lease expires after ``lease_seconds``.
    """
    fs = FileSystem(spark, folder)
    run_id = uuid.uuid4().hex
    held_leases: list[str] = []
    stop_event = threading.Event()

    def create_lease() -> None:
        lease_path = fs.new_path(
            folder,
            prefix=f"{run_id}-",
            suffix=f"-until-{time.time() + lease_seconds:.3f}",
        )
        fs.create(lease_path)
        held_leases.append(lease_path)

    def renew_until_stopped() -> None:
        while not stop_event.wait(lease_seconds / 4):
            create_lease()
            fs.remove(held_leases.pop(0))

    create_lease()
    renewal_thread = threading.Thread(target=renew_until_stopped, daemon=True)
    renewal_thread.start()
    try:
        for name in fs.names(folder):
            expires_at = name.partition("-until-")[2]
            if (
                expires_at
                and float(expires_at) > time.time()
                and not name.startswith(run_id)
            ):
                raise RunInProgress(f"another run holds the lease {folder}/{name}")
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        for lease_path in held_leases:
            fs.remove(lease_path)
