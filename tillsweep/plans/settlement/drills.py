"""Fault injection for recovery tests: stop a real run between writes to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from tillsweep.plans.settlement.daily import DailySettlement


class SimulatedCrash(BaseException):
    """Aborts a run. Extends BaseException to bypass the job's error logging."""


@contextmanager
def killed_after(job: DailySettlement, write: str) -> Iterator[None]:
    """Within this context, crash the job immediately after the named write."""
    original_on_write = job.on_write

    def crash_on_write(write_name: str) -> None:
        original_on_write(write_name)
        if write_name == write:
            raise SimulatedCrash(write_name)

    job.on_write = crash_on_write
    try:
        with suppress(SimulatedCrash):
            yield
    finally:
        job.on_write = original_on_write
