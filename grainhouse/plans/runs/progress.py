"""Checkpoint pipeline progress so that a restarted run skips completed loads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from hashlib import sha256

from grainhouse.plans.concurrency import run_concurrently
from grainhouse.sources.tables import Warehouse

_log = logging.getLogger(__name__)

_OPENED, _CLOSED = "_OPENED", "_CLOSED"


class Run:
    """A named pipeline run that records its completed loads in the warehouse.

    Loads are idempotent and recorded only after their write completes, so the run can safely be
    interrupted at any point. If `max_loads` is set, the run stops after that many loads, which lets a
    long backfill be split across several invocations.

    Attributes:
        performed: Names of the loads executed in this invocation.
    """

    def __init__(self, warehouse: Warehouse, name: str, max_loads: int | None = None):
        self.warehouse = warehouse
        self.performed: list[str] = []
        self._journal = warehouse.journal(name)
        self._max_loads = max_loads

    @classmethod
    def resumed_or_new(
        cls, warehouse: Warehouse, job: str, inputs: str, max_loads: int | None = None
    ) -> Run:
        """Resume the latest run of `job` if it is still open and has the same `inputs`; otherwise start a new one."""
        digest = sha256(inputs.encode()).hexdigest()[:16]
        previous_runs = warehouse.journal(job).entries()
        name = f"{len(previous_runs):06}-{digest}"
        if (
            previous_runs
            and previous_runs[-1].endswith(digest)
            and _CLOSED not in warehouse.journal(f"{job}/{previous_runs[-1]}")
        ):
            name = previous_runs[-1]
        run = cls(warehouse, f"{job}/{name}", max_loads)
        run._journal.record(_OPENED)
        return run

    def close(self) -> None:
        """Mark the run as complete so that `resumed_or_new` does not resume it."""
        self._journal.record(_CLOSED)

    def unfinished(self, names: Iterable[str]) -> list[str]:
        """Return the load names in `names` that are not yet recorded as complete."""
        return [name for name in names if name not in self._journal]

    def perform(self, loads: Mapping[str, Callable[[], object]]) -> bool:
        """Run the pending `loads` concurrently and return whether all are complete. Loads must be independent."""
        pending = self.unfinished(loads)
        scheduled = (
            pending
            if self._max_loads is None
            else pending[: self._max_loads - len(self.performed)]
        )

        def run_load(name: str) -> None:
            loads[name]()
            self._journal.record(name)
            _log.info("finished %s", name)

        run_concurrently(
            self.warehouse.spark, [partial(run_load, name) for name in scheduled]
        )
        self.performed += scheduled
        return scheduled == pending
