"""Progress tracking for resumable multi-step jobs."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from datetime import datetime

from lastro.sources.filesystem import Folder
from lastro.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_START_MARKER_FORMAT = "started.%Y%m%dT%H%M%S.%f"


class Run:
    """Track the progress of a named run using marker files in the warehouse.

    `warehouse` uses the first attempt's load time, so all rows in the run get the same timestamp.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"A run's name takes only letters, digits, '_' and '-', not {name!r}"
            )
        self.name = name
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/runs/{name}")
        if not self._folder.names("started.*"):
            self._folder.create_marker(
                warehouse.load_time.strftime(_START_MARKER_FORMAT)
            )
        started_at = datetime.strptime(
            self._folder.names("started.*")[0], _START_MARKER_FORMAT
        )
        self.warehouse = Warehouse(warehouse.spark, warehouse.root, started_at)

    def step(self, name: str, step_fn: Callable[[str], object]) -> None:
        """Call `step_fn` with a label for its writes, unless an earlier attempt completed it."""
        if self._folder.names(f"{name}.finished"):
            log.info("Step %s of run %s is already finished", name, self.name)
            return
        step_fn(f"{self.name}_{name}")
        self._folder.create_marker(f"{name}.finished")
