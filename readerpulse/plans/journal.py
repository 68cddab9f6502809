"""Persistent record of a weekly run's progress and configuration."""

import json
import uuid
from datetime import date

from readerpulse.plans.tables import HISTORIES
from readerpulse.storage.warehouse import Warehouse

RUNNING = "running"
FAILED = "failed"
COMPLETE = "complete"
ATTEMPT_MARKER = "_ATTEMPT_"


class RunJournal:
    """Tracks the latest attempt for a run date, in ``_runs/<date>.json`` and in a marker file per table.

    The marker is stored alongside the table's data files, so any overwrite removes it. A restart therefore
    only skips tables that still contain exactly the rows this attempt wrote. ``setup`` holds the other
    configuration that determines the output: the source locations and the rules that apply.
    """

    def __init__(self, warehouse: Warehouse, run_date: date) -> None:
        self._warehouse = warehouse
        self._files = warehouse.files
        self._run_date = run_date
        self._path = f"{warehouse.root}/_runs/{run_date}.json"
        entry = json.loads(
            (self._files.exists(self._path) and self._files.read_text(self._path))
            or "{}"
        )
        self._attempt = entry.get("attempt")
        self.status = entry.get("status")
        self.setup = entry.get("setup")

    def begin(self, setup: dict) -> None:
        """Resume an incomplete attempt with the same setup, or start a new one."""
        if self.status not in (RUNNING, FAILED) or setup != self.setup:
            self._attempt, self.setup = uuid.uuid4().hex, setup
        self.report(RUNNING)

    def report(self, status: str) -> None:
        self.status = status
        entry = {"attempt": self._attempt, "status": status, "setup": self.setup}
        self._files.write_text(self._path, json.dumps(entry))

    def has_published(self, table: str) -> bool:
        return self._files.exists(self._marker(table))

    def vouches_for(self, table: str) -> bool:
        """Return whether the run is complete and the table still contains its output."""
        return self.status == COMPLETE and self.has_published(table)

    def note_published(self, table: str) -> None:
        self._files.write_text(self._marker(table))

    def _marker(self, table: str) -> str:
        folder = self._warehouse.rows_path(
            table, self._run_date if table in HISTORIES else None
        )
        return f"{folder}/{ATTEMPT_MARKER}{self._attempt}"
