"""Table locks that use heartbeats to distinguish active runs from killed ones."""

from __future__ import annotations

import logging
import threading
import time
import uuid

from tableferry.errors import ConcurrentWriteError
from tableferry.storage import (
    Folder,
    RunFolder,
    list_run_ids,
    table_label,
    was_interrupted,
)

HEARTBEAT_SECONDS = 10.0
SILENCE_SECONDS = 120.0

_HEARTBEAT, _HOLDER = "heartbeat", "holder-"
_THIS_PROCESS = uuid.uuid4().hex
_locally_held_locks: set[str] = set()

logger = logging.getLogger(__name__)


class TableLock:
    """Context manager that holds the lock of run `run_id` on one table.

    If a killed run left a stale lock on the table, entering resumes that run: `run_id` is set to
    its id, so its stage and in-progress load are reused. The lock holder sends a heartbeat every
    few seconds. A recent lock from another process is polled until a heartbeat arrives or
    `SILENCE_SECONDS` pass without one. An active run's lock is not taken over.
    """

    def __init__(self, root: Folder, table: str, run_id: str):
        self.run_id = run_id
        self.continues = False
        self._root, self._label = root, table_label(table)
        self._token = f"{_THIS_PROCESS}/{uuid.uuid4().hex}"
        self._ended = threading.Event()
        self._heart = threading.Thread(target=self._beat, daemon=True)

    def __enter__(self) -> TableLock:
        _locally_held_locks.add(self._token)
        existing_run_ids = list_run_ids(self._root, self._label)
        candidate_run_ids = sorted(
            existing_run_ids, key=lambda run_id: (run_id != self.run_id, run_id)
        )
        if stale_run_id := next(filter(self._take_over, candidate_run_ids), None):
            self.run_id, self.continues = stale_run_id, True
        elif self.run_id in existing_run_ids:
            raise ConcurrentWriteError(
                f"run {self.run_id} is still working on this table"
            )
        else:
            self._folder(self.run_id).create_text(f"{_HOLDER}1", self._token)
        self._heart.start()
        return self

    def __exit__(self, kind, error, traceback) -> None:
        self._ended.set()
        self._heart.join()
        if not was_interrupted(error):
            self._folder(self.run_id).remove()
        _locally_held_locks.discard(self._token)

    def _folder(self, run_id: str) -> RunFolder:
        return RunFolder(self._root, self._label, run_id)

    def _take_over(self, run_id: str) -> bool:
        """Try to acquire a stopped run's stale lock. If two callers race, only one succeeds."""
        folder = self._folder(run_id)
        try:
            mtimes = folder.modification_times()
            holder_count = sum(name.startswith(_HOLDER) for name in mtimes)
            if not holder_count or _is_alive(
                folder, folder.read_text(f"{_HOLDER}{holder_count}"), mtimes
            ):
                return False
            folder.create_text(f"{_HOLDER}{holder_count + 1}", self._token)
        except (FileExistsError, FileNotFoundError):
            return False
        return True

    def _beat(self) -> None:
        while not self._ended.wait(HEARTBEAT_SECONDS):
            try:
                self._folder(self.run_id).touch(_HEARTBEAT)
            except Exception:
                logger.warning(
                    "run %s could not give its sign of life", self.run_id, exc_info=True
                )


def _is_alive(folder: Folder, holder_token: str, mtimes: dict[str, float]) -> bool:
    if holder_token.startswith(_THIS_PROCESS):
        return holder_token in _locally_held_locks
    deadline = min(max(mtimes.values()), time.time()) + SILENCE_SECONDS
    while time.time() < deadline:
        time.sleep(HEARTBEAT_SECONDS / 10)
        if folder.modification_times() != mtimes:
            return True
    return False
