"""Publish new versions of multiple targets atomically."""

from __future__ import annotations

import uuid

from tableferry.sinks.target import Target
from tableferry.sinks.versions import ABANDONED, RELEASED, record_outcome
from tableferry.storage import Folder, was_interrupted


class Release:
    """Context manager that commits its writes atomically when it exits without an error.

    Versions published through `hold` reference a shared commit marker under `home`, and readers
    ignore them until that file exists. A killed writer never creates the marker, so its writes
    stay invisible. Catalog views cannot be updated atomically; they are updated one at a time
    right after the commit.
    """

    def __init__(self, home: Folder):
        self._marker = home / "_releases" / uuid.uuid4().hex
        self._targets: list[Target] = []

    def hold(self, target: Target) -> Target:
        """Return a writer for one version of `target`, pending until this release commits."""
        self._targets.append(target.waiting_for(self._marker))
        return self._targets[-1]

    def __enter__(self) -> Release:
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if was_interrupted(error):
            return
        record_outcome(self._marker, ABANDONED if error else RELEASED)
        for target in self._targets:
            if error:
                target.discard_unpublished()
            else:
                target.point_view()
