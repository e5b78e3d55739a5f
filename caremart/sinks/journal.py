"""A commit log of small, numbered JSON records, where the latest holds the current state."""

from __future__ import annotations

import json
import uuid

from caremart.storage import Location


class Journal:
    """A snapshot of the commit log at the time it was opened.

    Each record is written to a temporary file and then renamed, so commits are atomic.
    Appending fails if another writer has committed since the snapshot. This optimistic
    concurrency check prevents lost updates between concurrent loads of the same table.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        latest_file = folder.last_name("*.json")
        self._number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.latest: dict = (
            json.loads((folder / latest_file).read_text()) if latest_file else {}
        )

    def append(self, record: dict) -> None:
        """Atomically commit ``record`` as the current state."""
        temp_file = self._folder / f"{uuid.uuid4().hex}.draft"
        temp_file.write_text(json.dumps(record, indent=1))
        temp_file.move_to(self._folder / f"{self._number + 1:010d}.json")
        self._number += 1
        self.latest = record
