"""The list of valid files of all warehouse tables, replaced in one step.

Every write of a table goes to a new version folder. The manifest names for each
table and day the version that holds it. Readers follow the manifest, so days of
many tables change from old to new at the same moment, and a day counts as held
by a table exactly when the manifest lists it: no table is scanned to find out.
A write that stops before its entry is made leaves files that nobody reads.

One process at a time may write to a warehouse; a second one is told so instead
of undoing the first one's entries.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyarrow import fs

from seismart.sources.committed_files import open_folder

#: For each table the version folder of each day it holds.
Entries = dict[str, dict[dt.date, str]]


class Manifest:
    """The manifest file of the warehouse under ``root``."""

    def __init__(self, root: str):
        self.root = root

    def _read(self) -> tuple[int, Entries]:
        system, root = open_folder(self.root)
        if system.get_file_info(f"{root}/manifest.json").type == fs.FileType.NotFound:
            return 0, {}
        with system.open_input_stream(f"{root}/manifest.json") as file:
            stored = json.loads(file.read())
        tables = {
            table: {dt.date.fromisoformat(day): version for version, days in versions.items() for day in days}
            for table, versions in stored["tables"].items()
        }
        return stored["number"], tables

    def entries(self) -> Entries:
        return self._read()[1]

    def number(self) -> int:
        """Counts how often the manifest has been replaced."""
        return self._read()[0]

    def replace(self, entries: Entries, expected: int) -> None:
        """Make ``entries`` the valid ones, if the manifest is still the one numbered ``expected``."""
        found = self.number()
        if found != expected:
            raise RuntimeError(f"another process has written to the warehouse {self.root}: manifest {found}, not {expected}")
        tables: dict[str, dict[str, list[str]]] = {}
        for table, days in entries.items():
            versions = tables.setdefault(table, {})
            for day, version in sorted(days.items()):
                versions.setdefault(version, []).append(day.isoformat())
        system, root = open_folder(self.root)
        system.create_dir(root, recursive=True)
        name = f"{root}/_manifest-{uuid.uuid4().hex}"
        with system.open_output_stream(name) as file:
            file.write(json.dumps({"number": expected + 1, "tables": tables}).encode())
        system.move(name, f"{root}/manifest.json")
