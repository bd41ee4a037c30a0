"""Swap date folders so that a crash never leaves a date missing, incomplete or mixing old and new files.

File systems cannot swap two folders atomically, and object stores rename a folder file by file. A
swap therefore writes a manifest before each of its two phases:

1. *clearing*: old files are backed up to ``replaced/{swap}/``. Each is in the backup or live folder.
2. *filling*: new files are moved in. All old files are in the backup, and readers ignore the live folder.

While a manifest is active, readers are directed to the old files, so reads need no recovery step.
Archiving the manifests commits all dates in the swap at once. Each table supports one writer at a time,
which first completes any interrupted swap using only the manifest. Nothing is deleted.
"""

import json
import uuid

from tillhouse.sources.files import FileSystem

_CLEARING, _FILLING = _PHASES = ("clearing", "filling")


class DropFolders:
    """Manages the date folders of one table in a landing zone."""

    def __init__(self, files: FileSystem, table: str):
        self.files, self.table = files, table

    def days(self) -> list[str]:
        """Return the names of the date folders visible to readers."""
        while True:
            phase, manifest = self._standing()
            names = set(self.files.folders_in(self._live()))
            if phase == _FILLING:
                names -= manifest["drops"].keys()
            names |= set(self.files.folders_in(self._aside(manifest)) if phase else ())
            if self._standing() == (phase, manifest):
                return sorted(names)

    def paths(self, day: str) -> list[str]:
        """Return the paths of a date's committed files, whether in the live or backup folder."""
        while True:
            phase, manifest = self._standing()
            folders = [self._live(day)]
            if phase and day in manifest["drops"]:
                folders = [
                    *(folders if phase == _CLEARING else ()),
                    self._aside(manifest, day),
                ]
            paths_by_name = {
                name: f"{folder}/{name}"
                for folder in folders
                for name in self.files.files_in(folder)
            }
            if self._standing() == (phase, manifest):
                return [paths_by_name[name] for name in sorted(paths_by_name)]

    def unfinished_days(self) -> set[str]:
        """Return the dates in an in-progress or interrupted swap."""
        return set(self._standing()[1].get("drops", ()))

    def swap_in(self, drops: dict[str, str]) -> None:
        """Atomically publish fully staged folders under the zone's root as the drops for their dates."""
        self.finish()
        if drops:
            relative_paths = {
                day: folder.removeprefix(f"{self.files.root}/")
                for day, folder in drops.items()
            }
            self.files.write_line(
                self._record(_CLEARING),
                json.dumps({"swap": uuid.uuid4().hex, "drops": relative_paths}),
            )
            self.finish()

    def finish(self) -> bool:
        """Complete any pending swap and return whether there was one."""
        phase, manifest = self._standing()
        if not phase:
            return False
        if phase == _CLEARING:
            for day in sorted(
                manifest["drops"].keys() & self.files.folders_in(self._live())
            ):
                self._move_all(self._live(day), self._aside(manifest, day), manifest)
            self.files.write_line(self._record(_FILLING), json.dumps(manifest))
        for day, folder in manifest["drops"].items():
            self._move_all(f"{self.files.root}/{folder}", self._live(day), manifest)
        for manifest_path in filter(self.files.exists, map(self._record, _PHASES)):
            self.files.move(manifest_path, self._spare_place(manifest))
        return True

    def _standing(self) -> tuple[str | None, dict]:
        for phase in reversed(_PHASES):
            if line := self.files.read_line_if_present(self._record(phase)):
                return phase, json.loads(line)
        return None, {}

    def _move_all(self, source: str, target: str, manifest: dict) -> None:
        """Rename a folder, or resume a partially completed rename."""
        if not self.files.exists(target):
            self.files.move(source, target)
        elif self.files.exists(source):
            for name in sorted(
                set(self.files.files_in(source)) - set(self.files.files_in(target))
            ):
                self.files.move(f"{source}/{name}", f"{target}/{name}")
            self.files.move(source, self._spare_place(manifest))

    def _live(self, day: str = "") -> str:
        return f"{self.files.root}/raw/{self.table}/{day}".rstrip("/")

    def _aside(self, manifest: dict, day: str = "") -> str:
        """Return the backup path. It shares the live path's suffix so that old rows keep their lineage."""
        return f"{self.files.root}/replaced/{manifest['swap']}/raw/{self.table}/{day}".rstrip(
            "/"
        )

    def _spare_place(self, manifest: dict) -> str:
        return f"{self.files.root}/replaced/{manifest['swap']}/{uuid.uuid4().hex}"

    def _record(self, phase: str) -> str:
        return f"{self.files.root}/_swaps/{self.table}/{phase}.json"
