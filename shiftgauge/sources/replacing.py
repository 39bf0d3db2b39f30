"""Atomic replacement of files and directories whose paths are stable across runs.

Downstream consumers read these outputs by path, so the path must never expose a partial write. A
new version is therefore written to a staging path first. If the file system supports atomic swaps,
a single swap completes the replacement.

Otherwise two renames are needed, and the job may be interrupted between them. A marker pointing to
the staged version is therefore published first and acts as the commit point. Until the marker is
archived, `current` follows it and `repair` completes the renames.

Previous versions are retained under `_versions` and never deleted. Assumes one writer per path.
"""

import uuid
from collections.abc import Callable

from shiftgauge.sources.files import Files

VERSIONS_DIR = "_versions"

_PENDING_MARKER = "pending.json"


class VersionedPath:
    """An output path whose version history is stored in a sibling directory."""

    def __init__(self, files: Files, path: str) -> None:
        parent_dir, separator, self._name = path.rpartition("/")
        self.path, self._files = path, files
        self._history = f"{parent_dir}{separator}{VERSIONS_DIR}/{self._name}"
        self._note = f"{self._history}/{_PENDING_MARKER}"

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a staging path, commit the result, and return the output path."""
        self.repair()
        version = f"{uuid.uuid4().hex}-{self._name}"
        staging_path = f"{self._history}/{version}"
        write_fn(staging_path)
        if not self._files.exists(self.path):
            self._files.rename(staging_path, self.path)
        elif not self._files.exchange(staging_path, self.path):
            self._files.publish_json(self._history, _PENDING_MARKER, version)
            self.repair()
        return self.path

    def current(self) -> str:
        """Return the path of the latest committed version. Read-only, so any reader may call it."""
        staging_path = self._pending()
        return (
            staging_path
            if staging_path and self._files.exists(staging_path)
            else self.path
        )

    def repair(self) -> None:
        """Complete a pending replacement. Idempotent, so it is safe to retry if interrupted."""
        if staging_path := self._pending():
            if self._files.exists(staging_path):
                if self._files.exists(self.path):
                    self._files.rename(self.path, f"{staging_path}.replaced")
                self._files.rename(staging_path, self.path)
            self._files.rename(self._note, f"{staging_path}.done")

    def _pending(self) -> str | None:
        if not self._files.exists(self._note):
            return None
        return f"{self._history}/{self._files.read_json(self._note)}"


def recover_pending_replacements(files: Files, folder: str) -> None:
    """Complete all interrupted replacements for the outputs in a directory."""
    for name in files.children(f"{folder}/{VERSIONS_DIR}"):
        VersionedPath(files, f"{folder}/{name}").repair()
