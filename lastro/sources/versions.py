"""Atomic, versioned writes on plain files.

Spark writes each version to a new subfolder, which is then published with an empty commit marker.
Readers rely only on the markers, so they never see a partial write, and a failed job leaves the
previous version active. Nothing is overwritten, renamed or deleted, which also makes it safe to
derive a version from the previous one. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from lastro.sources.filesystem import Folder, escape_glob

_MARKER_SUFFIX = ".published"


class Version(NamedTuple):
    """A single write, covering all versions from `since` through its own `number`.

    The label is an idempotency key that lets a restarted job detect completed work.
    """

    number: int
    since: int
    attempt: str
    label: str = ""

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.since:08d}.{self.attempt}.{self.label}".rstrip(
            "."
        )


class VersionHistory(list[Version]):
    """A folder's published versions from a single listing, oldest first."""

    def in_force(self, max_version: int | None = None) -> list[Version]:
        """Return the versions in the current snapshot, or as of `max_version`, oldest first."""
        active_versions: list[Version] = []
        for version in reversed(self):
            if max_version is None or version.number <= max_version:
                active_versions.append(version)
                max_version = version.since - 1
        return active_versions[::-1]

    def labelled(self, label: str) -> Version | None:
        """Return the version with this label, or None if the label is empty or not found."""
        return next(
            (version for version in self if label and version.label == label), None
        )

    def draft(self, since: int | None = None, label: str = "") -> Version:
        """Return the next version, to be written at its `path` and then published.

        It adds to earlier versions, or supersedes those from `since` onward; `since=1` replaces all.
        """
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label takes only letters, digits, '_' and '-', not {label!r}"
            )
        number = max((version.number for version in self), default=0) + 1
        return Version(number, since or number, uuid.uuid4().hex[:8], label)


class VersionedFolder:
    """A folder of numbered, separately published writes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)

    def path(self, version: Version) -> str:
        return self._folder / version.name

    def pattern(self, version: Version) -> str:
        """Return the version's path with glob characters escaped for a Spark reader."""
        return escape_glob(self.path(version))

    def size(self, version: Version) -> int:
        return self._folder.size(version.name)

    def published(self) -> VersionHistory:
        markers = (name.split(".") for name in self._folder.names(f"*{_MARKER_SUFFIX}"))
        return VersionHistory(
            Version(int(n), int(since), *rest) for n, since, *rest, _ in markers
        )

    def in_force(self, max_version: int | None = None) -> list[Version]:
        return self.published().in_force(max_version)

    def draft(self, since: int | None = None) -> Version:
        return self.published().draft(since)

    def publish(self, version: Version) -> None:
        """Commit a written draft. Raise if a concurrent job has published the same version number."""
        if self._folder.names(f"{version.number:08d}.*{_MARKER_SUFFIX}"):
            raise RuntimeError(
                f"Another job wrote {self._folder.location}; run this one again"
            )
        self._folder.create_marker(version.name + _MARKER_SUFFIX)

    def superseded(self) -> list[str]:
        """Return the marker and folder paths that the current snapshot no longer references.

        A retention policy may expire those that are older than any running reader and any run
        that might still be restarted.
        """
        history = self.published()
        active_versions = history.in_force()
        folders = [
            self.path(version) for version in history if version not in active_versions
        ]
        return [folder + _MARKER_SUFFIX for folder in folders] + folders
