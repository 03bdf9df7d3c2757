"""Versioned output directories with atomic commits."""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from courtledger.sources.folders import Folder

VERSION_COLUMN = "_version"
_COMMIT_PREFIX = "_commit-"


class VersionedFolder:
    """A directory in which every write goes to a new ``_version=N`` subdirectory.

    A version becomes visible only once its commit file exists, so readers never see failed or
    in-progress writes, and a job can read an output while writing its next version. Nothing is
    overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def path_of(self, version: int) -> str:
        """Return the data directory for a version."""
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def last_commit(self) -> dict | None:
        """Return the latest commit's ``version`` and metadata, or None if there are no commits."""
        commit_file = self._folder.last_name(_COMMIT_PREFIX)
        return json.loads(self._folder.read_text(commit_file)) if commit_file else None

    def current_path(self) -> str | None:
        """Return the latest version's data directory, or None if there are no commits."""
        commit = self.last_commit()
        return self.path_of(commit["version"]) if commit else None

    def unused_version(self) -> int:
        """Return the next available version number."""
        commit = self.last_commit()
        version = commit["version"] + 1 if commit else 1
        # Skip any directories left behind by failed writes.
        while self._folder.has(f"{VERSION_COLUMN}={version}"):
            version += 1
        return version

    def make_visible(self, version: int, metadata: dict) -> None:
        """Commit a version whose data files have all been written."""
        commit_json = json.dumps(metadata | {"version": version})
        self._folder.write_text(f"{_COMMIT_PREFIX}{version:012d}.json", commit_json)

    def commit(self, write_fn: Callable[[str], None], **metadata) -> str:
        """Call ``write_fn`` with a new version's path, commit the version and return the path."""
        version = self.unused_version()
        write_fn(self.path_of(version))
        self.make_visible(version, metadata)
        return self.path_of(version)
