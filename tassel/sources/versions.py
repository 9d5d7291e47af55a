"""Versioned output directories that support reads during updates."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from json import JSONDecodeError

from pyspark.sql import SparkSession

from tassel.sources import folders

_VERSION_PREFIX = "version-"
_COMMIT_MARKER = "_COMPLETE"
_LATEST_POINTER = "_LATEST"


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as versions 0, 1, 2, ..., with one writer at a time.

    A version is committed once its marker file exists, and is then immutable. An interrupted
    write leaves no marker, so readers stay on the previous version and the next write replaces
    the partial one. Nothing is renamed, which makes this safe on object stores too.
    """

    spark: SparkSession
    location: str

    def path(self, version: int) -> str:
        """Return the directory for ``version``."""
        return f"{self.location}/{_VERSION_PREFIX}{version:08d}"

    def pattern(self, first_version: int, last_version: int) -> str:
        """Return a glob matching the directories of an inclusive range of versions."""
        suffixes = ",".join(
            f"{version:08d}" for version in range(first_version, last_version + 1)
        )
        return f"{self.location}/{_VERSION_PREFIX}{{{suffixes}}}"

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none.

        Starts from the pointer file, which lags by a version if a writer stopped between committing
        and updating it. Falls back to listing the directory only if there is no readable pointer.
        """
        version = _read_version_number(self.spark, f"{self.location}/{_LATEST_POINTER}")
        if version is None:
            names = folders.child_names(self.spark, self.location)
            versions = [
                int(name.removeprefix(_VERSION_PREFIX))
                for name in names
                if name.startswith(_VERSION_PREFIX)
            ]
            return next(filter(self._is_complete, sorted(versions, reverse=True)), None)
        while self._is_complete(version + 1):
            version += 1
        return version

    def current(self) -> int:
        """Return the latest committed version, raising if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No complete version in {self.location}")
        return version

    @contextmanager
    def writing(self, version: int) -> Iterator[str]:
        """Yield the directory for a new version and commit it on success."""
        if self._is_complete(version):
            raise FileExistsError(f"{self.path(version)} is already complete")
        yield self.path(version)
        for metadata_path in (
            f"{self.path(version)}/{_COMMIT_MARKER}",
            f"{self.location}/{_LATEST_POINTER}",
        ):
            folders.write_document(self.spark, metadata_path, {"version": version})

    def _is_complete(self, version: int) -> bool:
        return folders.exists(self.spark, f"{self.path(version)}/{_COMMIT_MARKER}")


@dataclass(frozen=True)
class DoubleBufferedOutput:
    """A repeatedly overwritten output that alternates between two directories.

    The directory whose commit marker has the higher version is active, and writes go to the other.
    An interrupted write therefore leaves the last output readable, and storage stays bounded.
    """

    spark: SparkSession
    location: str

    def current(self) -> str:
        """Return the directory of the latest committed output, raising if there is none."""
        version, active_dir = max(self._sides())
        if version < 0:
            raise FileNotFoundError(f"Nothing has been published in {self.location}")
        return active_dir

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the inactive directory to overwrite and make it active on success."""
        (_, inactive_dir), (latest_version, _) = sorted(self._sides())
        yield inactive_dir
        folders.write_document(
            self.spark,
            f"{inactive_dir}/{_COMMIT_MARKER}",
            {"version": latest_version + 1},
        )

    def _sides(self) -> list[tuple[int, str]]:
        buffer_dirs = [f"{self.location}/side-{name}" for name in "ab"]
        return [
            (_read_version_number(self.spark, f"{path}/{_COMMIT_MARKER}", -1), path)
            for path in buffer_dirs
        ]


def _read_version_number(
    spark: SparkSession, path: str, default: int | None = None
) -> int | None:
    """Return the version in a metadata file, or ``default`` if the file is missing or truncated."""
    if not folders.exists(spark, path):
        return default
    try:
        return folders.read_document(spark, path)["version"]
    except JSONDecodeError:
        return default
