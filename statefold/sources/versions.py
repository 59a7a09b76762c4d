"""Copy-on-write partition replacement using versioned folders.

Overwriting files in place loses data if the job fails midway. Instead, each write goes to a new
subfolder and commits with a small manifest of partition locations. Only the latest manifest is
read::

    version-00000001-4f1c/year=2024
    version-00000002-9ab0/year=2023
    version-00000002-9ab0/_partitions.json   maps 2023 to version 2 and 2024 to version 1
    version-00000003-77e2/year=2024          uncommitted, so never read
"""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from posixpath import basename

from pyspark.sql import SparkSession

from statefold.storage import (
    exists,
    iter_matching_descending,
    list_matching,
    read_file,
    resolve_hadoop_path,
    write_file,
)

_SWITCH_FILE = "_partitions.json"

# Folders created by this process. No others are ever deleted.
_own_folders: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Another job committed first, so this write was not applied. It is safe to retry."""


@dataclass(frozen=True)
class Version:
    """A committed version: its subfolder name and its partition-to-subfolder mapping."""

    name: str = "version-0"
    partitions: Mapping[str, str] = field(default_factory=dict)

    @property
    def number(self) -> int:
        return int(self.name.split("-")[1])

    @property
    def needed_paths(self) -> set[str]:
        """The subfolders and partition paths referenced by this version."""
        partition_paths = [
            f"{folder}/{partition}" for partition, folder in self.partitions.items()
        ]
        return {self.name, *self.partitions.values(), *partition_paths}


@dataclass(frozen=True)
class VersionedFolder:
    """Versioned, partitioned files under a fully qualified ``location``."""

    spark: SparkSession
    location: str
    partition_by: tuple[str, ...]

    def current(self) -> Version:
        """Return the latest committed version, using one listing and one file read."""
        for folder in iter_matching_descending(
            self.spark, f"{self.location}/version-*"
        ):
            if exists(self.spark, manifest_path := f"{folder}/{_SWITCH_FILE}"):
                return Version(
                    basename(folder), json.loads(read_file(self.spark, manifest_path))
                )
        return Version()

    def switch(
        self, base: Version, write_fn: Callable[[str], None], *, keep_others: bool
    ) -> None:
        """Write a new version with ``write_fn`` and commit it if ``base`` is still current."""
        name = f"version-{base.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.location}/{name}"
        _own_folders.add(folder)
        write_fn(folder)
        written = {
            path.removeprefix(f"{name}/"): name for path in self._partition_paths(name)
        }
        if self.current() != base:
            self._remove_if_own(name)
            raise ConcurrentWriteError(
                f"{self.location} has changed since it was read."
            )
        partitions = {**base.partitions, **written} if keep_others else written
        write_file(
            self.spark, f"{folder}/{_SWITCH_FILE}", json.dumps(partitions).encode()
        )

    def discard(self, old_version: Version) -> None:
        """Delete the paths of ``old_version`` that are now unused, if this process wrote them."""
        for path in old_version.needed_paths - self.current().needed_paths:
            self._remove_if_own(path)

    def superseded(self) -> list[str]:
        """List unreferenced paths left by other processes, for a retention job to delete."""
        current = self.current()
        folders = map(basename, list_matching(self.spark, f"{self.location}/version-*"))
        eligible = {name for name in folders if Version(name).number <= current.number}
        subpaths = [
            self._partition_paths(name) for name in eligible & current.needed_paths
        ]
        return sorted(
            f"{self.location}/{p}"
            for p in eligible.union(*subpaths) - current.needed_paths
        )

    def _partition_paths(self, version_name: str) -> list[str]:
        pattern = "".join(f"/{column}=*" for column in self.partition_by)
        matches = list_matching(self.spark, f"{self.location}/{version_name}{pattern}")
        return [path.removeprefix(f"{self.location}/") for path in matches]

    def _remove_if_own(self, path: str) -> None:
        if f"{self.location}/{path.partition('/')[0]}" in _own_folders:
            file_system, hadoop_path = resolve_hadoop_path(
                self.spark, f"{self.location}/{path}"
            )
            file_system.delete(hadoop_path, True)
            _own_folders.discard(f"{self.location}/{path}")
