"""A versioned Parquet table that is overwritten atomically, so readers never see a partial write."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright.filesystem import Folder, join, read_parquet
from barwright.sinks.lease import renew_leases

_DATA = "data"
_VERSIONS = "versions"
_LABELS = "labels"


@dataclass(frozen=True)
class CleanupReport:
    """Cleanup result: the ``removed`` directories, their file count, and the unused directories ``left`` in place."""

    removed: list[str]
    files_deleted: int
    left: list[str]


@dataclass(frozen=True)
class VersionedTable:
    """A table with Parquet data in ``<folder>/data/<id>/`` and version manifests in ``<folder>/versions/``.

    The latest manifest defines the current version. Data is staged separately until its manifest is written,
    so a failure at any point leaves the previous version intact. A run deletes only its own writes;
    a retention policy can use `unused_paths` to find data from other runs that it may expire.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def publish(self, df: DataFrame) -> str:
        """Stage and commit ``df`` as the current version, and return its data directory."""
        path = self.stage(df)
        self.commit([path])
        return path

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new data directory without committing it, and return the path."""
        path = self._folder(_DATA).new_entry().path
        self._write(df.select(*self.schema.names), path)
        return path

    def has_staged(self, label: str) -> bool:
        """Return whether any run has completed `stage_once` for ``label``."""
        return self._folder(_LABELS).exists(label)

    def stage_once(self, label: str, compute: Callable[[], DataFrame]) -> str:
        """Return the directory staged under ``label``, calling ``compute`` only if no run has finished staging it."""
        labels = self._folder(_LABELS)
        if not labels.exists(label):
            labels.publish_text(label, self.stage(compute()).rsplit("/", 1)[-1])
        return join(self.folder, _DATA, labels.read_text(label))

    def commit(self, paths: Sequence[str]) -> None:
        """Atomically commit the staged directories as the current version."""
        renew_leases()
        manifests = self._notes()
        version = int(manifests[-1].partition("-")[0]) + 1 if manifests else 1
        names = [path.rsplit("/", 1)[-1] for path in paths]
        self._folder(_VERSIONS).publish_text(
            f"{version:010d}-{uuid.uuid4().hex}.json", json.dumps(names)
        )

    def current_paths(self, num_versions: int = 1) -> list[str]:
        """Return the data directories of the latest ``num_versions`` versions. Empty before the first commit."""
        manifests = map(
            self._folder(_VERSIONS).read_text, self._notes()[-num_versions:]
        )
        return [
            join(self.folder, _DATA, name)
            for manifest in manifests
            for name in json.loads(manifest)
        ]

    def unused_paths(self, keep: int = 0) -> list[str]:
        """Return the data directories not referenced by the current version or the ``keep`` versions before it.

        This includes writes that were never committed.
        """
        all_paths = {
            join(self.folder, _DATA, name)
            for name in self._folder(_DATA).names("[0-9a-f]" * 32)
        }
        return sorted(all_paths.difference(self.current_paths(1 + keep)))

    def remove_unused(
        self, keep: int = 0, spared: Collection[str] = ()
    ) -> CleanupReport:
        """Delete the `unused_paths` this run wrote, except ``spared``. The caller must be the table's only writer."""
        data_dir = self._folder(_DATA)
        removed = []
        files_deleted = 0
        remaining = []
        for path in sorted(set(self.unused_paths(keep)).difference(spared)):
            if entry := data_dir.own_entry(path.rsplit("/", 1)[-1]):
                files_deleted += data_dir.file_count(entry.name)
                entry.delete()
            (removed if entry else remaining).append(path)
        return CleanupReport(removed, files_deleted, remaining)

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. It stays valid across later commits until that version is removed."""
        return self.read_paths(self.current_paths())

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read staged directories, whether or not they belong to the current version."""
        return read_parquet(self.spark, paths, self.schema)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy(*self.partition_by).parquet(path)

    def _notes(self) -> list[str]:
        return sorted(
            name for name in self._folder(_VERSIONS).entries() if name.endswith(".json")
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, join(self.folder, name))
